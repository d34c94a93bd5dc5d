-- Each feature's contributions over all requests.
-- uses: top_contributions
SELECT feature, count(*) AS n_requests, avg(contribution) AS mean_contribution,
       avg(abs(contribution)) AS mean_abs_contribution, count(rank) AS n_top5,
       count(*) FILTER (rank = 1) AS n_top1
FROM feature_attribution
LEFT JOIN (SELECT request_id, feature, rank FROM top_contributions) USING (request_id, feature)
GROUP BY feature
