-- The spread of three measures across sellers.
-- uses: seller_metrics
SELECT measure, count(value) AS n_sellers, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       min(value) AS min_value, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM (VALUES ('n_orders'), ('late_rate'), ('mean_review')) AS measures(measure)
LEFT JOIN (SELECT unnest(['n_orders', 'late_rate', 'mean_review']) AS measure,
                  unnest([n_orders, late_rate, mean_review]) AS value
           FROM seller_metrics) USING (measure)
GROUP BY ALL
