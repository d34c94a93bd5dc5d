-- How many sellers are often late or poorly reviewed.
-- uses: seller_metrics
SELECT count(*) AS n_sellers,
       count(*) FILTER (late_rate > 0.15) AS n_late_sellers,
       100 * n_late_sellers / nullif(n_sellers, 0) AS late_sellers_pct,
       count(*) FILTER (mean_review < 4) AS n_low_review_sellers,
       100 * n_low_review_sellers / nullif(n_sellers, 0) AS low_review_sellers_pct
FROM seller_metrics
