-- Reviews of late and on-time orders.
-- uses: order_facts
SELECT is_late, count(*) AS n_orders, count(review_score) AS n_reviewed,
       avg(review_score) AS mean_review, 100 * avg(bad_review::INT) AS bad_review_pct
FROM order_facts
GROUP BY ALL
