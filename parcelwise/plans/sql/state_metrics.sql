-- Each customer state's measures over its delivered orders.
-- uses: order_facts
SELECT customer_state, sum(coalesce(revenue, 0)) AS revenue, count(*) AS n_orders,
       avg(is_late::INT) AS late_rate, avg(review_score) AS mean_review,
       avg(bad_review::INT) AS bad_review_rate
FROM order_facts
WHERE customer_state IS NOT NULL
GROUP BY ALL
