-- Each category's measures over its item rows in delivered orders.
-- uses: item_outcomes
SELECT category, sum(order_revenue) AS revenue, count(DISTINCT order_id) AS n_orders,
       avg(is_late::INT) AS late_rate, avg(review_score) AS mean_review,
       count(*) FILTER (bad_review) / count(*) AS bad_review_rate
FROM item_outcomes
WHERE category IS NOT NULL
GROUP BY ALL
