-- Each seller's measures over its item rows in delivered orders.
-- uses: order_facts
SELECT seller_id, count(DISTINCT order_id) AS n_orders, sum(revenue) AS total_revenue,
       sum(coalesce(price, 0)) AS item_revenue, count(*) FILTER (is_late) / count(*) AS late_rate,
       avg(review_score) AS mean_review, avg(delay_days) AS mean_delay_days
FROM product_items JOIN order_facts USING (order_id)
WHERE seller_id IS NOT NULL
GROUP BY ALL
