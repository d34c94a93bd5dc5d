-- Each seller's record over its item rows in modelled orders.
-- uses: modelled_orders
SELECT seller_id, count(*) AS n_item_rows, avg(delivery_days) AS seller_mean_delivery_days,
       avg(is_late::INT) AS seller_late_rate
FROM modelled_orders JOIN order_items USING (order_id)
WHERE seller_id IS NOT NULL
GROUP BY ALL
