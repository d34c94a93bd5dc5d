-- Delivered orders per pair of seller state and customer state.
-- uses: modelled_orders
SELECT seller_state, customer_state, count(*) AS n_orders, avg(is_late::INT) AS late_rate,
       avg(epoch(order_delivered_customer_date - order_delivered_carrier_date) / 86400) AS mean_transit_days,
       avg(delay_days) AS mean_delay_days, avg(freight) AS mean_freight
FROM modelled_orders
JOIN customers USING (customer_id)
JOIN (SELECT order_id, seller_state, coalesce(sum(freight_value) FILTER (NOT isnan(freight_value)), 0) AS freight
      FROM order_items JOIN sellers USING (seller_id) GROUP BY ALL) USING (order_id)
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY ALL
