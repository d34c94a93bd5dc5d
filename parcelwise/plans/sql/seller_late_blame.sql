-- Each seller's late orders by whether the handover missed the seller's deadline.
-- uses: modelled_orders
SELECT seller_id, count(*) AS n_orders, count(*) FILTER (is_late) AS n_late,
       count(*) FILTER (is_late AND order_delivered_carrier_date > deadline) AS n_late_missed_deadline,
       count(*) FILTER (is_late AND order_delivered_carrier_date <= deadline) AS n_late_met_deadline,
       count(*) FILTER (is_late AND (order_delivered_carrier_date IS NULL OR deadline IS NULL)) AS n_late_unknown,
       avg(epoch(order_delivered_carrier_date - order_approved_at) / 86400) AS mean_handling_days,
       avg(epoch(order_delivered_customer_date - order_delivered_carrier_date) / 86400) AS mean_transit_days
FROM modelled_orders
JOIN (SELECT order_id, seller_id, min(shipping_limit_date) AS deadline FROM order_items GROUP BY ALL) USING (order_id)
WHERE seller_id IS NOT NULL
GROUP BY ALL
