-- Delivered orders with their timing.
SELECT *,
       epoch(order_delivered_customer_date - order_approved_at) / 86400 AS delivery_days,
       epoch(order_estimated_delivery_date - order_approved_at) / 86400 AS estimated_days,
       CASE WHEN order_approved_at IS NOT NULL
            THEN epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date)
       END AS delay_micros,
       delay_micros / 86400e6 AS delay_days,
       coalesce(delay_micros > 0, false) AS is_late
FROM market_orders
WHERE order_status = 'delivered'
  AND order_delivered_customer_date IS NOT NULL
  AND order_estimated_delivery_date IS NOT NULL
