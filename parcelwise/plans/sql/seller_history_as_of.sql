-- Each order's primary seller's record from deliveries before its approval.
-- uses: order_item_profile
WITH deliveries AS (
    SELECT DISTINCT seller_id, order_delivered_customer_date AS delivered_at,
           count(*) OVER so_far AS n_rows,
           sum(delivery_days::DECIMAL(38, 15)) OVER so_far AS total_days,
           sum(is_late::INT) OVER so_far AS n_late
    FROM modelled_orders JOIN order_items USING (order_id)
    WINDOW so_far AS (PARTITION BY seller_id ORDER BY order_delivered_customer_date))
SELECT order_id, primary_seller_id, coalesce(n_rows, 0) AS n_item_rows,
       total_days::DOUBLE / n_rows AS seller_mean_delivery_days, n_late / n_rows AS seller_late_rate
FROM modelled_orders JOIN order_item_profile USING (order_id)
ASOF LEFT JOIN deliveries ON seller_id = primary_seller_id AND order_approved_at > delivered_at
