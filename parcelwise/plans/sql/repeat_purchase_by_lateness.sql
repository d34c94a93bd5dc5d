-- Customers who bought again within 180 days of their first delivery, by whether it was late.
-- uses: delivered
WITH firsts AS (
    SELECT customer_id, order_id, is_late, order_delivered_customer_date AS arrival, arrival + INTERVAL 180 DAY AS horizon
    FROM delivered
    WHERE order_approved_at IS NOT NULL AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_delivered_customer_date, order_id) = 1
), observed AS (
    SELECT is_late, EXISTS (
        FROM market_orders later
        WHERE later.customer_id = firsts.customer_id AND later.order_id != firsts.order_id
          AND later.order_purchase_timestamp > arrival AND later.order_purchase_timestamp <= horizon
    ) AS came_back
    FROM firsts
    WHERE horizon <= (SELECT max(order_purchase_timestamp) FROM market_orders)
)
SELECT is_late AS first_was_late, count(*) AS n_customers, count(*) FILTER (came_back) AS n_returned,
       avg(came_back::INT) AS return_rate
FROM observed
GROUP BY ALL
