-- Orders per month of purchase.
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, count(*) AS n_orders
FROM market_orders
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
