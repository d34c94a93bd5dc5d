-- Orders per status.
SELECT order_status, count(*) AS n_orders FROM market_orders WHERE order_status IS NOT NULL GROUP BY ALL
