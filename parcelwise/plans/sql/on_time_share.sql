-- The shares of late and on-time orders.
-- uses: delivered
SELECT is_late, count(*) AS n_orders, 100 * count(*) / (SELECT count(*) FROM delivered) AS order_pct
FROM delivered
GROUP BY is_late
