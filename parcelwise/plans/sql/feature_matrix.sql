-- All orders as complete numeric features, encoded and filled over the whole table.
-- uses: numeric_cells, text_cells
WITH cells AS (
    SELECT order_id, place,
           CASE WHEN isfinite(value) THEN value ELSE median(value) OVER (PARTITION BY place) END AS value
    FROM numeric_cells
    UNION ALL
    SELECT order_id, place,
           if(text IS NULL, -1, dense_rank() OVER (PARTITION BY place ORDER BY text NULLS LAST) - 1)
    FROM text_cells),
vectors AS (
    SELECT order_id, list(value ORDER BY place) AS x
    FROM cells WHERE isfinite(value) GROUP BY order_id HAVING count(*) = 17)
SELECT order_id,
       x[1] AS estimated_days, x[2] AS approval_delay_hours, x[3] AS purchase_weekday,
       x[4] AS purchase_hour, x[5] AS purchase_month, x[6] AS total_price, x[7] AS total_freight,
       x[8] AS n_items, x[9] AS n_sellers, x[10] AS shipping_slack_days, x[11] AS total_weight_g,
       x[12] AS seller_mean_delivery_days, x[13] AS seller_late_rate, x[14] AS same_state,
       x[15] AS category_encoded, x[16] AS customer_state_code, x[17] AS seller_state_code,
       is_late
FROM vectors JOIN order_features USING (order_id)
