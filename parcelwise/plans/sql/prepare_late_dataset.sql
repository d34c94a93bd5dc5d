-- The prepared features with the late flag as target.
-- uses: prepared_vectors
SELECT order_id, split,
       x[1] AS estimated_days, x[2] AS approval_delay_hours, x[3] AS purchase_weekday,
       x[4] AS purchase_hour, x[5] AS purchase_month, x[6] AS total_price, x[7] AS total_freight,
       x[8] AS n_items, x[9] AS n_sellers, x[10] AS shipping_slack_days, x[11] AS total_weight_g,
       x[12] AS seller_mean_delivery_days, x[13] AS seller_late_rate, x[14] AS same_state,
       x[15] AS category_encoded, x[16] AS customer_state_code, x[17] AS seller_state_code,
       is_late AS target
FROM prepared_vectors JOIN order_features USING (order_id)
