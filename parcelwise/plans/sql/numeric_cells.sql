-- One row per order and numeric feature, with NaN as null.
-- uses: order_features, split_dataset
SELECT order_id, split, unnest(range(1, 15)) AS place,
       nullif(unnest([estimated_days, approval_delay_hours, purchase_weekday, purchase_hour,
                      purchase_month, total_price, total_freight, n_items, n_sellers,
                      shipping_slack_days, total_weight_g, seller_mean_delivery_days,
                      seller_late_rate, same_state]), 'NaN') AS value
FROM order_features JOIN split_dataset USING (order_id)
