-- One row per order and text feature.
-- uses: order_features, split_dataset
SELECT order_id, split, unnest([15, 16, 17]) AS place,
       unnest([category_mode, customer_state, primary_seller_state]) AS text
FROM order_features JOIN split_dataset USING (order_id)
