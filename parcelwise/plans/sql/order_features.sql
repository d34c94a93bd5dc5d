-- The model features and both targets of each modelled order.
-- uses: features_of_any_order
SELECT features_of_any_order.*, delivery_days, is_late::INT AS is_late
FROM features_of_any_order JOIN modelled_orders USING (order_id)
