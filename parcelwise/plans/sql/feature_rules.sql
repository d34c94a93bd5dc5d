-- The features in model order, with the values a request may hold.
SELECT * FROM (VALUES
    (1, 'estimated_days', false, NULL, NULL),
    (2, 'approval_delay_hours', false, NULL, NULL),
    (3, 'purchase_weekday', true, 0, 6),
    (4, 'purchase_hour', true, 0, 23),
    (5, 'purchase_month', true, 1, 12),
    (6, 'total_price', false, 0, NULL),
    (7, 'total_freight', false, 0, NULL),
    (8, 'n_items', true, 1, NULL),
    (9, 'n_sellers', true, 1, NULL),
    (10, 'shipping_slack_days', false, NULL, NULL),
    (11, 'total_weight_g', false, 0, NULL),
    (12, 'seller_mean_delivery_days', false, 0, NULL),
    (13, 'seller_late_rate', false, 0, 1),
    (14, 'same_state', true, 0, 1),
    (15, 'category_encoded', true, 0, NULL),
    (16, 'customer_state_code', true, 0, NULL),
    (17, 'seller_state_code', true, 0, NULL)) AS rules(place, feature, whole, low, high)
