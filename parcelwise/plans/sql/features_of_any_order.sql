-- The model features of every order with items, whatever its status.
-- uses: baskets, seller_history
SELECT order_id, epoch(order_estimated_delivery_date - order_approved_at) / 86400 AS estimated_days,
       epoch(order_approved_at - order_purchase_timestamp) / 3600 AS approval_delay_hours,
       (isodow(order_purchase_timestamp) - 1)::INT AS purchase_weekday,
       hour(order_purchase_timestamp)::INT AS purchase_hour,
       month(order_purchase_timestamp)::INT AS purchase_month,
       total_price, total_freight, n_items, n_sellers, shipping_slack_days, total_weight_g,
       seller_mean_delivery_days, seller_late_rate,
       coalesce(customer_state = seller_state, false)::INT AS same_state,
       category_mode, customer_state, primary_seller_id, seller_state AS primary_seller_state
FROM market_orders
JOIN baskets USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN sellers ON sellers.seller_id = primary_seller_id
LEFT JOIN seller_history ON seller_history.seller_id = primary_seller_id
