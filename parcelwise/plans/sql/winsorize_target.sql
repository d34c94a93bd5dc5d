-- Delivery days clamped under the three choices of bounds.
-- uses: target_clip_bounds
SELECT order_id, split, delivery_days,
       least(greatest(delivery_days, central.clip_low), central.clip_high) AS days_middle75,
       least(greatest(delivery_days, fences.clip_low), fences.clip_high) AS days_iqr,
       least(greatest(delivery_days, 3), 30) AS days_given
FROM modelled_orders
JOIN split_dataset USING (order_id)
LEFT JOIN target_clip_bounds AS central ON central.method = 'middle75'
LEFT JOIN target_clip_bounds AS fences ON fences.method = 'iqr'
