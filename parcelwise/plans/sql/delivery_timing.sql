-- Timing and flags of each delivered order.
-- uses: delivered
SELECT order_id, delivery_days, estimated_days, delivery_days - estimated_days AS delay_days, is_late,
       order_approved_at IS NOT NULL AS in_model_cohort
FROM delivered
