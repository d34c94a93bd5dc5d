-- Actual, predicted and estimated days of each test order.
-- uses: prepared_outputs, prediction_limits
SELECT order_id, delivery_days AS actual_days,
       least(greatest(output, shortest), longest) AS predicted_days, estimated_days
FROM prepared_outputs JOIN prediction_limits USING (run_name) JOIN order_features USING (order_id)
WHERE run_name = '2layer' AND split = 'test'
