-- The safety margin that each on-time target needs on validation orders, and its result on test orders.
-- uses: prepared_outputs, prediction_limits
WITH predictions AS (
    SELECT split, estimated_days, least(greatest(output, shortest), longest) AS predicted_days,
           delivery_days - predicted_days AS overrun
    FROM prepared_outputs JOIN prediction_limits USING (run_name) JOIN order_features USING (order_id)
    WHERE run_name = '2layer'),
promises AS (
    SELECT *, unnest([0.8, 0.9, 0.95, 0.99])::DOUBLE AS target_on_time_rate,
           unnest((SELECT quantile_cont(overrun, [0.8, 0.9, 0.95, 0.99])
                   FROM predictions WHERE split = 'val')) AS margin_days
    FROM predictions WHERE split = 'test')
SELECT target_on_time_rate, margin_days, count(*) AS n_orders,
       avg((overrun <= margin_days)::INT) AS on_time_rate,
       avg(predicted_days) + margin_days AS mean_promised_days,
       avg(estimated_days) - mean_promised_days AS mean_days_saved
FROM promises
WHERE margin_days IS NOT NULL
GROUP BY target_on_time_rate, margin_days
