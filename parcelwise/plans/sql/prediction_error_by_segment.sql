-- Test errors per customer state and per category.
-- uses: prediction_comparison
SELECT dimension, segment, count(*) AS n_orders, avg(abs(predicted_days - actual_days)) AS mae_model,
       avg(abs(estimated_days - actual_days)) AS mae_estimate,
       avg(predicted_days - actual_days) AS bias_days
FROM (SELECT prediction_comparison.*, unnest(['state', 'category']) AS dimension,
             unnest([customer_state, category_mode]) AS segment
      FROM prediction_comparison JOIN order_features USING (order_id))
WHERE segment IS NOT NULL
GROUP BY ALL
