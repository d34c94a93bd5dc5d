-- The test errors of the model and of the platform's estimate.
-- uses: prediction_comparison
SELECT '2layer' AS run_name, count(*) AS n_test, avg(abs(predicted_days - actual_days)) AS mae_model,
       avg(abs(estimated_days - actual_days)) AS mae_estimate
FROM prediction_comparison
