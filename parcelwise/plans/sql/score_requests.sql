-- The default model's response to each valid request.
-- uses: request_predictions, top_contributions
SELECT request_id, run_name, round_even(prediction, 4) AS prediction_delivery_days,
       string_agg(feature, ',' ORDER BY rank) AS top_features,
       arg_min(contribution, rank) AS top_contribution
FROM request_predictions JOIN serving_run USING (run_name) JOIN top_contributions USING (request_id)
GROUP BY ALL
