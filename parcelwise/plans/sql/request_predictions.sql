-- Every stored model's output and clamped prediction for each valid request.
-- uses: request_activations, prediction_limits
SELECT run_name, request_id, x[1] AS output, least(greatest(x[1], shortest), longest) AS prediction
FROM request_activations JOIN prediction_limits USING (run_name)
WHERE done
