-- Every stored model's predictions against those of the default model.
-- uses: request_predictions, serving_run
SELECT run_name, count(request_id) AS n_requests, avg(prediction) AS mean_prediction,
       count(*) FILTER (prediction != output) AS n_clamped,
       avg(abs(prediction - served)) AS mean_abs_change, max(abs(prediction - served)) AS max_abs_change
FROM model_runs
LEFT JOIN request_predictions USING (run_name)
LEFT JOIN (SELECT request_id, prediction AS served
           FROM request_predictions JOIN serving_run USING (run_name)) USING (request_id)
GROUP BY run_name
