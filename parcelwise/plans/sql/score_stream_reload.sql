-- Each valid request scored by the model in force when it was received.
-- uses: request_predictions, serving_run
WITH switches AS (
    SELECT requested_at, reload_id, coalesce(run_name, '4layer') AS wanted
    FROM model_reloads WHERE wanted IN (SELECT run_name FROM model_runs)
    QUALIFY row_number() OVER (PARTITION BY requested_at ORDER BY reload_id DESC) = 1),
assigned AS (
    SELECT request_id, reload_id, coalesce(wanted, (SELECT run_name FROM serving_run)) AS run_name
    FROM checked_requests ASOF LEFT JOIN switches ON received_at >= requested_at)
SELECT request_id, run_name, reload_id, round_even(prediction, 4) AS prediction_delivery_days
FROM assigned JOIN request_predictions USING (request_id, run_name)
