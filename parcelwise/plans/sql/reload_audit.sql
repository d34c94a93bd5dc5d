-- Each reload command's outcome, and the distinct requests received while it was in force.
WITH commands AS (
    SELECT *, lead(requested_at, 1, 'infinity'::TIMESTAMP)
                  OVER (PARTITION BY succeeded ORDER BY requested_at, reload_id) AS replaced_at
    FROM (SELECT *, coalesce(run_name, '4layer') IN (SELECT run_name FROM model_runs) AS succeeded
          FROM model_reloads))
SELECT reload_id, requested_at, run_name, succeeded, count(DISTINCT request_id) AS n_requests
FROM commands
LEFT JOIN scoring_requests ON succeeded AND received_at >= requested_at AND received_at < replaced_at
GROUP BY ALL
