-- The name of the default model.
SELECT run_name FROM model_runs
WHERE run_name IN ('4layer', 'unnamed', '2layer')
ORDER BY list_position(['4layer', 'unnamed', '2layer'], run_name) LIMIT 1
