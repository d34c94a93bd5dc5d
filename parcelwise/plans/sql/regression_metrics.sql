-- Every stored model's errors on each split.
-- uses: prepared_outputs, winsorize_target
SELECT run_name, split, count(output) AS n_rows,
       coalesce(avg(pow(output - days_middle75, 2)), 0) AS mse,
       coalesce(avg(abs(output - days_middle75)), 0) AS mae
FROM (SELECT run_name, unnest(['train', 'val', 'test']) AS split FROM model_runs)
LEFT JOIN (prepared_outputs JOIN winsorize_target USING (order_id, split)) USING (run_name, split)
GROUP BY run_name, split
