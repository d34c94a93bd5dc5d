-- What each layer of each stored network gives for each valid request; depth 0 is the scaled input.
-- uses: checked_requests, network_layers
WITH RECURSIVE forward AS (
    SELECT run_name, request_id, 0 AS depth,
           list_transform(x, lambda value, i: (value - scaler_mean[i]) / scaler_scale[i]) AS x,
           false AS done
    FROM (SELECT request_id, x, unnest((SELECT list(run_name) FROM model_runs)) AS run_name
          FROM checked_requests WHERE faults IS NULL)
    JOIN model_runs USING (run_name)
    UNION ALL
    SELECT forward.run_name, request_id, layer.depth,
           list_transform(weight, lambda w, j: greatest(bias[j] + list_dot_product(w, x), lowest)),
           is_last
    FROM forward
    JOIN network_layers AS layer ON layer.run_name = forward.run_name AND layer.depth = forward.depth + 1)
SELECT * FROM forward
