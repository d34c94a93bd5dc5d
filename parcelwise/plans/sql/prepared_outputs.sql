-- Every stored network's unclamped output for every prepared order.
-- uses: prepared_vectors, network_layers
WITH RECURSIVE forward AS (
    SELECT unnest((SELECT list(run_name) FROM model_runs)) AS run_name, order_id, split, 0 AS depth, x,
           false AS done
    FROM prepared_vectors
    UNION ALL
    SELECT forward.run_name, order_id, split, layer.depth,
           list_transform(weight, lambda w, j: greatest(bias[j] + list_dot_product(w, x), lowest)),
           is_last
    FROM forward
    JOIN network_layers AS layer ON layer.run_name = forward.run_name AND layer.depth = forward.depth + 1)
SELECT run_name, order_id, split, x[1] AS output FROM forward WHERE done
