-- The default model's gradient and contribution per valid request and feature.
-- uses: request_activations, serving_run
WITH RECURSIVE backward AS (
    SELECT run_name, request_id, depth, x, [1::DOUBLE] AS slope
    FROM request_activations JOIN serving_run USING (run_name) WHERE done
    UNION ALL
    SELECT given.run_name, given.request_id, given.depth, given.x,
           list_transform(given.x, lambda value, i: if(given.depth = 0 OR value > 0,
               list_dot_product(slope, list_transform(weight, lambda w: w[i])), 0))
    FROM backward
    JOIN network_layers USING (run_name, depth)
    JOIN request_activations AS given ON given.run_name = backward.run_name
         AND given.request_id = backward.request_id AND given.depth = backward.depth - 1)
SELECT request_id, feature, scaled_value, gradient, gradient * scaled_value AS contribution
FROM (SELECT request_id, unnest(range(1, 18)) AS place, unnest(x) AS scaled_value, unnest(slope) AS gradient
      FROM backward WHERE depth = 0)
JOIN feature_rules USING (place)
