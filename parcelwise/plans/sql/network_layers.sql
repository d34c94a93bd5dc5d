-- One row per stored layer, with the lowest value that its units pass on.
SELECT run_name, depth::INT AS depth, layer.weight, layer.bias, depth = n_layers AS is_last,
       if(is_last, '-inf'::DOUBLE, 0) AS lowest
FROM (SELECT run_name, len(layers) AS n_layers, unnest(layers) AS layer,
             generate_subscripts(layers, 1) AS depth
      FROM model_runs)
