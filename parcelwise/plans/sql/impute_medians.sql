-- Unusable values and the median per split and numeric feature.
-- uses: numeric_cells, feature_rules
SELECT split, feature, count(*) - count(value) AS n_missing, count(*) FILTER (isinf(value)) AS n_infinite,
       CASE WHEN isfinite(median(value)) THEN median(value) END AS median_value
FROM numeric_cells JOIN feature_rules USING (place)
GROUP BY split, feature
