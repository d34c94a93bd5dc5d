-- All 17 features after encoding and filling, for the orders that are complete by then.
-- uses: impute_medians, train_coded_cells
SELECT * FROM (
    SELECT order_id, split, place, CASE WHEN isfinite(value) THEN value ELSE median_value END AS value
    FROM numeric_cells JOIN feature_rules USING (place) JOIN impute_medians USING (split, feature)
    UNION ALL
    SELECT * FROM train_coded_cells)
QUALIFY count(value) OVER (PARTITION BY order_id) = 17
