-- The mean and scale of each feature in the train split.
-- uses: filled_cells
SELECT feature, place::INT AS feature_position, count(*) AS n_rows, avg(value) AS mean_value,
       CASE WHEN count(DISTINCT value) = 1 THEN 1 ELSE stddev_pop(value) END AS scale_value
FROM filled_cells JOIN feature_rules USING (place)
WHERE split = 'train'
GROUP BY feature, place
