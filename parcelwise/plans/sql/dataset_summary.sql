-- The size, bounds and target range of each split.
-- uses: prepare_delivery_dataset
SELECT split, count(*) AS n_rows, 17 AS n_features, clip_low, clip_high,
       min(target) AS target_min, max(target) AS target_max, avg(target) AS target_mean
FROM prepare_delivery_dataset
LEFT JOIN target_clip_bounds ON method = 'middle75'
GROUP BY split, clip_low, clip_high
