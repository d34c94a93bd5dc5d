-- Each order's standardised features as one list.
-- uses: scaler_statistics
SELECT order_id, split, list((value - mean_value) / scale_value ORDER BY place) AS x
FROM filled_cells JOIN scaler_statistics ON place = feature_position
GROUP BY order_id, split
