-- Outlier bounds for delivery days from the train split.
-- uses: split_dataset
SELECT unnest(['middle75', 'iqr']) AS method,
       greatest(unnest([q[1], q[2] - 1.5 * (q[3] - q[2])]), 0) AS clip_low,
       unnest([q[4], q[3] + 1.5 * (q[3] - q[2])]) AS clip_high,
       n_rows
FROM (SELECT quantile_cont(delivery_days, [0.125, 0.25, 0.75, 0.875]) AS q, count(*) AS n_rows
      FROM modelled_orders JOIN split_dataset USING (order_id) WHERE split = 'train')
WHERE n_rows > 0
