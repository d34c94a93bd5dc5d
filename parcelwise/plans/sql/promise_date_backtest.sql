-- The platform's and the model's promises, and how they would be missed.
-- uses: prediction_comparison
SELECT promise, count(days) AS n_orders, count(*) FILTER (actual_days > days) AS n_late,
       n_late / nullif(n_orders, 0) AS late_rate, avg(days) AS mean_promised_days,
       avg(actual_days - days) FILTER (actual_days > days) AS mean_days_late,
       avg(days - actual_days) FILTER (actual_days <= days) AS mean_days_early
FROM (VALUES ('platform'), ('model')) AS promises(promise)
LEFT JOIN (SELECT actual_days, unnest(['platform', 'model']) AS promise,
                  unnest([estimated_days, predicted_days]) AS days
           FROM prediction_comparison) USING (promise)
GROUP BY promise
