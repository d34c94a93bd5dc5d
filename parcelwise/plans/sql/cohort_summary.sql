-- The orders left by each filter on the way to the feature table.
-- uses: modelled_orders
SELECT (SELECT count(*) FROM market_orders) AS n_orders,
       (SELECT count(*) FROM market_orders WHERE order_status = 'delivered') AS n_delivered_status,
       (SELECT count(*) FROM delivered) AS n_report_cohort,
       (SELECT count(order_approved_at) FROM delivered) AS n_model_cohort,
       count(*) AS n_feature_rows,
       count(*) FILTER (is_late) AS n_late,
       avg(is_late::INT) AS late_rate
FROM modelled_orders
