-- The default model's prediction for every approved order that is still on its way.
-- uses: impute_medians, text_cells, network_layers, prediction_limits, serving_run
WITH RECURSIVE underway AS (
    SELECT * FROM features_of_any_order JOIN market_orders USING (order_id)
    WHERE order_status IN ('invoiced', 'processing', 'shipped')
      AND order_approved_at IS NOT NULL AND order_delivered_customer_date IS NULL),
cells AS (
    SELECT order_id, place, CASE WHEN isfinite(value) THEN value ELSE median_value END AS value
    FROM (SELECT order_id, unnest(range(1, 15)) AS place,
                 unnest([estimated_days, approval_delay_hours, purchase_weekday, purchase_hour,
                         purchase_month, total_price, total_freight, n_items, n_sellers,
                         shipping_slack_days, total_weight_g, seller_mean_delivery_days,
                         seller_late_rate, same_state]) AS value
          FROM underway)
    JOIN feature_rules USING (place)
    LEFT JOIN (SELECT * FROM impute_medians WHERE split = 'train') USING (feature)
    UNION ALL
    SELECT order_id, place, coalesce(list_position(known, text) - 1, -1)
    FROM (SELECT order_id, unnest([15, 16, 17]) AS place,
                 unnest([category_mode, customer_state, primary_seller_state]) AS text
          FROM underway)
    LEFT JOIN (SELECT place, list_sort(list(DISTINCT text)) AS known
               FROM text_cells WHERE split = 'train' AND text IS NOT NULL GROUP BY place) USING (place)),
forward AS (
    SELECT run_name, order_id, 0 AS depth,
           list((value - scaler_mean[place]) / scaler_scale[place] ORDER BY place) AS x, false AS done
    FROM cells JOIN model_runs ON run_name = (SELECT run_name FROM serving_run)
    GROUP BY run_name, order_id HAVING count(value) = 17
    UNION ALL
    SELECT forward.run_name, order_id, layer.depth,
           list_transform(weight, lambda w, j: greatest(bias[j] + list_dot_product(w, x), lowest)),
           is_last
    FROM forward
    JOIN network_layers AS layer ON layer.run_name = forward.run_name AND layer.depth = forward.depth + 1)
SELECT order_id, least(greatest(x[1], shortest), longest) AS predicted_days,
       (order_approved_at + to_microseconds((predicted_days * 86400e6)::BIGINT))::DATE AS expected_by,
       estimated_days, coalesce(predicted_days > estimated_days, false) AS at_risk
FROM forward JOIN prediction_limits USING (run_name) JOIN underway USING (order_id)
WHERE done
