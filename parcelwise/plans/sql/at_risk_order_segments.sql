-- Open and at-risk orders per category, state and seller.
-- uses: score_open_orders
SELECT dimension, segment, count(*) AS n_open, count(*) FILTER (at_risk) AS n_at_risk,
       avg(estimated_days - predicted_days) AS mean_margin_days
FROM (SELECT score_open_orders.*, unnest(['category', 'state', 'seller']) AS dimension,
             unnest([category_mode, customer_state, primary_seller_id]) AS segment
      FROM score_open_orders JOIN features_of_any_order USING (order_id))
WHERE segment IS NOT NULL
GROUP BY dimension, segment
