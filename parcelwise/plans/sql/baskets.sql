-- The summary of the items of every order, whatever its status.
-- uses: product_items
WITH winners AS (
    SELECT order_id, coalesce(category, 'unknown') AS vote
    FROM product_items WHERE is_listed GROUP BY order_id, vote
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, vote) = 1)
SELECT order_id, sum(coalesce(price, 0)) AS total_price, sum(coalesce(freight_value, 0)) AS total_freight,
       count(*) AS n_items, count(DISTINCT seller_id) AS n_sellers,
       first(seller_id ORDER BY order_item_id, seller_id) FILTER (seller_id IS NOT NULL)
           AS primary_seller_id,
       min(epoch(shipping_limit_date - order_approved_at) / 86400) AS shipping_slack_days,
       sum(coalesce(product_weight_g, 0)) AS total_weight_g,
       coalesce(vote, 'unknown') AS category_mode
FROM market_orders JOIN product_items USING (order_id) LEFT JOIN winners USING (order_id)
GROUP BY order_id, vote
