-- Item rows with their product's category and weight, and NaN as null.
SELECT order_id, order_item_id, order_items.product_id, seller_id, shipping_limit_date,
       if(isnan(price), NULL, price) AS price,
       if(isnan(freight_value), NULL, freight_value) AS freight_value,
       if(isnan(product_weight_g), NULL, product_weight_g) AS product_weight_g,
       product_category_name_english AS category,
       products.product_id IS NOT NULL AS is_listed
FROM order_items
LEFT JOIN products ON products.product_id = order_items.product_id
LEFT JOIN category_translation USING (product_category_name)
