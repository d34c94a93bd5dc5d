-- Each item of a delivered order with the order's results.
-- uses: order_facts
SELECT order_id, order_item_id, product_id, seller_id, price, category, product_weight_g,
       is_late, review_score, bad_review, revenue AS order_revenue
FROM product_items JOIN order_facts USING (order_id)
