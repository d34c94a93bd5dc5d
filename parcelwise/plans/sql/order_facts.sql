-- One fact row per delivered order.
-- uses: delivered, product_items
SELECT order_id, delay_days, is_late, revenue, freight, n_items, payment_value, max_installments,
       n_payments, customer_state, review_score, coalesce(review_score <= 2, false) AS bad_review
FROM delivered
LEFT JOIN (SELECT order_id, sum(coalesce(price, 0)) AS revenue,
                  sum(coalesce(freight_value, 0)) AS freight, count(*) AS n_items
           FROM product_items GROUP BY order_id) USING (order_id)
LEFT JOIN (SELECT order_id,
                  coalesce(sum(payment_value) FILTER (NOT isnan(payment_value)), 0) AS payment_value,
                  max(payment_installments) AS max_installments, max(payment_sequential) AS n_payments
           FROM order_payments GROUP BY order_id) USING (order_id)
LEFT JOIN (SELECT order_id, max(review_score) AS review_score
           FROM order_reviews GROUP BY order_id) USING (order_id)
LEFT JOIN customers USING (customer_id)
