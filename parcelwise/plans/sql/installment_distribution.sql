-- Orders by their longest instalment plan, for the 12 shortest.
SELECT max_installments, count(*) AS n_orders
FROM (SELECT max(payment_installments) AS max_installments FROM order_payments GROUP BY order_id)
WHERE max_installments IS NOT NULL
GROUP BY ALL ORDER BY max_installments LIMIT 12
