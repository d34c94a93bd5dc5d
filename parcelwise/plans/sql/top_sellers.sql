-- The ten sellers with the most delivered orders.
-- uses: seller_metrics
SELECT row_number() OVER (ORDER BY n_orders DESC, seller_id)::INT AS rank, seller_id, n_orders
FROM seller_metrics
QUALIFY rank <= 10
