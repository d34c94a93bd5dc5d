-- The share of seller orders that the ten largest sellers hold.
-- uses: top_sellers
SELECT *, 100 * top10_orders / nullif(total_orders, 0) AS top10_pct
FROM (SELECT count(*) AS n_sellers, coalesce(sum(n_orders), 0)::BIGINT AS total_orders,
             (SELECT coalesce(sum(n_orders), 0)::BIGINT FROM top_sellers) AS top10_orders
      FROM seller_metrics)
