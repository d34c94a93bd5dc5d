-- Delivered orders per seller in 50 equal bins.
-- uses: seller_metrics
WITH span AS (
    SELECT min(n_orders) - if(min(n_orders) = max(n_orders), 0.5, 0) AS low,
           greatest(max(n_orders) - min(n_orders), 1) AS width
    FROM seller_metrics HAVING count(*) > 0),
bins AS (SELECT *, unnest(range(1, 51))::INT AS bin FROM span)
SELECT bin, low + (bin - 1) * width / 50 AS bin_low, low + bin * width / 50 AS bin_high,
       count(seller_id) AS n_sellers
FROM bins
LEFT JOIN seller_metrics ON 50 * (n_orders - low) >= (bin - 1) * width
                        AND (50 * (n_orders - low) < bin * width OR bin = 50)
GROUP BY ALL
