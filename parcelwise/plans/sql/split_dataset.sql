-- The seeded 60, 20, 20 split of the modelled orders.
-- uses: modelled_orders
SELECT order_id,
       CASE WHEN place <= n * 6 // 10 THEN 'train'
            WHEN place <= n * 6 // 10 + n * 2 // 10 THEN 'val' ELSE 'test' END AS split
FROM (SELECT order_id, count(*) OVER () AS n,
             row_number() OVER (ORDER BY md5('42:' || order_id), order_id) AS place
      FROM modelled_orders)
