-- Delivered item prices summed per category.
-- uses: item_outcomes
SELECT category, sum(coalesce(price, 0)) AS item_revenue, count(*) AS n_item_rows
FROM item_outcomes
WHERE category IS NOT NULL
GROUP BY ALL
