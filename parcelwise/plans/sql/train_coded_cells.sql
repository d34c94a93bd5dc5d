-- The text features as codes in the train split's vocabularies.
-- uses: text_cells
SELECT order_id, split, place, coalesce(code, -1)::INT AS value
FROM text_cells
LEFT JOIN (SELECT DISTINCT place, text, dense_rank() OVER (PARTITION BY place ORDER BY text) - 1 AS code
           FROM text_cells WHERE split = 'train' AND text IS NOT NULL) USING (place, text)
