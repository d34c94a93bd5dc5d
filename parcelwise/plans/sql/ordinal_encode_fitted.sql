-- Each order's three codes.
-- uses: train_coded_cells
SELECT order_id, split,
       max(value) FILTER (place = 15) AS category_encoded,
       max(value) FILTER (place = 16) AS customer_state_code,
       max(value) FILTER (place = 17) AS seller_state_code
FROM train_coded_cells
GROUP BY order_id, split
