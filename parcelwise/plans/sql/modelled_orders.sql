-- Delivered orders with an approval time and at least one item.
-- uses: delivered
SELECT * FROM delivered
WHERE order_approved_at IS NOT NULL AND order_id IN (SELECT order_id FROM order_items)
