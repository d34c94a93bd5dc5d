-- The summary of each modelled order's items.
-- uses: baskets, modelled_orders
SELECT baskets.* FROM baskets JOIN modelled_orders USING (order_id)
