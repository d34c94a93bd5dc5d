-- Delivered revenue per customer state, and its share.
-- uses: state_metrics
SELECT customer_state, revenue, 100 * revenue / nullif(sum(revenue) OVER (), 0) AS revenue_pct
FROM state_metrics
