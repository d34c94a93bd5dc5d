-- Sellers who are often late or poorly reviewed.
-- uses: seller_metrics
SELECT seller_id, n_orders, late_rate, mean_review,
       late_rate > 0.15 AS often_late, coalesce(mean_review < 4, false) AS low_review
FROM seller_metrics
WHERE often_late OR low_review
