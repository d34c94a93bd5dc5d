-- The headline figures of the operations report.
-- uses: margin_summary, seller_concentration, seller_risk_summary, focus_categories, focus_states
SELECT 'margins' AS section,
       unnest(['total_revenue', 'total_payment', 'freight_pct', 'mean_payment',
               'mean_installments']) AS metric,
       NULL::VARCHAR AS label,
       unnest([total_revenue, total_payment, freight_pct, mean_payment, mean_installments]) AS value
FROM margin_summary
UNION ALL
SELECT 'sellers', unnest(['n_sellers', 'total_orders', 'top10_pct']), NULL,
       unnest([n_sellers, total_orders, top10_pct])
FROM seller_concentration
UNION ALL
SELECT 'sellers', unnest(['n_late_sellers', 'n_low_review_sellers']), NULL,
       unnest([n_late_sellers, n_low_review_sellers])
FROM seller_risk_summary
UNION ALL
SELECT 'reviews', unnest(['bad_review_pct', 'mean_review_late', 'mean_review_on_time']), NULL,
       unnest([100 * avg(bad_review::INT), avg(review_score) FILTER (is_late),
               avg(review_score) FILTER (NOT is_late)])
FROM order_facts
UNION ALL
SELECT 'focus', 'top_category', max(category), max(focus_score) FROM focus_categories WHERE rank = 1
UNION ALL
SELECT 'focus', 'top_state', max(customer_state), max(focus_score) FROM focus_states WHERE rank = 1
