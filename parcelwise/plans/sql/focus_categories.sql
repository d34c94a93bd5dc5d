-- The 15 categories to fix first.
-- uses: category_metrics
SELECT row_number() OVER (ORDER BY focus_score DESC NULLS LAST, category)::INT AS rank,
       category, focus_score, revenue, n_orders, mean_review, late_rate, bad_review_rate
FROM (SELECT *, max(revenue) OVER () AS largest,
             CASE WHEN isfinite(largest) AND largest != 0
                  THEN 0.4 * revenue / largest + 0.35 * (1 - mean_review / 5) + 0.25 * late_rate
             END AS focus_score
      FROM category_metrics)
WHERE n_orders >= 200
QUALIFY rank <= 15
