-- The ten sizeable categories with the most bad reviews.
-- uses: category_metrics
SELECT row_number() OVER (ORDER BY bad_review_rate DESC, category)::INT AS rank,
       category, n_orders, bad_review_rate, mean_review, late_rate
FROM category_metrics
WHERE n_orders >= 100
QUALIFY rank <= 10
