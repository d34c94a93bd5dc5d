-- Revenue against bad reviews for the eight most urgent categories.
-- uses: focus_categories
SELECT rank, category, revenue / 1e6 AS revenue_millions, 100 * bad_review_rate AS bad_review_pct
FROM focus_categories
WHERE rank <= 8
