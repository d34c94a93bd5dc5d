-- Reviews per score, as a share of all reviews.
SELECT review_score, count(*) AS n_reviews,
       100 * count(*) / (SELECT count(*) FROM order_reviews) AS review_pct
FROM order_reviews
WHERE review_score IS NOT NULL
GROUP BY review_score
