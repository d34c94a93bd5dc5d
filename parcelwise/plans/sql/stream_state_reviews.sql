-- Review quality per customer state.
-- uses: order_facts
SELECT customer_state, count(*) AS n_reviewed, avg(review_score) AS mean_review,
       count(*) FILTER (bad_review) AS n_bad
FROM order_facts
WHERE customer_state IS NOT NULL AND review_score IS NOT NULL
GROUP BY customer_state
