-- Reviews from very early to very late orders.
-- uses: order_facts
SELECT CASE WHEN delay_days > 7 THEN 'very_late' WHEN delay_days > 0 THEN 'late'
            WHEN delay_days > -7 THEN 'on_time' ELSE 'very_early' END AS bucket,
       count(*) AS n_orders, count(review_score) AS n_reviewed, avg(review_score) AS mean_review
FROM order_facts
WHERE delay_days IS NOT NULL
GROUP BY ALL
