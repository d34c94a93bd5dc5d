-- The ten customer states to fix first.
-- uses: state_metrics
SELECT row_number() OVER (ORDER BY focus_score DESC NULLS LAST, customer_state)::INT AS rank,
       customer_state, focus_score, revenue, n_orders, mean_review, late_rate, bad_review_rate
FROM (SELECT *, max(revenue) OVER () AS largest,
             CASE WHEN isfinite(largest) AND largest != 0
                  THEN 0.4 * revenue / largest + 0.3 * (1 - mean_review / 5) + 0.3 * late_rate
             END AS focus_score
      FROM state_metrics)
QUALIFY rank <= 10
