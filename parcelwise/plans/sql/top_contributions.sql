-- The five largest contributions to each prediction.
-- uses: feature_attribution
SELECT request_id, rank, feature, round_even(contribution, 4) AS contribution
FROM (SELECT *,
             row_number() OVER (PARTITION BY request_id ORDER BY abs(contribution) DESC, place)::INT AS rank
      FROM feature_attribution JOIN feature_rules USING (feature))
WHERE rank <= 5
