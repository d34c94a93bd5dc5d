-- The valid requests' values per month and feature, in units of the default model's scaler.
-- uses: feature_attribution
SELECT date_trunc('month', received_at)::DATE AS request_month, feature, count(*) AS n_requests,
       avg(scaled_value) AS mean_shift, stddev_pop(scaled_value) AS spread_ratio,
       count(*) FILTER (abs(scaled_value) > 3) AS n_unusual
FROM feature_attribution JOIN checked_requests USING (request_id)
GROUP BY request_month, feature
