-- Scored and rejected requests per date.
-- uses: score_request_stream
SELECT received_at::DATE AS request_date, count(*) AS n_requests,
       count(*) FILTER (status = 'scored') AS n_scored, count(*) FILTER (status = 'rejected') AS n_rejected,
       avg(prediction_delivery_days) AS mean_prediction
FROM score_request_stream
GROUP BY request_date
