-- The answer to every distinct request.
-- uses: validate_requests, score_requests
SELECT request_id, received_at, if(is_valid, 'scored', 'rejected') AS status,
       prediction_delivery_days, top_features, violations
FROM checked_requests JOIN validate_requests USING (request_id) LEFT JOIN score_requests USING (request_id)
