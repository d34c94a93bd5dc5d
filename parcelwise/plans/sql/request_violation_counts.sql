-- Requests per field and fault.
-- uses: checked_requests
SELECT split_part(entry, ':', 1) AS field, split_part(entry, ':', 2) AS reason, count(*) AS n_requests,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT received_at, unnest(faults) AS entry FROM checked_requests)
GROUP BY ALL
