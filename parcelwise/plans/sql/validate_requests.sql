-- Each request's violations.
-- uses: checked_requests
SELECT request_id, faults IS NULL AS is_valid, coalesce(len(faults), 0)::INT AS n_violations,
       array_to_string(faults, ',') AS violations
FROM checked_requests
