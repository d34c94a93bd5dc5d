-- Each distinct request with its feature values and its list of faults.
-- uses: feature_rules
WITH bodies AS (
    SELECT request_id, received_at, unnest(range(1, 18)) AS place,
           if(json_valid(request_body) AND regexp_matches(request_body, '^\s*\{'), request_body, NULL) AS body
    FROM (SELECT DISTINCT * FROM scoring_requests)),
fields AS (
    SELECT *, json_extract(body, '$.' || feature)::VARCHAR AS sent,
           CASE WHEN sent = 'true' THEN 1 WHEN sent = 'false' THEN 0
                WHEN regexp_full_match(sent, '"?-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"?')
                THEN try_cast(trim(sent, '"') AS DOUBLE) END AS value,
           CASE WHEN coalesce(sent, 'null') = 'null' THEN 'missing'
                WHEN value IS NULL OR NOT isfinite(value) OR (whole AND value != floor(value)) THEN 'type'
                WHEN value < low OR value > high THEN 'range' END AS fault
    FROM bodies JOIN feature_rules USING (place))
SELECT request_id, received_at, list(value ORDER BY place) AS x,
       CASE WHEN count(body) = 0 THEN ['body:malformed']
            ELSE list(feature || ':' || fault ORDER BY place) FILTER (fault IS NOT NULL) END AS faults
FROM fields
GROUP BY request_id, received_at
