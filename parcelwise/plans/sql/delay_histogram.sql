-- Delay against the estimate in 50 equal bins, compared in whole microseconds.
-- uses: delivered
WITH span AS (
    SELECT min(delay_micros)::HUGEINT - if(min(delay_micros) = max(delay_micros), 43200000000, 0) AS low,
           coalesce(nullif(max(delay_micros) - min(delay_micros), 0), 86400000000)::HUGEINT AS width
    FROM delivered HAVING count(delay_micros) > 0),
bins AS (SELECT *, unnest(range(1, 51))::INT AS bin FROM span)
SELECT bin,
       (50 * low + (bin - 1) * width) / 50 / 86400e6 AS bin_low,
       (50 * low + bin * width) / 50 / 86400e6 AS bin_high,
       count(delay_micros) AS n_orders
FROM bins
LEFT JOIN delivered ON 50 * (delay_micros - low) >= (bin - 1) * width
                   AND (50 * (delay_micros - low) < bin * width OR bin = 50)
GROUP BY ALL
