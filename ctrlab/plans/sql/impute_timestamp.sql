-- Timestamp as a double; NULL takes the mean rounded half to even (0.0 when none).
WITH m AS (SELECT coalesce(round_even(avg(CAST(timestamp AS HUGEINT)), 0), 0.0)::DOUBLE AS mean FROM bid_requests)
SELECT request_id, coalesce(CAST(timestamp AS DOUBLE), m.mean) AS timestamp
FROM bid_requests, m
