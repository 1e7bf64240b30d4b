-- NULL or NaN bid floors take the mean of the present values (0.0 when none).
WITH m AS (SELECT coalesce(avg(bidfloor) FILTER (WHERE NOT isnan(bidfloor)), 0.0) AS mean FROM bid_requests)
SELECT request_id, CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN m.mean ELSE bidfloor END AS bidfloor
FROM bid_requests, m
