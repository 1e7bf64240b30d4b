-- Requests and clicks of the same publisher and the same user at strictly earlier event times.
WITH first_copy AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at,
           appOrSite NULLS FIRST, bidfloor NULLS FIRST, city NULLS FIRST, exchange NULLS FIRST, impid NULLS FIRST,
           interests NULLS FIRST, label NULLS FIRST, media NULLS FIRST, network NULLS FIRST, os NULLS FIRST,
           publisher NULLS FIRST, size NULLS FIRST, timestamp NULLS FIRST, type NULLS FIRST, "user" NULLS FIRST) AS rn
  FROM bid_requests
) WHERE rn = 1
), events AS (
  SELECT request_id, publisher, "user", timestamp, CASE WHEN label = 'true' THEN 1 ELSE 0 END AS click
  FROM first_copy WHERE timestamp <= 100000000000
)
SELECT request_id,
       CASE WHEN publisher IS NOT NULL THEN count(*) OVER p END AS publisher_requests,
       CASE WHEN publisher IS NOT NULL THEN CAST(coalesce(sum(click) OVER p, 0) AS BIGINT) END AS publisher_clicks,
       CASE WHEN "user" IS NOT NULL THEN count(*) OVER u END AS user_requests,
       CASE WHEN "user" IS NOT NULL THEN CAST(coalesce(sum(click) OVER u, 0) AS BIGINT) END AS user_clicks
FROM events
WINDOW p AS (PARTITION BY publisher ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY "user" ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
