-- Click rate of users' first, second, ... requests by event time, each request counted once.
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
SELECT exposure, count(*) AS requests, CAST(sum(click) AS BIGINT) AS clicks, sum(click) / count(*) AS click_rate
FROM (SELECT click, row_number() OVER (PARTITION BY "user" ORDER BY timestamp, request_id) AS exposure
      FROM events WHERE "user" IS NOT NULL)
GROUP BY exposure
