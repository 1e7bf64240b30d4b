-- Request ids with two or more rows: copies, distinct rows, first and last receipt.
WITH d AS (
  SELECT request_id, count(*) AS n, min(received_at) AS f, max(received_at) AS l
  FROM bid_requests GROUP BY ALL
)
SELECT b.request_id, count(*) AS copies,
       count(DISTINCT (b.received_at, b.appOrSite, b.bidfloor, b.city, b.exchange, b.impid, b.interests, b.label,
                       b.media, b.network, b.os, b.publisher, b.size, b.timestamp, b.type, b."user")) AS distinct_rows,
       min(b.received_at) AS first_received, max(b.received_at) AS last_received
FROM bid_requests b GROUP BY b.request_id HAVING count(*) >= 2
