-- The 20 publishers with most rows, ties by name; share of all rows.
WITH g AS (
  SELECT publisher, count(*) AS requests,
         CAST(sum(CASE WHEN label = 'true' THEN 1 ELSE 0 END) AS BIGINT) AS clicks
  FROM bid_requests WHERE publisher IS NOT NULL GROUP BY publisher
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, publisher) AS INTEGER) AS rank, publisher, requests, clicks,
       requests / (SELECT count(*) FROM bid_requests) AS share
FROM g ORDER BY requests DESC, publisher LIMIT 20
