-- Missing city, network and os of each request, taken from the same user's latest earlier request that has one.
WITH first_copy AS (
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at,
           appOrSite NULLS FIRST, bidfloor NULLS FIRST, city NULLS FIRST, exchange NULLS FIRST, impid NULLS FIRST,
           interests NULLS FIRST, label NULLS FIRST, media NULLS FIRST, network NULLS FIRST, os NULLS FIRST,
           publisher NULLS FIRST, size NULLS FIRST, timestamp NULLS FIRST, type NULLS FIRST, "user" NULLS FIRST) AS rn
  FROM bid_requests
) WHERE rn = 1
), present AS (
  SELECT request_id, "user", CASE WHEN "user" IS NOT NULL AND timestamp <= 100000000000 THEN timestamp END AS t,
         nullif(city, 'no-value') AS city, nullif(network, 'no-value') AS network, nullif(os, 'no-value') AS os
  FROM first_copy
), past AS (
  SELECT *,
         max({'t': t, 'r': request_id, 'v': city}) FILTER (city IS NOT NULL) OVER earlier AS c,
         max({'t': t, 'r': request_id, 'v': network}) FILTER (network IS NOT NULL) OVER earlier AS n,
         max({'t': t, 'r': request_id, 'v': os}) FILTER (os IS NOT NULL) OVER earlier AS o
  FROM present WHERE t IS NOT NULL
  WINDOW earlier AS (PARTITION BY "user" ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
  UNION ALL
  SELECT *, NULL, NULL, NULL FROM present WHERE t IS NULL
)
SELECT request_id, coalesce(city, c.v) AS city, coalesce(network, n.v) AS network, coalesce(os, o.v) AS os,
       CAST((city IS NULL AND c IS NOT NULL) AS INT) + CAST((network IS NULL AND n IS NOT NULL) AS INT)
       + CAST((os IS NULL AND o IS NOT NULL) AS INT) AS filled
FROM past
