-- One row per request id: the earliest received copy; copies that tie on receipt time are
-- ordered by their remaining columns, NULLs first, and the smallest is kept.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at,
           appOrSite NULLS FIRST, bidfloor NULLS FIRST, city NULLS FIRST, exchange NULLS FIRST, impid NULLS FIRST,
           interests NULLS FIRST, label NULLS FIRST, media NULLS FIRST, network NULLS FIRST, os NULLS FIRST,
           publisher NULLS FIRST, size NULLS FIRST, timestamp NULLS FIRST, type NULLS FIRST, "user" NULLS FIRST) AS rn
  FROM bid_requests
) WHERE rn = 1
