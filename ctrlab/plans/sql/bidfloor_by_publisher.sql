WITH m AS (SELECT coalesce(avg(bidfloor) FILTER (WHERE NOT isnan(bidfloor)), 0.0) AS mean FROM bid_requests),
r AS (
  SELECT publisher, bidfloor IS NULL OR isnan(bidfloor) AS imputed,
         CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN m.mean ELSE bidfloor END AS f
  FROM bid_requests, m
)
SELECT publisher, count(*) AS requests, count(*) FILTER (WHERE imputed) AS imputed,
       avg(f) AS avg_bidfloor, min(f) AS min_bidfloor, max(f) AS max_bidfloor, stddev_samp(f) AS stddev_bidfloor
FROM r GROUP BY publisher
