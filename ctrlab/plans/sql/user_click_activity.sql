SELECT "user", count(*) AS requests, CAST(sum(CASE WHEN label = 'true' THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       count(DISTINCT publisher) AS publishers,
       min(timestamp) FILTER (WHERE timestamp < 100000000000) AS first_seen,
       max(timestamp) FILTER (WHERE timestamp < 100000000000) AS last_seen
FROM bid_requests WHERE "user" IS NOT NULL GROUP BY "user"
