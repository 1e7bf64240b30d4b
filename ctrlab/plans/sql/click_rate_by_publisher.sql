SELECT publisher, count(*) AS requests,
       CAST(sum(CASE WHEN label = 'true' THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       sum(CASE WHEN label = 'true' THEN 1 ELSE 0 END) / count(*) AS click_rate,
       count(DISTINCT "user") AS users
FROM bid_requests GROUP BY publisher
