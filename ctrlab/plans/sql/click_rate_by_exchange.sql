SELECT coalesce(exchange, 'no-value') AS exchange, coalesce(appOrSite, 'no-value') AS appOrSite,
       count(*) AS requests, CAST(sum(CASE WHEN label = 'true' THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       sum(CASE WHEN label = 'true' THEN 1 ELSE 0 END) / count(*) AS click_rate,
       min(bidfloor) FILTER (WHERE NOT isnan(bidfloor)) AS min_bidfloor,
       max(bidfloor) FILTER (WHERE NOT isnan(bidfloor)) AS max_bidfloor,
       avg(bidfloor) FILTER (WHERE NOT isnan(bidfloor)) AS avg_bidfloor
FROM bid_requests GROUP BY 1, 2
