-- Per normalised OS and formatted ad size: rows, clicks, rate and mean imputed bid floor.
WITH m AS (SELECT coalesce(avg(bidfloor) FILTER (WHERE NOT isnan(bidfloor)), 0.0) AS mean FROM bid_requests)
SELECT CASE WHEN os IS NULL THEN 'no-value'
            WHEN contains(lower(os), 'amazon') THEN 'Amazon'
            WHEN contains(lower(os), 'windows') THEN 'Windows'
            WHEN contains(lower(os), 'android') THEN 'Android'
            WHEN contains(lower(os), 'ios') THEN 'Ios'
            ELSE os END AS os,
       coalesce(CAST(size[1] AS VARCHAR) || 'x' || CAST(size[2] AS VARCHAR), 'no-value') AS size,
       count(*) AS requests, CAST(sum(CASE WHEN label = 'true' THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       sum(CASE WHEN label = 'true' THEN 1 ELSE 0 END) / count(*) AS click_rate,
       avg(CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN m.mean ELSE bidfloor END) AS avg_bidfloor
FROM bid_requests, m
GROUP BY 1, 2
