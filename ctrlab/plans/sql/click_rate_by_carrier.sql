-- Per decoded carrier name: rows, clicks, rate and distinct raw codes.
WITH names AS (
  SELECT trim(code) AS code,
         CASE WHEN trim(brand) = 'NO_BRAND' THEN trim(operator) ELSE trim(brand) END AS name
  FROM carrier_codes
),
req AS (
  SELECT network, CASE WHEN network = '208-1' THEN '208-01' ELSE network END AS code,
         CASE WHEN label = 'true' THEN 1 ELSE 0 END AS click
  FROM bid_requests
)
SELECT coalesce(names.name, req.code, 'no-value') AS carrier, count(*) AS requests,
       CAST(sum(click) AS BIGINT) AS clicks, sum(click) / count(*) AS click_rate,
       count(DISTINCT req.network) AS codes
FROM req LEFT JOIN names ON names.code = req.code
GROUP BY 1
