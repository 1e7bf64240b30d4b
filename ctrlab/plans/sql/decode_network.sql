-- Carrier code replaced by the carrier name after the 208-1 alias; unknown codes kept.
WITH names AS (
  SELECT trim(code) AS code,
         CASE WHEN trim(brand) = 'NO_BRAND' THEN trim(operator) ELSE trim(brand) END AS name
  FROM carrier_codes
),
req AS (SELECT request_id, CASE WHEN network = '208-1' THEN '208-01' ELSE network END AS code FROM bid_requests)
SELECT req.request_id, coalesce(names.name, req.code, 'no-value') AS network
FROM req LEFT JOIN names ON names.code = req.code
