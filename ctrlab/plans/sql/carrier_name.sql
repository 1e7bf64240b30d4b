-- Carrier display name: the operator when the brand is the NO_BRAND sentinel, else the brand.
SELECT trim(code) AS code,
       CASE WHEN trim(brand) = 'NO_BRAND' THEN trim(operator) ELSE trim(brand) END AS name
FROM carrier_codes
