-- Historical decoding: literal replacement of each code by its label, rule after rule,
-- ordered by parent number, parent before children, then child number.
WITH RECURSIVE rules AS (
  SELECT row_number() OVER (ORDER BY
           CAST(regexp_extract(trim(code), '^IAB([0-9]+)', 1) AS INTEGER),
           CASE WHEN trim(code) LIKE '%-%' THEN 1 ELSE 0 END,
           CAST(coalesce(nullif(regexp_extract(trim(code), '-([0-9]+)$', 1), ''), '0') AS INTEGER)) AS k,
         trim(code) AS code, trim(label) AS label
  FROM interest_codes
),
rows AS (SELECT row_number() OVER () AS rid, request_id, interests FROM bid_requests),
fold(rid, k, txt) AS (
  SELECT rid, 0, interests FROM rows WHERE interests IS NOT NULL
  UNION ALL
  SELECT f.rid, f.k + 1, replace(f.txt, r.code, r.label)
  FROM fold f JOIN rules r ON r.k = f.k + 1
)
SELECT r.request_id, coalesce(f.txt, 'no-value') AS interests
FROM rows r
LEFT JOIN (SELECT rid, txt FROM fold WHERE k = (SELECT count(*) FROM rules)) f ON f.rid = r.rid
