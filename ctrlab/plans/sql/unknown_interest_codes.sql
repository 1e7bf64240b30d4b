-- Trimmed non-empty tokens that equal no trimmed code: occurrences and rows carrying them.
WITH r AS (
  SELECT row_number() OVER () AS rid,
         list_filter(list_transform(string_split(interests, ','), lambda t: trim(t)), lambda t: t <> '') AS toks
  FROM bid_requests WHERE interests IS NOT NULL
),
t AS (SELECT rid, unnest(toks) AS token FROM r)
SELECT token, count(*) AS occurrences, count(DISTINCT rid) AS requests
FROM t WHERE token NOT IN (SELECT trim(code) FROM interest_codes)
GROUP BY token
