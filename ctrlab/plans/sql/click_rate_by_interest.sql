-- Per decoded interest: rows carrying it (once per row), clicks, rate, and whether it is a label.
WITH m AS (SELECT map(list(trim(code)), list(trim(label))) AS m FROM interest_codes),
decoded AS (
  SELECT CASE WHEN interests IS NULL THEN 'no-value'
              ELSE array_to_string(list_transform(string_split(interests, ','),
                     lambda t: coalesce(map_extract_value(m.m, trim(t)), trim(t))), ',') END AS txt,
         CASE WHEN label = 'true' THEN 1 ELSE 0 END AS click
  FROM bid_requests, m
),
tok AS (
  SELECT unnest(list_distinct(list_filter(string_split(txt, ','), lambda t: t <> ''))) AS interest, click
  FROM decoded
)
SELECT interest, count(*) AS requests, CAST(sum(click) AS BIGINT) AS clicks,
       sum(click) / count(*) AS click_rate,
       interest IN (SELECT trim(label) FROM interest_codes) AS known
FROM tok GROUP BY interest
