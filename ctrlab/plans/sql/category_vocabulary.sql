-- Per text feature of the cleaned log: value, rows, rank by rows desc then value.
WITH m AS (SELECT map(list(trim(code)), list(trim(label))) AS m FROM interest_codes),
names AS (
  SELECT trim(code) AS code, CASE WHEN trim(brand) = 'NO_BRAND' THEN trim(operator) ELSE trim(brand) END AS name
  FROM carrier_codes
),
stats AS (
  SELECT coalesce(avg(bidfloor) FILTER (WHERE NOT isnan(bidfloor)), 0.0) AS bmean,
         coalesce(round_even(avg(CAST(timestamp AS HUGEINT)), 0), 0.0)::DOUBLE AS tmean
  FROM bid_requests
),
cleaned AS (
  SELECT b.request_id, b.received_at, coalesce(b.appOrSite, 'no-value') AS appOrSite,
         CASE WHEN b.bidfloor IS NULL OR isnan(b.bidfloor) THEN stats.bmean ELSE b.bidfloor END AS bidfloor,
         coalesce(b.city, 'no-value') AS city, coalesce(b.exchange, 'no-value') AS exchange,
         coalesce(b.impid, 'no-value') AS impid,
         CASE WHEN b.interests IS NULL THEN 'no-value'
              ELSE array_to_string(list_transform(string_split(b.interests, ','),
                     lambda t: coalesce(map_extract_value(m.m, trim(t)), trim(t))), ',') END AS interests,
         coalesce(b.label, 'no-value') AS label, coalesce(b.media, 'no-value') AS media,
         coalesce(n.name, CASE WHEN b.network = '208-1' THEN '208-01' ELSE b.network END, 'no-value') AS network,
         CASE WHEN b.os IS NULL THEN 'no-value'
              WHEN contains(lower(b.os), 'amazon') THEN 'Amazon'
              WHEN contains(lower(b.os), 'windows') THEN 'Windows'
              WHEN contains(lower(b.os), 'android') THEN 'Android'
              WHEN contains(lower(b.os), 'ios') THEN 'Ios'
              ELSE b.os END AS os,
         coalesce(b.publisher, 'no-value') AS publisher,
         coalesce(CAST(b.size[1] AS VARCHAR) || 'x' || CAST(b.size[2] AS VARCHAR), 'no-value') AS size,
         coalesce(CAST(b.timestamp AS DOUBLE), stats.tmean) AS timestamp,
         CASE WHEN try_cast(trim(b.type) AS DOUBLE) IN (1, 2, 3, 4) THEN try_cast(trim(b.type) AS DOUBLE)
              ELSE -1.0 END AS type,
         coalesce(b."user", 'no-value') AS "user"
  FROM bid_requests b CROSS JOIN m CROSS JOIN stats
  LEFT JOIN names n ON n.code = (CASE WHEN b.network = '208-1' THEN '208-01' ELSE b.network END)
),
vocab AS (
  SELECT feature, value, count(*) AS row_count,
         row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, value) - 1 AS value_index
  FROM (UNPIVOT (SELECT "appOrSite", "city", "exchange", "impid", "interests", "media", "network", "os", "publisher", "size", "user" FROM cleaned) ON COLUMNS(*) INTO NAME feature VALUE value)
  GROUP BY feature, value
),
sizes AS (SELECT feature, count(*) AS n FROM vocab GROUP BY feature)
SELECT feature, value, row_count, CAST(value_index AS BIGINT) AS value_index FROM vocab
