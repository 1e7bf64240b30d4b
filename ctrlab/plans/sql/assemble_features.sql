-- The fourteen model inputs of every cleaned request, in table order.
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
sizes AS (SELECT feature, count(*) AS n FROM vocab GROUP BY feature),
indexed AS (
  SELECT c.*, CAST(coalesce(v0.value_index, s0.n) AS DOUBLE) AS appOrSiteindex, CAST(coalesce(v1.value_index, s1.n) AS DOUBLE) AS cityindex, CAST(coalesce(v2.value_index, s2.n) AS DOUBLE) AS exchangeindex, CAST(coalesce(v3.value_index, s3.n) AS DOUBLE) AS impidindex, CAST(coalesce(v4.value_index, s4.n) AS DOUBLE) AS interestsindex, CAST(coalesce(v5.value_index, s5.n) AS DOUBLE) AS mediaindex, CAST(coalesce(v6.value_index, s6.n) AS DOUBLE) AS networkindex, CAST(coalesce(v7.value_index, s7.n) AS DOUBLE) AS osindex, CAST(coalesce(v8.value_index, s8.n) AS DOUBLE) AS publisherindex, CAST(coalesce(v9.value_index, s9.n) AS DOUBLE) AS sizeindex, CAST(coalesce(v10.value_index, s10.n) AS DOUBLE) AS userindex
  FROM cleaned c
  LEFT JOIN vocab v0 ON v0.feature = 'appOrSite' AND v0.value = c."appOrSite"
  LEFT JOIN sizes s0 ON s0.feature = 'appOrSite'
  LEFT JOIN vocab v1 ON v1.feature = 'city' AND v1.value = c."city"
  LEFT JOIN sizes s1 ON s1.feature = 'city'
  LEFT JOIN vocab v2 ON v2.feature = 'exchange' AND v2.value = c."exchange"
  LEFT JOIN sizes s2 ON s2.feature = 'exchange'
  LEFT JOIN vocab v3 ON v3.feature = 'impid' AND v3.value = c."impid"
  LEFT JOIN sizes s3 ON s3.feature = 'impid'
  LEFT JOIN vocab v4 ON v4.feature = 'interests' AND v4.value = c."interests"
  LEFT JOIN sizes s4 ON s4.feature = 'interests'
  LEFT JOIN vocab v5 ON v5.feature = 'media' AND v5.value = c."media"
  LEFT JOIN sizes s5 ON s5.feature = 'media'
  LEFT JOIN vocab v6 ON v6.feature = 'network' AND v6.value = c."network"
  LEFT JOIN sizes s6 ON s6.feature = 'network'
  LEFT JOIN vocab v7 ON v7.feature = 'os' AND v7.value = c."os"
  LEFT JOIN sizes s7 ON s7.feature = 'os'
  LEFT JOIN vocab v8 ON v8.feature = 'publisher' AND v8.value = c."publisher"
  LEFT JOIN sizes s8 ON s8.feature = 'publisher'
  LEFT JOIN vocab v9 ON v9.feature = 'size' AND v9.value = c."size"
  LEFT JOIN sizes s9 ON s9.feature = 'size'
  LEFT JOIN vocab v10 ON v10.feature = 'user' AND v10.value = c."user"
  LEFT JOIN sizes s10 ON s10.feature = 'user'
),
feats AS (SELECT request_id, [CAST("appOrSiteindex" AS DOUBLE), CAST("bidfloor" AS DOUBLE), CAST("cityindex" AS DOUBLE), CAST("exchangeindex" AS DOUBLE), CAST("impidindex" AS DOUBLE), CAST("interestsindex" AS DOUBLE), CAST("mediaindex" AS DOUBLE), CAST("networkindex" AS DOUBLE), CAST("osindex" AS DOUBLE), CAST("publisherindex" AS DOUBLE), CAST("sizeindex" AS DOUBLE), CAST("timestamp" AS DOUBLE), CAST("type" AS DOUBLE), CAST("userindex" AS DOUBLE)] AS features FROM indexed)
SELECT request_id, features FROM feats
