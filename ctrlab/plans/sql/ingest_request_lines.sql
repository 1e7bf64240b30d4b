-- Typed request fields of every well-formed request line, keyed by file and line number.
WITH l AS (SELECT file_name, line_no, trim(line, E' \t\r\n') AS txt FROM request_lines),
j AS (SELECT *, CASE WHEN json_valid(txt) AND starts_with(txt, '{') THEN CAST(txt AS JSON) END AS js FROM l),
t AS (
  SELECT *,
    js IS NOT NULL
    AND coalesce(json_type(js, '$.request_id') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
    AND coalesce(json_type(js, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
    AND coalesce(json_type(js, '$.bidfloor') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
                 OR (json_type(js, '$.bidfloor') = 'VARCHAR' AND json_extract_string(js, '$.bidfloor') = 'NaN'), true)
    AND coalesce(json_type(js, '$.type') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR', 'NULL'), true)
    AND coalesce(json_type(js, '$.label') IN ('BOOLEAN', 'VARCHAR', 'NULL'), true)
    AND coalesce(json_type(js, '$.size') = 'NULL'
                 OR (json_type(js, '$.size') = 'ARRAY'
                     AND list_bool_and(list_transform(CAST(json_extract(js, '$.size[*]') AS JSON[]),
                                       lambda e: json_type(e) IN ('BIGINT', 'UBIGINT', 'NULL'))) IS NOT false), true)
    AND coalesce(list_bool_and(list_transform(
          ['appOrSite', 'city', 'exchange', 'impid', 'interests', 'media', 'network', 'os', 'publisher', 'user'],
          lambda k: coalesce(json_type(js, '$.' || k) IN ('VARCHAR', 'NULL'), true))), true) AS ok
  FROM j
)
SELECT file_name, line_no,
       CAST(json_extract_string(js, '$.request_id') AS BIGINT) AS request_id,
       json_extract_string(js, '$.appOrSite') AS appOrSite,
       CAST(json_extract_string(js, '$.bidfloor') AS DOUBLE) AS bidfloor,
       json_extract_string(js, '$.city') AS city, json_extract_string(js, '$.exchange') AS exchange,
       json_extract_string(js, '$.impid') AS impid, json_extract_string(js, '$.interests') AS interests,
       json_extract_string(js, '$.label') AS label, json_extract_string(js, '$.media') AS media,
       json_extract_string(js, '$.network') AS network, json_extract_string(js, '$.os') AS os,
       json_extract_string(js, '$.publisher') AS publisher,
       CASE WHEN json_type(js, '$.size') = 'ARRAY' THEN CAST(json_extract(js, '$.size') AS BIGINT[]) END AS size,
       CAST(json_extract_string(js, '$.timestamp') AS BIGINT) AS timestamp,
       json_extract_string(js, '$.type') AS type, json_extract_string(js, '$.user') AS "user"
FROM t WHERE ok
