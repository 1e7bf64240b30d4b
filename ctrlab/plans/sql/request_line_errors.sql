-- Per source file: lines, well formed, malformed, empty and repeated lines.
-- Well formed: one JSON object whose present, non-null fields have the declared JSON types.
WITH l AS (
  SELECT file_name, line_no, line, trim(line, E' \t\r\n') AS txt,
         row_number() OVER (PARTITION BY file_name, line ORDER BY line_no) AS nth
  FROM request_lines
),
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
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE ok) AS parsed, count(*) FILTER (WHERE NOT ok) AS malformed,
       count(*) FILTER (WHERE txt = '') AS empty, count(*) FILTER (WHERE nth > 1) AS repeated
FROM t GROUP BY file_name
