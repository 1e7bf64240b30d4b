-- Missing (NULL, or 'no-value' in text) rows and whole percentage per column.
WITH c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE request_id IS NULL) AS request_id,
    count(*) FILTER (WHERE received_at IS NULL) AS received_at,
    count(*) FILTER (WHERE appOrSite IS NULL OR appOrSite = 'no-value') AS appOrSite,
    count(*) FILTER (WHERE bidfloor IS NULL) AS bidfloor,
    count(*) FILTER (WHERE city IS NULL OR city = 'no-value') AS city,
    count(*) FILTER (WHERE exchange IS NULL OR exchange = 'no-value') AS exchange,
    count(*) FILTER (WHERE impid IS NULL OR impid = 'no-value') AS impid,
    count(*) FILTER (WHERE interests IS NULL OR interests = 'no-value') AS interests,
    count(*) FILTER (WHERE label IS NULL OR label = 'no-value') AS label,
    count(*) FILTER (WHERE media IS NULL OR media = 'no-value') AS media,
    count(*) FILTER (WHERE network IS NULL OR network = 'no-value') AS network,
    count(*) FILTER (WHERE os IS NULL OR os = 'no-value') AS os,
    count(*) FILTER (WHERE publisher IS NULL OR publisher = 'no-value') AS publisher,
    count(*) FILTER (WHERE size IS NULL) AS size,
    count(*) FILTER (WHERE timestamp IS NULL) AS timestamp,
    count(*) FILTER (WHERE type IS NULL OR type = 'no-value') AS type,
    count(*) FILTER (WHERE "user" IS NULL OR "user" = 'no-value') AS "user"
  FROM bid_requests
)
SELECT column_name, missing_rows,
       CASE WHEN n > 0 THEN floor(100 * missing_rows / n)::DOUBLE END AS missing_percent
FROM (UNPIVOT c ON COLUMNS(* EXCLUDE (n)) INTO NAME column_name VALUE missing_rows)
