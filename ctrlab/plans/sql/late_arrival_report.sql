-- Per UTC event date: rows, rows received over an hour after the event, largest lag in seconds.
WITH r AS (
  SELECT CASE WHEN timestamp <= 100000000000 THEN timestamp END AS ts, received_at FROM bid_requests
)
SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS requests,
       count(*) FILTER (WHERE epoch_us(received_at) - ts * 1000000 > 3600000000) AS late,
       CAST(floor(max(epoch_us(received_at) - ts * 1000000) / 1000000) AS BIGINT) AS max_lag_seconds
FROM r GROUP BY 1
