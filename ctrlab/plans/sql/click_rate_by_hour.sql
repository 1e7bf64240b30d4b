-- Per UTC event date and hour of the epoch-second timestamp (millisecond mistakes left out).
SELECT CAST(to_timestamp(timestamp) AT TIME ZONE 'UTC' AS DATE) AS event_date,
       CAST(hour(to_timestamp(timestamp) AT TIME ZONE 'UTC') AS INTEGER) AS event_hour,
       count(*) AS requests, CAST(sum(CASE WHEN label = 'true' THEN 1 ELSE 0 END) AS BIGINT) AS clicks,
       sum(CASE WHEN label = 'true' THEN 1 ELSE 0 END) / count(*) AS click_rate
FROM bid_requests
WHERE timestamp IS NOT NULL AND timestamp <= 100000000000
GROUP BY 1, 2
