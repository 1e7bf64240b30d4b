-- Placement type 1 to 4 as a double; everything else -1.0.
SELECT request_id,
       CASE WHEN try_cast(trim(type) AS DOUBLE) IN (1, 2, 3, 4) THEN try_cast(trim(type) AS DOUBLE)
            ELSE -1.0 END AS type
FROM bid_requests
