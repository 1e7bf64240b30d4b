SELECT request_id, CASE WHEN label = 'true' THEN 1.0 ELSE 0.0 END AS label FROM bid_requests
