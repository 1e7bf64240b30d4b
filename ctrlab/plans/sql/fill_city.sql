SELECT request_id, coalesce(city, 'no-value') AS city FROM bid_requests
