SELECT request_id, coalesce(impid, 'no-value') AS impid FROM bid_requests
