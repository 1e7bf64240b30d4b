-- 'WxH' from the first two elements; 'no-value' when either is missing.
SELECT request_id,
       coalesce(CAST(size[1] AS VARCHAR) || 'x' || CAST(size[2] AS VARCHAR), 'no-value') AS size
FROM bid_requests
