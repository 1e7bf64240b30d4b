-- Keyed 80/20 split, seed 1: u from the first 8 hex digits of md5('1:' || request_id).
SELECT request_id,
       CASE WHEN CAST(('0x' || substr(md5('1:' || CAST(request_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS split
FROM bid_requests
