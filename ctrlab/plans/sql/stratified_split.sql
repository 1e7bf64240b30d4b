-- Keyed 70/30 split within each click class, seed 1.
SELECT request_id, CASE WHEN label = 'true' THEN 1.0 ELSE 0.0 END AS label,
       CASE WHEN CAST(('0x' || substr(md5('1:' || CAST(request_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS split
FROM bid_requests
