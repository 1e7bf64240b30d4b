SELECT label AS label_text, CASE WHEN label = 'true' THEN 1.0 ELSE 0.0 END AS encoded, count(*) AS requests
FROM bid_requests GROUP BY label
