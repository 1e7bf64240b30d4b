-- First keyword of amazon, windows, android, ios in the lower-cased text names the family.
SELECT request_id,
       CASE WHEN os IS NULL THEN 'no-value'
            WHEN contains(lower(os), 'amazon') THEN 'Amazon'
            WHEN contains(lower(os), 'windows') THEN 'Windows'
            WHEN contains(lower(os), 'android') THEN 'Android'
            WHEN contains(lower(os), 'ios') THEN 'Ios'
            ELSE os END AS os
FROM bid_requests
