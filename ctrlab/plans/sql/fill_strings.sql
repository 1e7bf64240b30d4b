-- NULL becomes 'no-value' in every text column; other columns unchanged.
SELECT request_id, received_at, coalesce(appOrSite, 'no-value') AS appOrSite, bidfloor,
       coalesce(city, 'no-value') AS city, coalesce(exchange, 'no-value') AS exchange,
       coalesce(impid, 'no-value') AS impid, coalesce(interests, 'no-value') AS interests,
       coalesce(label, 'no-value') AS label, coalesce(media, 'no-value') AS media,
       coalesce(network, 'no-value') AS network, coalesce(os, 'no-value') AS os,
       coalesce(publisher, 'no-value') AS publisher, size, timestamp,
       coalesce(type, 'no-value') AS type, coalesce("user", 'no-value') AS "user"
FROM bid_requests
