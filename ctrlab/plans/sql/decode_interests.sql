-- Interest codes replaced by trimmed labels token by token; unknown tokens kept trimmed.
WITH m AS (SELECT map(list(trim(code)), list(trim(label))) AS m FROM interest_codes)
SELECT b.request_id,
       CASE WHEN b.interests IS NULL THEN 'no-value'
            ELSE array_to_string(list_transform(string_split(b.interests, ','),
                   lambda t: coalesce(map_extract_value(m.m, trim(t)), trim(t))), ',')
       END AS interests
FROM bid_requests b, m
