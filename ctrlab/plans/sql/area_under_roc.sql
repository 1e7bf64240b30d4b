-- Trapezoidal ROC area of the bid-floor score.
WITH m AS (SELECT coalesce(avg(bidfloor) FILTER (WHERE NOT isnan(bidfloor)), 0.0) AS mean FROM bid_requests),
pairs AS (
  SELECT CASE WHEN bidfloor IS NULL OR isnan(bidfloor) THEN m.mean ELSE bidfloor END AS score,
         CASE WHEN label = 'true' THEN 1.0 ELSE 0.0 END AS label
  FROM bid_requests, m
),
g AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
      FROM pairs GROUP BY score),
c AS (SELECT threshold, pos, neg,
             CAST(sum(pos) OVER (ORDER BY threshold DESC) AS BIGINT) AS tp,
             CAST(sum(neg) OVER (ORDER BY threshold DESC) AS BIGINT) AS fp,
             CAST(sum(pos) OVER () AS BIGINT) AS P, CAST(sum(neg) OVER () AS BIGINT) AS N,
             row_number() OVER (ORDER BY threshold DESC) AS rk
      FROM g)
SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(neg * (tp - pos / 2.0)) / (sum(pos) * sum(neg)) END AS auc,
       CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives FROM c
