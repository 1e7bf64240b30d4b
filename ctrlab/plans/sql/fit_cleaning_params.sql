-- Imputation means of the whole request log and the rows they used.
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE bidfloor IS NOT NULL AND NOT isnan(bidfloor)) AS bidfloor_present,
       count(timestamp) AS timestamp_present,
       coalesce(avg(bidfloor) FILTER (WHERE NOT isnan(bidfloor)), 0.0) AS bidfloor_mean,
       coalesce(round_even(avg(CAST(timestamp AS HUGEINT)), 0), 0.0)::DOUBLE AS timestamp_mean
FROM bid_requests
