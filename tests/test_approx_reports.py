"""Approximate reports stay within their stated error bounds against exact counts."""

import math

import duckdb
import pytest

from ctrlab.plans import reports


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_distinct_users_within_five_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = {r["publisher"]: (r["requests"], r["approx_users"])
           for r in reports.approx_distinct_users_by_publisher(spark, d).collect()}
    exact = duckdb.sql(f"SELECT publisher, count(*), count(DISTINCT \"user\") FROM '{d}/bid_requests.parquet' "
                       "WHERE publisher IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for publisher, n, users in exact:
        rows, approx = got[publisher]
        assert rows == n and approx <= rows and abs(approx - users) <= 0.05 * users


def test_quantiles_within_one_percent_of_rank(spark, odd_dir):
    path = f"{odd_dir}/bid_requests.parquet"
    for r in reports.approx_bidfloor_quantiles(spark, odd_dir).collect():
        cond = "exchange IS NULL" if r["exchange"] is None else f"exchange = '{r['exchange']}'"
        values = sorted(v for (v,) in duckdb.sql(
            f"SELECT bidfloor FROM '{path}' WHERE {cond} AND bidfloor IS NOT NULL AND NOT isnan(bidfloor)").fetchall())
        assert len(values) == r["values"]
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(values)


def test_top_interests_bounds(spark, odd_dir):
    counts = dict(duckdb.sql(
        f"SELECT tok, count(*) FROM (SELECT trim(unnest(string_split(interests, ','))) AS tok "
        f"FROM '{odd_dir}/bid_requests.parquet' WHERE interests IS NOT NULL) WHERE tok <> '' GROUP BY tok").fetchall())
    total = sum(counts.values())
    got = {r["token"]: r["approx_count"] for r in reports.approx_top_interests(spark, odd_dir).collect()}
    assert len(got) <= 50
    assert {t for t, n in counts.items() if n >= 0.01 * total} <= set(got)
    for token, approx in got.items():
        assert counts[token] >= 0.005 * total and abs(approx - counts[token]) <= 0.001 * total
