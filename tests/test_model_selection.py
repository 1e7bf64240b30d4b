"""Backtests, tuning and refreshing of click models on made-up requests with a known signal."""

import random

import pytest
from ctrlab.operators.model import ClickModel
from ctrlab.plans.modeling import train_on_table
from tests.helpers import request_row, requests_df

MONDAY = 1772409600  # 2026-03-02 00:00 UTC
WEEK = 7 * 86400


def requests(first, n, seed):
    """Requests whose clicks depend on the placement type, spread over three weeks."""
    rng, rows = random.Random(seed), []
    for k in range(first, first + n):
        kind = rng.choice("1234")
        clicked = rng.random() < (0.7 if kind == "1" else 0.1)
        rows.append(request_row(k, type=kind, label="true" if clicked else "false", os=rng.choice(["ios", "android", None]),
                                city=rng.choice(["Lyon", None]), bidfloor=rng.choice([None, 0.5, 1.25]),
                                timestamp=MONDAY + rng.randrange(3 * WEEK)))
    return rows


@pytest.fixture(scope="module")
def log(spark):
    return requests_df(spark, requests(0, 600, 1)).persist()


def test_any_table_can_be_trained_on(spark, tmp_path):
    rows = [(k, "red" if k % 2 else "blue", float(k % 5), [k], float(k % 2)) for k in range(80)]
    table = spark.createDataFrame(rows, "request_id long, colour string, price double, tags array<long>, label double")
    got = train_on_table(table, str(tmp_path / "m")).collect()
    assert [tuple(row) for row in got] == [("colour", 0, True, 2, 1.0), ("price", 1, False, None, 1.0)]
    assert ClickModel.load(spark, str(tmp_path / "m")).inputs == ["colour", "price"]
