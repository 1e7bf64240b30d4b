"""Requests settled from two streams, against a plain computation over all made-up lines and clicks."""

import datetime as dt
import json
import random

import pytest

from ctrlab.schema import CLICK_LOG_SCHEMA, REQUEST_LINE_SCHEMA
from ctrlab.streaming.jobs import read_batches
from ctrlab.streaming.outcomes import OUTCOME_COLUMNS, outcome_stream
from ctrlab.streaming.sources import click_stream, line_stream, run_to_end

START = dt.datetime(2026, 3, 2)
DAY = dt.timedelta(hours=24)


def made_up_streams():
    """Lines by file and number, clicks by time; some repeated, undated, early, late or without a request."""
    rng = random.Random(3)
    events = {key: START + dt.timedelta(minutes=rng.randrange(5 * 1440)) for key in range(120)}
    lines, clicks = [], []
    for at, key in sorted((at, key) for key, at in events.items()):
        seconds = int((at - dt.datetime(1970, 1, 1)).total_seconds())
        stamp = {0: None, 1: -5, 2: seconds * 1000}.get(key, seconds)
        text = json.dumps({"request_id": key, "timestamp": stamp})
        lines += [(f"f{at:%d}", len(lines), text)] * rng.choice([1, 1, 2])
        if key % 7 == 0:
            # The same id again, with another time: the first line counts.
            lines.append((f"f{at:%d}", len(lines), json.dumps({"request_id": key, "timestamp": seconds + 90_000})))
        for hours in rng.sample([-1, 0, 3, 5, 24, 25], rng.choice([0, 0, 1, 2])):
            clicks += [(len(clicks), key, at + dt.timedelta(hours=hours))] * rng.choice([1, 2])
    clicks += [(1000, None, START + 4 * DAY), (1001, 999, START + dt.timedelta(hours=30))]
    # The click log ends with the last day's requests, so some of these stay open.
    return sorted(lines), sorted((click for click in clicks if click[2] < START + 5 * DAY), key=lambda click: click[2])


def expected_outcomes(lines, clicks):
    first, latest, found = {}, max(click[2] for click in clicks), set()
    for _, _, text in lines:
        request = json.loads(text)
        first.setdefault(request["request_id"], request["timestamp"])
    for key, stamp in first.items():
        if stamp is None or not 0 <= stamp <= 10**11:
            continue
        at = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=stamp)
        own = [time for _, request, time in clicks if request == key and at <= time <= at + DAY]
        if own:
            found.add((key, True, min(own)))
        elif latest > at + DAY:
            found.add((key, False, at + DAY))
    return found


@pytest.mark.parametrize("order", ["lclclc", "lllccc", "ccclll"])
def test_outcomes_do_not_depend_on_which_stream_leads(spark, tmp_path, order):
    lines, clicks = made_up_streams()
    folder = {name: str(tmp_path / name) for name in ("l", "c", "out", "state", "checkpoint")}
    spark.createDataFrame([], REQUEST_LINE_SCHEMA).write.parquet(f"{folder['l']}/0")
    spark.createDataFrame([], CLICK_LOG_SCHEMA).write.parquet(f"{folder['c']}/0")
    parts = {"l": (lines, REQUEST_LINE_SCHEMA), "c": (clicks, CLICK_LOG_SCHEMA)}
    taken = {"l": 0, "c": 0}
    for name in order:
        rows, schema = parts[name]
        part = taken[name] = taken[name] + 1
        chunk = rows[(part - 1) * len(rows) // 3:part * len(rows) // 3]
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(f"{folder[name]}/{part}")
        run_to_end(outcome_stream(line_stream(spark, folder["l"]), click_stream(spark, folder["c"]),
                                  folder["out"], folder["state"], folder["checkpoint"]))
    got = [tuple(row) for row in read_batches(spark, folder["out"], OUTCOME_COLUMNS).collect()]
    expected = expected_outcomes(lines, clicks)
    assert len(got) == len(set(got)) and set(got) == expected
    assert {clicked for _, clicked, _ in expected} == {True, False} and len(expected) < 117
