"""Request store, click history and labels on small made-up rows."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ctrlab.operators import cleaning as cl
from ctrlab.operators import history, labelling
from ctrlab.operators.dedupe import dedupe_requests
from ctrlab.operators.metrics import area_by_group
from ctrlab.operators.ranking import running_totals
from ctrlab.operators.request_store import RequestStore
from ctrlab.plans import history as jobs
from ctrlab.sources.tables import read_bid_requests
from tests.helpers import dictionaries, request_row, requests_df

PARAMS = cl.CleaningParams(bidfloor_mean=0.5, timestamp_mean=1.0)


def clean(requests):
    return cl.clean_requests(requests, dictionaries(), PARAMS)


def texts(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("partitions", [1, 3, 40])
def test_running_totals_cross_partitions(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.choice(["a", "b", None, "heavy", "heavy", "heavy"]), k, rng.randint(0, 5)) for k in range(600)]
    df = spark.createDataFrame(rows, "key string, at int, n int").repartition(7)
    got = running_totals(df, [F.col("at").desc()], {"total": "n"}, ["key"], num_partitions=partitions)
    expected, so_far = {}, Counter()
    for key, at, n in sorted(rows, key=lambda row: -row[1]):
        so_far[key] += n
        expected[at] = so_far[key]
    assert {row.at: row.total for row in got.collect()} == expected
    # Merging partitions afterwards must not change the totals.
    assert {row.at: row.total for row in got.coalesce(2).collect()} == expected


def test_area_by_group_counts_ties_half(spark):
    rng = random.Random(6)
    rows = [(rng.choice(["x", "y", None]), rng.randint(0, 9) / 10, float(rng.random() < 0.4)) for _ in range(300)]
    rows += [("one class", 0.5, 1.0)]
    pairs = defaultdict(lambda: ([], []))
    for group, score, label in rows:
        pairs[group][int(label)].append(score)
    got = {row.key: row.auc for row in area_by_group(spark.createDataFrame(rows, "key string, score double, label double"), "key").collect()}
    assert got.pop("one class") is None
    for group, auc in got.items():
        low, high = pairs[group]
        wins = sum((b > a) + (a == b) / 2 for a in low for b in high)
        assert auc == pytest.approx(wins / len(low) / len(high))


def test_history_leaves_out_equal_and_later_times(spark):
    rows = [request_row(1, publisher="p", user="u", timestamp=10, label="true"),
            request_row(2, publisher="p", user="", timestamp=10, label="true"),
            request_row(3, publisher="p", user="u", timestamp=11, label="false"),
            request_row(4, publisher=None, user="u", timestamp=12, label="true"),
            request_row(5, publisher="p", user="u", timestamp=None, label="true"),
            request_row(6, publisher="p", user="", timestamp=10**12, label="true")]
    got = {row[0]: tuple(row[1:]) for row in history.past_click_features(requests_df(spark, rows)).collect()}
    assert got == {1: (0, 0, 0, 0), 2: (0, 0, 0, 0), 3: (2, 2, 1, 1), 4: (None, None, 2, 1)}
    exposures = {row[0]: tuple(row[1:]) for row in history.click_rate_by_exposure(requests_df(spark, rows)).collect()}
    assert exposures == {1: (2, 2, 1.0), 2: (1, 0, 0.0), 3: (1, 1, 1.0)}


def test_labels_ignore_repeated_and_lost_clicks(spark):
    at = dt.datetime(2026, 3, 5, 12)
    fields = "appOrSite string, bidfloor double, city string, exchange string, impid string, interests string, label string, " \
             "media string, network string, os string, publisher string, size array<long>, timestamp long, type string, user string"
    lines = [("f1", 2, 1, "second"), ("f1", 1, 1, "first"), ("f2", 1, 2, "x"), ("f2", 2, None, "no id"), ("f3", 1, 3, "y")]
    requests = spark.createDataFrame(
        [(name, no, key, *([None] * 2), city, *([None] * 3), "true", *([None] * 8)) for name, no, key, city in lines],
        f"file_name string, line_no long, request_id long, {fields}")
    clicks = [(7, 1, at), (7, 1, at), (8, 1, at - dt.timedelta(hours=1)), (9, None, at), (10, 99, at)]
    got = labelling.label_requests(requests, spark.createDataFrame(clicks, "click_id long, request_id long, clicked_at timestamp"))
    assert sorted((r.request_id, r.city, r.label, r.clicks, r.first_clicked_at) for r in got.collect()) == [
        (1, "first", "true", 2, at - dt.timedelta(hours=1)), (2, "x", "false", 0, None), (3, "y", "false", 0, None)]


@pytest.fixture
def log(spark):
    """Requests of four arrival days with resent, late and undated ones."""
    start, rng, rows = dt.datetime(2026, 3, 2), random.Random(9), []
    for k in range(200):
        day = rng.randrange(4)
        event = int((start - dt.datetime(1970, 1, 1)).total_seconds()) + 86400 * max(0, day - rng.choice([0, 0, 2])) + k
        stamp = rng.choice([event, event, event, None, event * 1000])
        rows.append(request_row(k, received_at=start + dt.timedelta(days=day, seconds=k), timestamp=stamp, city=rng.choice(["x", None])))
        if k % 5 == 0:
            again = list(rows[-1])
            again[1] += dt.timedelta(hours=rng.choice([0, 1, 30]))
            rows.append(tuple(again))
    return requests_df(spark, rows)


def test_store_equals_cleaning_the_whole_log_and_survives_a_stop(spark, log, tmp_path, monkeypatch):
    store = RequestStore(spark, str(tmp_path / "store"), clean)
    days = [dt.date(2026, 3, day) for day in (2, 3, 4, 5, 6)]
    store.take_in(log, days[0])
    store.take_in(log, days[1])
    before = texts(store.read())

    def files(event_day):
        return {path: path.stat().st_mtime_ns for path in (tmp_path / "store/rows").glob(f"event_date={event_day}/**/*.parquet")}

    # The third batch stops after its rows are written: readers do not see them.
    create = spark.createDataFrame
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        store.take_in(log, days[2])
    monkeypatch.undo()
    assert create and store.batches() == days[:2] and texts(store.read()) == before

    old_day = files("2026-03-03")
    assert store.refresh(log) == [day for day in days[2:] if day <= dt.date(2026, 3, 6)][:len(store.batches()) - 2]
    assert old_day.items() <= files("2026-03-03").items()
    whole = clean(dedupe_requests(log)).select(*log.columns)
    assert texts(store.read().select(*log.columns)) == texts(whole)
    store.take_in(log, days[1])
    assert texts(store.read().select(*log.columns)) == texts(whole)
    assert store.refresh(log) == []


def test_store_job_has_one_row_per_request(spark, small_dir):
    got = jobs.refresh_request_store(spark, small_dir).cache()
    raw = dedupe_requests(read_bid_requests(spark, small_dir))
    assert got.count() == raw.count() == got.select("request_id").distinct().count()
    day = F.when(F.col("timestamp") <= 10**11, F.to_date(F.timestamp_seconds("timestamp")))
    assert texts(got.select("request_id", "event_date", "received_at")) == texts(
        raw.select("request_id", day.alias("event_date"), "received_at"))
