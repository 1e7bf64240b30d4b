"""Streaming jobs reach the batch result, across batches and across a stop and restart."""

import datetime as dt

from pyspark.sql import functions as F

from ctrlab.operators import cleaning as cl
from ctrlab.operators import dedupe as dd
from ctrlab.streaming import jobs
from ctrlab.streaming.sources import request_stream, run_to_end
from tests.helpers import dictionaries, request_row, requests_df


def _rows():
    t0 = dt.datetime(2026, 3, 2, 0, 0, 0)
    rows = []
    for i in range(1, 61):
        rows.append(request_row(i, received_at=t0 + dt.timedelta(minutes=i), exchange=["a", "b", None][i % 3],
                                timestamp=1772409600 + 60 * i if i % 10 else None, label="true" if i % 4 == 0 else "false",
                                bidfloor=float(i) if i % 5 else None, type=str(i % 6)))
    # Resent copies arriving later, and a late row for an early hour.
    rows.append(request_row(5, received_at=t0 + dt.timedelta(hours=5), exchange="b", timestamp=1772409900, label="false"))
    rows.append(request_row(7, received_at=t0 + dt.timedelta(minutes=7), exchange="a", timestamp=1772410020,
                            label="false", type="1"))
    rows.append(request_row(99, received_at=t0 + dt.timedelta(hours=6), exchange="a", timestamp=1772409700, label="true"))
    return rows


def _land(spark, rows, folder, parts):
    """Write rows as ``parts`` files in receipt order, oldest first."""
    n = len(rows)
    for i in range(parts):
        chunk = rows[i * n // parts:(i + 1) * n // parts]
        requests_df(spark, chunk).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i:03d}")


def _in_receipt_order(rows):
    return sorted(rows, key=lambda r: r[1])


def test_clean_stream_restart_equals_batch(spark, tmp_path):
    rows = _in_receipt_order(_rows())
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    first, rest = rows[:30], rows[30:]
    params = cl.fit_cleaning_params(requests_df(spark, rows))
    _land(spark, first, landing + "/a", 2)
    run_to_end(jobs.clean_stream(request_stream(spark, landing, 1), dictionaries(), params, out, ckpt))
    _land(spark, rest, landing + "/b", 3)
    run_to_end(jobs.clean_stream(request_stream(spark, landing, 1), dictionaries(), params, out, ckpt))
    got = sorted(map(str, spark.read.parquet(out).collect()))
    expected = sorted(map(str, cl.clean_requests(requests_df(spark, rows), dictionaries(), params).collect()))
    assert got == expected


def test_dedupe_stream_equals_batch(spark, tmp_path):
    rows = _in_receipt_order(_rows())
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, rows[:40], landing + "/a", 2)
    run_to_end(jobs.dedupe_stream(request_stream(spark, landing, 1), out, ckpt))
    _land(spark, rows[40:], landing + "/b", 2)
    run_to_end(jobs.dedupe_stream(request_stream(spark, landing, 1), out, ckpt))
    got = spark.read.parquet(out)
    assert got.count() == got.select("request_id").distinct().count()
    expected = dd.dedupe_requests(requests_df(spark, rows))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.collect()))


def test_dedupe_stream_goes_on_from_its_table(spark, tmp_path):
    rows = _in_receipt_order(_rows())
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    _land(spark, rows, landing, 2)
    for checkpoint in ("first", "lost"):
        run_to_end(jobs.dedupe_stream(request_stream(spark, landing, 1), out, str(tmp_path / checkpoint)))
    expected = dd.dedupe_requests(requests_df(spark, rows))
    assert sorted(map(str, spark.read.parquet(out).collect())) == sorted(map(str, expected.collect()))


def test_hourly_counts_update_late_windows(spark, tmp_path):
    rows = _in_receipt_order(_rows())
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _land(spark, rows[:30], landing + "/a", 2)
    run_to_end(jobs.hourly_click_stream(request_stream(spark, landing, 1), out, ckpt))
    _land(spark, rows[30:], landing + "/b", 2)
    run_to_end(jobs.hourly_click_stream(request_stream(spark, landing, 1), out, ckpt))
    got = {(r["window_start"], r["exchange"]): (r["requests"], r["clicks"])
           for r in jobs.read_hourly_counts(spark, out).collect()}
    df = requests_df(spark, rows).filter(F.col("timestamp").isNotNull())
    expected = {}
    for r in df.collect():
        start = dt.datetime.fromtimestamp(r["timestamp"] // 3600 * 3600, dt.timezone.utc).replace(tzinfo=None)
        n, c = expected.get((start, r["exchange"]), (0, 0))
        expected[(start, r["exchange"])] = (n + 1, c + (1 if r["label"] == "true" else 0))
    assert got == expected
