"""Labels from two streams: requests are handed on once it is known whether they were clicked.

A request is clicked if a click on it follows within :data:`CLICK_WINDOW` of its event time, and
not clicked once the click log has passed that time.  Either stream may run ahead of the other, and
lines and clicks may be repeated.

What is known of each request id, its event time and its clicks, is a streaming aggregate, so it
lives in Spark's state store and survives restarts.  It grows with the number of request ids; use
the RocksDB state store for long runs.  Each batch gets only the ids that changed, and joins them
with the requests that were still open after the batch before.  Those are few: about a day's worth.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrlab.operators.reports import MAX_EPOCH_SECONDS
from ctrlab.sources import request_lines as rl
from ctrlab.sources.sinks import write_table
from ctrlab.streaming.jobs import _start

CLICK_WINDOW = timedelta(hours=24)
OUTCOME_COLUMNS = ["request_id", "clicked", "settled_at"]


def known_requests(lines: DataFrame, clicks: DataFrame) -> DataFrame:
    """What both streams say of each request id so far.

    (request_id, timestamp, clicks, last_click, is_new): the event time of its first line, the times
    of its clicks, and whether that line came with this batch.  Clicks without a request id share a
    row, which only tells how far the click log has come.
    """
    requests = rl.well_formed(lines).where(F.col("request_id").isNotNull()).select(
        "request_id", "timestamp", F.struct("file_name", "line_no").alias("line"), F.current_timestamp().alias("arrived"))
    reported = clicks.select("request_id", "clicked_at")
    own_click = F.when(F.col("request_id").isNotNull(), F.col("clicked_at"))
    return (requests.unionByName(reported, allowMissingColumns=True).groupBy("request_id")
            .agg(F.min_by("timestamp", "line").alias("timestamp"), F.collect_set(own_click).alias("clicks"),
                 F.max("clicked_at").alias("last_click"), F.min("arrived").alias("arrived"))
            .select("request_id", "timestamp", "clicks", "last_click",
                    # The time is the same throughout a batch, also when the batch is repeated.
                    F.coalesce(F.col("arrived") == F.current_timestamp(), F.lit(False)).alias("is_new")))


def settle(due: DataFrame, clicks_until: datetime | None) -> DataFrame:
    """(request_id, timestamp, clicked, settled_at) of requests with their clicks; NULL while open."""
    begin = F.timestamp_seconds("timestamp")
    end = begin + F.lit(CLICK_WINDOW)
    first = F.array_min(F.filter("clicks", lambda click: click.between(begin, end)))
    passed = F.lit(clicks_until).cast("timestamp") > end
    return due.select("request_id", "timestamp", F.when(first.isNotNull(), True).when(passed, False).alias("clicked"),
                      F.coalesce(first, F.when(passed, end)).alias("settled_at"))


def outcome_stream(lines: DataFrame, clicks: DataFrame, out_path: str, state_path: str, checkpoint: str, once: bool = True):
    """Start a query that writes each settled request once, in ``batch_id=<n>`` folders of ``out_path``.

    ``state_path`` holds the requests still open after each batch and how far the click log has
    come; only the last batch's folders are needed.  Requests without a usable event time are
    left out.  Batches are told apart by the clock, which must not be set back between them.
    """
    spark = lines.sparkSession

    def settle_batch(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        due = changed.where("is_new").where(F.col("timestamp").between(0, MAX_EPOCH_SECONDS)).select("request_id", "timestamp", "clicks")
        times = [changed.agg(F.max("last_click")).first()[0]]
        if batch_id:
            still_open = spark.read.parquet(f"{state_path}/open/batch_id={batch_id - 1}")
            due = due.unionByName(still_open.join(changed.select("request_id", "clicks"), "request_id", "left"))
            times.append(spark.read.parquet(f"{state_path}/clicks_until/batch_id={batch_id - 1}").first()[0])
        clicks_until = max((time for time in times if time), default=None)
        outcomes = settle(due, clicks_until).persist()
        write_table(outcomes.where("clicked IS NOT NULL").select(*OUTCOME_COLUMNS), f"{out_path}/batch_id={batch_id}")
        write_table(outcomes.where("clicked IS NULL").select("request_id", "timestamp"), f"{state_path}/open/batch_id={batch_id}")
        write_table(spark.createDataFrame([(clicks_until,)], "clicks_until timestamp"), f"{state_path}/clicks_until/batch_id={batch_id}")
        outcomes.unpersist()
        changed.unpersist()

    writer = known_requests(lines, clicks).writeStream.outputMode("update").foreachBatch(settle_batch)
    return _start(writer, checkpoint, once).start()
