"""Streaming jobs over arriving request files.

* :func:`clean_stream`   cleans each request with fixed, previously fitted means into an
  append-only Parquet table (file sink: exactly-once through its commit log).
* :func:`dedupe_stream`  keeps the first received copy of each request id; the ids seen so far
  are read from its own table, one column, so they survive restarts and take no memory.
* :func:`hourly_click_stream` keeps per (UTC hour, exchange) request and click counts on
  event time; late rows update their window (no watermark, so no row is dropped; the state
  holds one entry per hour and exchange).
* :func:`score_stream`   parses and scores request lines with a model loaded once per run,
  writing scored rows and quarantined lines per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlab.functions import cleaners as C
from ctrlab.operators import cleaning as cl
from ctrlab.operators.dedupe import dedupe_requests
from ctrlab.operators.model import ClickModel, check_required
from ctrlab.operators.reports import event_seconds
from ctrlab.schema import BID_REQUEST_SCHEMA
from ctrlab.sources import request_lines as rl


def _start(writer, checkpoint: str, once: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")


# ------------------------------------------------------------------ cleaning

def clean_stream(stream: DataFrame, dicts: cl.Dictionaries, params: cl.CleaningParams,
                 out_path: str, checkpoint: str, once: bool = True):
    """Start a query that appends cleaned requests to the Parquet table at ``out_path``."""
    cleaned = stream.select(*cl.cleaned_columns(stream, dicts, params))
    writer = cleaned.writeStream.format("parquet").outputMode("append").option("path", out_path)
    return _start(writer, checkpoint, once).start()


# ------------------------------------------------------------------ deduplication

def dedupe_stream(stream: DataFrame, out_path: str, checkpoint: str, key: str = "request_id",
                  once: bool = True):
    """Start a query that appends the first copy of every request id to ``out_path``.

    The ids seen so far are those of the table at ``out_path``, where each of them has its one row.
    So they survive restarts, and a batch that is repeated after a failure adds only what is missing.
    The table must have no other writer.
    """
    spark = stream.sparkSession

    def add_new(batch: DataFrame, batch_id: int) -> None:
        first = dedupe_requests(batch, key)
        # Before the first batch there is no table yet, which reads as an empty one.
        first.limit(0).write.mode("append").parquet(out_path)
        seen = spark.read.schema(stream.schema).parquet(out_path).select(F.col(key).alias("_seen"))
        first.join(seen, F.col(key).eqNullSafe(F.col("_seen")), "left_anti").write.mode("append").parquet(out_path)

    return _start(stream.writeStream.foreachBatch(add_new), checkpoint, once).start()


# ------------------------------------------------------------------ hourly counts

def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def hourly_click_stream(stream: DataFrame, out_path: str, checkpoint: str, once: bool = True):
    """Start a query that keeps hourly request and click counts per exchange on event time.

    Each micro-batch writes the windows it changed; :func:`read_hourly_counts` takes the
    latest version of each window.
    """
    seconds = event_seconds(F.col("timestamp"))
    counted = (stream.filter(seconds.isNotNull())
               .groupBy(F.window(F.timestamp_seconds(seconds), "1 hour").alias("w"), F.col("exchange"))
               .agg(F.count(F.lit(1)).alias("requests"),
                    F.sum(C.encode_label(F.col("label"))).cast("bigint").alias("clicks"))
               .select(F.col("w.start").alias("window_start"), "exchange", "requests", "clicks"))
    writer = counted.writeStream.outputMode("update").foreachBatch(_write_batch(out_path))
    return _start(writer, checkpoint, once).start()


def read_hourly_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest counts of every (window_start, exchange) written by :func:`hourly_click_stream`."""
    updates = spark.read.parquet(out_path)
    latest = F.max_by(F.struct("requests", "clicks"), "batch_id").alias("_c")
    return (updates.groupBy("window_start", "exchange").agg(latest)
            .select("window_start", "exchange", "_c.requests", "_c.clicks"))


# ------------------------------------------------------------------ scoring

SCORED_COLUMNS = ["file_name", "line_no", "request_id", "probability", "prediction"]


def score_stream(stream: DataFrame, model_dir: str, out_path: str, quarantine_path: str,
                 checkpoint: str, once: bool = True):
    """Start a query that scores arriving request lines with the model at ``model_dir``.

    The model is loaded once when the query starts.  Each micro-batch writes its scored
    lines and its malformed lines into ``batch_id=<n>`` folders.
    """
    spark = stream.sparkSession
    model = ClickModel.load(spark, model_dir)

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = rl.parse_lines(batch).persist()
        requests = parsed.filter("_ok").select("file_name", "line_no", *rl.REQUEST_COLUMNS)
        check_required(requests)
        scored = model.score_cleaned(cl.clean_requests(requests, model.dicts, model.params))
        scored.select(*SCORED_COLUMNS).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        (parsed.filter("not _ok").select("file_name", "line_no", "line")
         .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))
        parsed.unpersist()

    writer = stream.writeStream.foreachBatch(score_batch)
    return _start(writer, checkpoint, once).start()


def read_batches(spark: SparkSession, out_path: str, columns: list[str]) -> DataFrame:
    """Rows written by a ``foreachBatch`` job, without the batch column."""
    return spark.read.parquet(out_path).select(*columns)


RAW_COLUMNS = [f.name for f in BID_REQUEST_SCHEMA.fields]
