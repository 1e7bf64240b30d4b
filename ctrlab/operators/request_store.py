"""A cleaned request table by event day that takes in the log one arrival day at a time.

Of several copies of a request the one received first stays.  Batches come in order of arrival, so
a batch only adds requests that no earlier batch has brought, and what is stored never changes.
Each batch writes its own folders, ``event_date=<day>/batch=<arrival day>``: event days without
new requests are not touched, and a batch that is taken in again replaces exactly its own rows.

A batch counts once the batch log names it, which happens last.  After a stop, readers see the
batches before it, and the next run writes the unfinished one anew.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrlab.operators.dedupe import dedupe_requests
from ctrlab.operators.reports import event_seconds, utc_date_of

_DAY = dt.timedelta(days=1)


def _midnight(day: dt.date) -> Column:
    """Start of a UTC day as a constant timestamp, so that filters reach the file scan."""
    return F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86400))


class RequestStore:
    """The store at ``path``.

    ``clean`` turns raw requests into stored ones and keeps columns that it does not know.  It must
    treat a row alike in every batch, so means to fill gaps with are fitted beforehand.
    """

    def __init__(self, spark: SparkSession, path: str, clean: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.rows_path, self.log_path = f"{path}/rows", f"{path}/batches"
        self.clean = clean

    def batches(self) -> list[dt.date]:
        """Arrival days taken in so far, in order."""
        try:
            taken = self.spark.read.schema("batch date").parquet(self.log_path).distinct().collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            taken = []
        return sorted(row["batch"] for row in taken)

    def read(self, before: dt.date | None = None) -> DataFrame | None:
        """Stored requests with ``event_date`` and ``batch``, of finished batches only.

        ``before`` leaves out later arrival days; None if nothing has been taken in.
        """
        batches = [day for day in self.batches() if before is None or day < before]
        return self.spark.read.parquet(self.rows_path).where(F.col("batch").isin(batches)) if batches else None

    def take_in(self, log: DataFrame, day: dt.date) -> None:
        """Add the requests of ``log`` that arrived on ``day``.

        Batches must come in order; taking in a batch again changes nothing.
        """
        arrived = log.where((F.col("received_at") >= _midnight(day)) & (F.col("received_at") < _midnight(day + _DAY)))
        new, known = dedupe_requests(arrived), self.read(before=day)
        if known is not None:
            new = new.join(known.select("request_id"), "request_id", "left_anti")
        dated = self.clean(new.withColumn("event_date", utc_date_of(event_seconds(F.col("timestamp")))))
        # Rebalancing puts an event day into few files but splits a large one.
        (dated.withColumn("batch", F.lit(day)).hint("rebalance", F.col("event_date"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("event_date", "batch").parquet(self.rows_path))
        self.spark.createDataFrame([(day,)], "batch date").coalesce(1).write.mode("append").parquet(self.log_path)

    def refresh(self, log: DataFrame) -> list[dt.date]:
        """Take in all arrival days of ``log`` that are missing, in order; returns them."""
        day = utc_date_of(F.unix_seconds("received_at")).alias("day")
        missing = sorted({row["day"] for row in log.select(day).distinct().collect()} - set(self.batches()))
        for batch in missing:
            self.take_in(log, batch)
        return missing


def stored_columns(raw: T.StructType) -> list[str]:
    """Columns of the store as readers want them: the event day, then those of the log."""
    return ["event_date", *(field.name for field in raw.fields)]
