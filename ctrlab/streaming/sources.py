"""Streaming readers over folders where new files of requests or request lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ctrlab.schema import BID_REQUEST_SCHEMA, CLICK_LOG_SCHEMA, REQUEST_LINE_SCHEMA


def request_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw bid requests arriving as Parquet files anywhere under ``folder`` (declared schema)."""
    reader = spark.readStream.schema(BID_REQUEST_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def line_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw request lines (file name, line number, text) arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(REQUEST_LINE_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def click_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Reported clicks arriving as Parquet files anywhere under ``folder``."""
    reader = spark.readStream.schema(CLICK_LOG_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(query) -> None:
    """Wait for a query started with ``availableNow`` to finish, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
