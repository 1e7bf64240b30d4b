"""Reading the request tables with their declared schemas.

Parquet files carry their own schema; reading through the declared schema keeps the
column set and types fixed even if a producer adds columns, and lets Spark prune the scan
to the columns a query selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlab.schema import (
    BID_REQUEST_SCHEMA, CARRIER_DICTIONARY_SCHEMA, CLICK_LOG_SCHEMA, INTEREST_DICTIONARY_SCHEMA,
    REQUEST_LINE_SCHEMA,
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_bid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled request log (``bid_requests``) with the declared raw schema."""
    return spark.read.schema(BID_REQUEST_SCHEMA).parquet(table_path(tables_dir, "bid_requests"))


def read_request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw JSON request lines (``request_lines``): file name, line number and text."""
    return spark.read.schema(REQUEST_LINE_SCHEMA).parquet(table_path(tables_dir, "request_lines"))


def read_click_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks on the requests of ``request_lines`` as reported, repeats included."""
    return spark.read.schema(CLICK_LOG_SCHEMA).parquet(table_path(tables_dir, "click_log"))


def read_interest_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interest dictionary table as stored (untrimmed)."""
    return spark.read.schema(INTEREST_DICTIONARY_SCHEMA).parquet(table_path(tables_dir, "interest_codes"))


def read_carrier_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The carrier dictionary table as stored (untrimmed)."""
    return spark.read.schema(CARRIER_DICTIONARY_SCHEMA).parquet(table_path(tables_dir, "carrier_codes"))


def fingerprint(spark: SparkSession, tables_dir: str, *names: str) -> str:
    """A text that changes when files of the named tables are added, removed or replaced.

    Only the file listing is read: path, size and time of change.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load([table_path(tables_dir, name) for name in names]))
    row = files.agg(F.count(F.lit(1)), F.sum("length"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return "-".join(map(str, row))
