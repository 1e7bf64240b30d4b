"""Split and sampling jobs over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ctrlab.operators import sampling as sp
from ctrlab.sources.tables import read_bid_requests


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Side of the keyed 80/20 split (seed 1) of every request."""
    raw = read_bid_requests(spark, tables_dir).select("request_id")
    return sp.with_split(raw, (0.8, 0.2), seed=1)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed 70/30 split within each click class (seed 1), with the encoded label."""
    raw = read_bid_requests(spark, tables_dir).select("request_id", "label")
    return sp.stratified_split(raw, (0.7, 0.3), seed=1).select("request_id", "label", "split")


def limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 1,000 raw requests by request id and receipt time."""
    return sp.limit_rows(read_bid_requests(spark, tables_dir), 1000)
