"""Cleaning jobs over the request log: the whole cleaning step and each cleaner on its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlab.operators import cleaning as ops
from ctrlab.plans.common import carrier_dictionary, dictionaries, interest_dictionary, output_path
from ctrlab.sources import dictionaries as D
from ctrlab.sources.sinks import write_and_reload
from ctrlab.sources.tables import read_bid_requests


def _keyed(df: DataFrame, column: str) -> DataFrame:
    return df.select("request_id", column)


def read_interest_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed interest dictionary; fails on duplicate codes."""
    return interest_dictionary(spark, tables_dir)


def read_carrier_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed carrier dictionary; fails on duplicate codes."""
    return carrier_dictionary(spark, tables_dir)


def carrier_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display name per carrier code."""
    from ctrlab.sources.tables import read_carrier_codes
    return D.carrier_names(read_carrier_codes(spark, tables_dir))


def decode_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest codes replaced by labels, token by token."""
    df = read_bid_requests(spark, tables_dir).select("request_id", "interests")
    return ops.decode_interests(df, dictionaries(spark, tables_dir), mode="exact")


def decode_interests_substring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interest codes replaced by the historical substring rules, for comparison."""
    df = read_bid_requests(spark, tables_dir).select("request_id", "interests")
    return ops.decode_interests(df, dictionaries(spark, tables_dir), mode="substring")


def decode_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier codes replaced by carrier names."""
    df = read_bid_requests(spark, tables_dir).select("request_id", "network")
    return ops.decode_network(df, dictionaries(spark, tables_dir))


def normalize_os(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.normalize_os(read_bid_requests(spark, tables_dir).select("request_id", "os"))


def fill_impid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fill_impid(read_bid_requests(spark, tables_dir).select("request_id", "impid"))


def fill_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fill_city(read_bid_requests(spark, tables_dir).select("request_id", "city"))


def format_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.format_size(read_bid_requests(spark, tables_dir).select("request_id", "size"))


def clean_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.clean_type(read_bid_requests(spark, tables_dir).select("request_id", "type"))


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.encode_label(read_bid_requests(spark, tables_dir).select("request_id", "label"))


def impute_bidfloor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid floors with NULL and NaN filled by the table's mean."""
    return ops.impute_bidfloor(read_bid_requests(spark, tables_dir).select("request_id", "bidfloor"))


def impute_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timestamps as doubles with NULL filled by the rounded mean."""
    return ops.impute_timestamp(read_bid_requests(spark, tables_dir).select("request_id", "timestamp"))


def fill_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.fill_strings(read_bid_requests(spark, tables_dir))


def stringify(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.stringify(read_bid_requests(spark, tables_dir))


def fit_cleaning_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The imputation means of the whole request log, with the row counts they used."""
    stats = ops.cleaning_stats(read_bid_requests(spark, tables_dir))
    return stats.select("n_rows", "bidfloor_present", "timestamp_present", "bidfloor_mean", "timestamp_mean")


def clean_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the whole request log with its own means and write the cleaned table."""
    raw = read_bid_requests(spark, tables_dir)
    cleaned = ops.clean_requests(raw, dictionaries(spark, tables_dir))
    return write_and_reload(cleaned, output_path(spark, tables_dir, "clean_requests"))


def cleaned_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned request log as a lazy plan (no write), for jobs that build on it."""
    return ops.clean_requests(read_bid_requests(spark, tables_dir), dictionaries(spark, tables_dir))


__all__ = [name for name in dir() if not name.startswith("_") and name not in ("F", "DataFrame", "SparkSession")]
