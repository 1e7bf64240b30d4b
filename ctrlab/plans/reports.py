"""Report jobs over the request log (click rates, audits, activity, reach, profiles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ctrlab.operators import dedupe as dd
from ctrlab.operators import profiling as pf
from ctrlab.operators import reach as rc
from ctrlab.operators import reports as rp
from ctrlab.operators.cleaning import fit_cleaning_params
from ctrlab.plans.common import carrier_dictionary, dictionaries, interest_dictionary
from ctrlab.sources.tables import read_bid_requests


def click_rate_by_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = rp.dictionary_values(interest_dictionary(spark, tables_dir), "label")
    return rp.click_rate_by_interest(read_bid_requests(spark, tables_dir), dictionaries(spark, tables_dir), labels)


def click_rate_by_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.click_rate_by_carrier(read_bid_requests(spark, tables_dir), dictionaries(spark, tables_dir))


def click_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.click_rate_by_hour(read_bid_requests(spark, tables_dir))


def click_rate_by_os_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_bid_requests(spark, tables_dir)
    return rp.click_rate_by_os_size(raw, fit_cleaning_params(raw.select("bidfloor")).bidfloor_mean)


def click_rate_by_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.click_rate_by_publisher(read_bid_requests(spark, tables_dir))


def click_rate_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.click_rate_by_exchange(read_bid_requests(spark, tables_dir))


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.label_balance(read_bid_requests(spark, tables_dir))


def top_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_bid_requests(spark, tables_dir)
    return rp.top_publishers(raw, raw.count(), 20)


def user_click_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.user_click_activity(read_bid_requests(spark, tables_dir))


def os_value_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.os_value_mapping(read_bid_requests(spark, tables_dir))


def unknown_interest_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = rp.dictionary_values(interest_dictionary(spark, tables_dir), "code")
    return rp.unknown_interest_codes(read_bid_requests(spark, tables_dir), codes)


def unknown_network_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    codes = rp.dictionary_values(carrier_dictionary(spark, tables_dir), "code")
    return rp.unknown_network_codes(read_bid_requests(spark, tables_dir), codes)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.late_arrival_report(read_bid_requests(spark, tables_dir))


def approx_distinct_users_by_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.approx_distinct_users_by_publisher(read_bid_requests(spark, tables_dir))


def approx_bidfloor_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.approx_bidfloor_quantiles(read_bid_requests(spark, tables_dir))


def approx_top_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.approx_top_interests(read_bid_requests(spark, tables_dir))


def bidfloor_by_publisher(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_bid_requests(spark, tables_dir)
    return rp.bidfloor_by_publisher(raw, fit_cleaning_params(raw.select("bidfloor")).bidfloor_mean)


def missing_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.missing_percent(read_bid_requests(spark, tables_dir))


def missing_profile_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_bid_requests(spark, tables_dir).drop("request_id")
    return pf.missing_profile_by(raw, "exchange")


def drop_sparse_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pf.drop_sparse_columns(read_bid_requests(spark, tables_dir), 25)


def dedupe_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dd.dedupe_requests(read_bid_requests(spark, tables_dir))


def duplicate_request_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dd.duplicate_request_report(read_bid_requests(spark, tables_dir))


def reach_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty publishers that together reach the most users, in the order to book them."""
    return rc.reach_plan(read_bid_requests(spark, tables_dir))
