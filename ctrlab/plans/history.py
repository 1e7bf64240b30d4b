"""Jobs that follow requests over time: the request store, click history and labels from clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ctrlab.operators import cleaning as cl
from ctrlab.operators import history as hs
from ctrlab.operators.dedupe import dedupe_requests
from ctrlab.operators.labelling import label_requests
from ctrlab.operators.request_store import RequestStore, stored_columns
from ctrlab.plans.common import dictionaries
from ctrlab.session import run_tag, work_path
from ctrlab.sources.request_lines import well_formed
from ctrlab.sources.tables import read_bid_requests, read_click_log, read_request_lines


def refresh_request_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a new store of cleaned requests by event day from the log, one arrival day per batch."""
    log, dicts = read_bid_requests(spark, tables_dir), dictionaries(spark, tables_dir)
    params = cl.fit_cleaning_params(log.select("bidfloor", "timestamp"))
    store = RequestStore(spark, work_path(spark, "stores", run_tag()),
                         lambda requests: cl.clean_requests(requests, dicts, params))
    if store.refresh(log):
        return store.read().select(stored_columns(log.schema))
    return cl.clean_requests(log.selectExpr("cast(null as date) as event_date", "*"), dicts, params)


def past_click_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier requests and clicks of each request's publisher and user."""
    return hs.past_click_features(dedupe_requests(read_bid_requests(spark, tables_dir)))


def click_rate_by_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate of users' first requests, second requests and so on."""
    return hs.click_rate_by_exposure(dedupe_requests(read_bid_requests(spark, tables_dir)))


def label_new_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new requests of the well-formed lines, labelled by the click log."""
    return label_requests(well_formed(read_request_lines(spark, tables_dir)), read_click_log(spark, tables_dir))


def fill_from_user_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing cities, carriers and operating systems, filled from the same user's earlier requests."""
    return hs.fill_from_history(dedupe_requests(read_bid_requests(spark, tables_dir)))
