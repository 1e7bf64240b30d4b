"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ctrlab.operators.cleaning import Dictionaries
from ctrlab.session import dataset_tag, work_path
from ctrlab.sources import dictionaries as D
from ctrlab.sources import tables


def interest_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.read_interest_dictionary(tables.read_interest_codes(spark, tables_dir))


def carrier_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.read_carrier_dictionary(tables.read_carrier_codes(spark, tables_dir))


def dictionaries(spark: SparkSession, tables_dir: str) -> Dictionaries:
    return Dictionaries.from_tables(interest_dictionary(spark, tables_dir),
                                    carrier_dictionary(spark, tables_dir))


def output_path(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Where a job writes its tables for the input folder ``tables_dir``."""
    return work_path(spark, "outputs", dataset_tag(tables_dir), *parts)
