"""Evaluation jobs on a fixed score: the imputed bid floor against the encoded click.

These jobs exercise the evaluation operators on the request log itself; the training job
applies the same operators to model margins on the holdout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlab.functions import cleaners as C
from ctrlab.operators import metrics as mt
from ctrlab.operators.cleaning import fit_cleaning_params
from ctrlab.sources.tables import read_bid_requests


def bidfloor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(score, label) per request: imputed bid floor and encoded click."""
    raw = read_bid_requests(spark, tables_dir).select("bidfloor", "label")
    mean = fit_cleaning_params(raw.select("bidfloor")).bidfloor_mean
    return raw.select(C.impute_double(F.col("bidfloor"), mean).alias("score"),
                      C.encode_label(F.col("label")).alias("label"))


def threshold_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.threshold_counts(bidfloor_pairs(spark, tables_dir))


def threshold_counts_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.threshold_counts_binned(bidfloor_pairs(spark, tables_dir), bins=10)


def precision_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.precision_by_threshold(mt.threshold_counts(bidfloor_pairs(spark, tables_dir)))


def recall_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.recall_by_threshold(mt.threshold_counts(bidfloor_pairs(spark, tables_dir), with_totals=True))


def f1_by_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.f1_by_threshold(mt.threshold_counts(bidfloor_pairs(spark, tables_dir), with_totals=True))


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mt.area_under_roc(bidfloor_pairs(spark, tables_dir))
