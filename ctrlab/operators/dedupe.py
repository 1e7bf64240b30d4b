"""Duplicate handling in the request log.

Copies of a request share its ``request_id``: exact repeats and resent copies with a later
receipt time.  Both operators aggregate per key with partial (map-side) aggregation, so a
key with very many copies is reduced inside each task before the shuffle instead of being
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_requests(df: DataFrame, key: str = "request_id", order: str = "received_at") -> DataFrame:
    """One row per key: the copy with the smallest ``order`` value, all columns as stored.

    Copies that tie on ``order`` but differ elsewhere are resolved by the smallest row (NULLs
    first), so the result is deterministic.

    Implemented as ``min(struct(order, ...))`` per key: an associative aggregate, so Spark
    combines copies map-side.  Copies that tie on ``order`` are equal in every column, so
    the smallest struct is the earliest copy.
    """
    others = [c for c in df.columns if c not in (key, order)]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    return (df.groupBy(key).agg(first)
            .select(key, *[F.col(f"_first.{c}").alias(c) for c in [order, *others]])
            .select(*df.columns))


def duplicate_request_report(df: DataFrame, key: str = "request_id", order: str = "received_at") -> DataFrame:
    """Keys that occur at least twice: copies, distinct rows, first and last receipt time.

    Distinct rows compare all columns with NULL equal to NULL and NaN equal to NaN (Spark's
    grouping semantics).  The count is taken in two aggregation steps, (key, row) then key,
    each combined map-side.
    """
    row = F.struct(*[F.col(c) for c in df.columns if c != key])
    per_row = (df.groupBy(F.col(key), row.alias("_row"))
               .agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first"), F.max(order).alias("_last")))
    return (per_row.groupBy(key)
            .agg(F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"),
                 F.min("_first").alias("first_received"), F.max("_last").alias("last_received"))
            .filter(F.col("copies") >= 2))
