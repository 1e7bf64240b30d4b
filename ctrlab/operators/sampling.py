"""Train/test splits and repeatable row caps.

Splits are keyed: a row's side is a pure function of its key and the seed
(:func:`ctrlab.functions.hashing.keyed_uniform`), so they need no shuffle, do not depend on
partitioning and keep every copy of a key together.  ``DataFrame.randomSplit`` is offered
for unkeyed data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrlab.functions.cleaners import encode_label
from ctrlab.functions.hashing import keyed_uniform


def _check_weights(weights: list[float]) -> list[float]:
    if len(weights) != 2 or any(w < 0 for w in weights) or sum(weights) <= 0:
        raise ValueError(f"a split takes two non-negative weights with a positive sum, got {weights!r}")
    total = float(sum(weights))
    return [w / total for w in weights]


def split_side(key: str, weights: list[float], seed: int, names=("train", "test")):
    """Column naming the side of each row: the first name when u < first weight share."""
    w = _check_weights(weights)
    return F.when(keyed_uniform(F.col(key), seed) < F.lit(w[0]), F.lit(names[0])).otherwise(F.lit(names[1]))


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 1, key: str | None = "request_id"):
    """Split into (train, test).  Keyed by ``key`` when given, else ``randomSplit``."""
    if key is None:
        parts = df.randomSplit(list(weights), seed)
        return parts[0], parts[1]
    side = split_side(key, list(weights), seed)
    return df.filter(side == "train"), df.filter(side == "test")


def with_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 1, key: str = "request_id",
               column: str = "split") -> DataFrame:
    """Add a 'train' / 'test' column to every row."""
    if df.schema[key].nullable and df.filter(F.col(key).isNull()).limit(1).count():
        raise ValueError(f"split key {key!r} has NULL values")
    return df.withColumn(column, split_side(key, list(weights), seed))


def stratified_split(df: DataFrame, weights=(0.7, 0.3), seed: int = 1, key: str = "request_id",
                     label: str = "label") -> DataFrame:
    """Per-class keyed split of rows labelled 0 or 1, with a 'split' column.

    Each row is sampled independently from its key, so each class is split in the given
    proportion; rows whose encoded label is neither 0 nor 1 are dropped.
    """
    encoded = encode_label(F.col(label), df.schema[label].dataType)
    labelled = df.withColumn(label, encoded).filter(F.col(label).isin(0.0, 1.0))
    return labelled.withColumn("split", split_side(key, list(weights), seed))


def limit_rows(df: DataFrame, n: int = 1000, order=("request_id", "received_at")) -> DataFrame:
    """The first ``n`` rows by ``order`` (a top-k: each task keeps its own first ``n``)."""
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)
