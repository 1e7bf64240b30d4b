"""Small helpers for intermediate tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrlab.session import ensure_checkpoint_dir


#: Rows of a few numbers each that one task takes without effort.
ROWS_A_TASK = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that losing an executor or
    reading it again does not compute it again."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def in_few_tasks(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which has about ``rows`` rows of a few numbers, in no more tasks than these need.

    Each task of a shuffle writes files of its own, which adds up when many steps over a small
    table follow each other.
    """
    return df.coalesce(1 + rows // ROWS_A_TASK)


def broadcast_if_small(df: DataFrame, most: int = 500_000) -> DataFrame:
    """``df``, a stored table of a few numbers a row, to be broadcast if it has few rows.

    With more rows it takes part in a join like any other table.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def with_plain_names(operator: Callable[..., DataFrame], docs: DataFrame, **roles: str) -> DataFrame:
    """What ``operator`` returns of the rows of ``docs``, with their columns whatever these are called.

    The operator sees columns named c0, c1 and so on, so none clashes with its own.  ``roles`` are
    its arguments that name columns.
    """
    plain = docs.toDF(*(f"c{k}" for k in range(len(docs.columns))))
    name = dict(zip(docs.columns, plain.columns))
    found = operator(plain, **{role: name[column] for role, column in roles.items()})
    return found.select(plain.columns).toDF(*docs.columns)
