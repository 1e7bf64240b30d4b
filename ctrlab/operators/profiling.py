"""Missing-data profiling.

A value is missing when it is NULL or, in a text column, the 'no-value' marker.  All
columns are profiled in one aggregation (one scan, map-side partial counts), then
unpivoted into one row per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrlab.schema import MISSING


def is_missing(col: Column, data_type: T.DataType) -> Column:
    """NULL, or the 'no-value' marker in a text column.  NaN and empty values are not missing."""
    if isinstance(data_type, T.StringType):
        return col.isNull() | (col == F.lit(MISSING))
    return col.isNull()


def _missing_counts(df: DataFrame, columns: list[str], group_cols: list[str]) -> DataFrame:
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(is_missing(F.col(c), types[c])).alias(f"m{i}") for i, c in enumerate(columns)]
    grouped = df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)
    pairs = ", ".join(f"'{c}', m{i}" for i, c in enumerate(columns))
    return grouped.select(*group_cols, "rows",
                          F.expr(f"stack({len(columns)}, {pairs}) AS (column_name, missing_rows)"))


def _percent(missing: Column, rows: Column) -> Column:
    """floor(100 * missing / rows) as a double; NULL when there are no rows."""
    return F.when(rows > 0, F.floor(F.lit(100) * missing / rows).cast("double"))


def missing_percent(df: DataFrame) -> DataFrame:
    """(column_name, missing_rows, missing_percent) for every column of ``df``."""
    counts = _missing_counts(df, df.columns, [])
    return counts.select("column_name", F.col("missing_rows").cast("bigint").alias("missing_rows"),
                         _percent(F.col("missing_rows"), F.col("rows")).alias("missing_percent"))


def missing_profile_by(df: DataFrame, group_col: str) -> DataFrame:
    """(group, column_name, rows, missing_rows, missing_percent) per group and profiled column."""
    columns = [c for c in df.columns if c != group_col]
    counts = _missing_counts(df, columns, [group_col])
    return counts.select(group_col, "column_name", F.col("rows").cast("bigint").alias("rows"),
                         F.col("missing_rows").cast("bigint").alias("missing_rows"),
                         _percent(F.col("missing_rows"), F.col("rows")).alias("missing_percent"))


def sparse_columns(df: DataFrame, threshold: float = 25) -> list[str]:
    """Columns whose missing percentage is strictly above ``threshold`` (one scan)."""
    rows = missing_percent(df).filter(F.col("missing_percent") > F.lit(float(threshold))).collect()
    return [r["column_name"] for r in rows]


def drop_sparse_columns(df: DataFrame, threshold: float = 25) -> DataFrame:
    """Drop the columns whose missing percentage is strictly above ``threshold``.

    An empty table has no percentages, so nothing is dropped.  Rows and the order of the
    remaining columns are kept.
    """
    return df.drop(*sparse_columns(df, threshold))
