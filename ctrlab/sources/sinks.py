"""Writing tables and exports.

Tables are written as Parquet and CSV folders with ``mode("overwrite")``: a rerun after a
failure replaces the folder as a whole, so readers never see a mix of two runs' files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet table, replacing any earlier content."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table (lineage cut at the write)."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


CSV_OPTIONS = {
    # Padded text must survive the export exactly.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escapeQuotes": "true",
    "quoteAll": "false",
    "encoding": "UTF-8",
    "nullValue": "\\N",
}


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a flat table as a CSV folder, replacing any earlier content.

    NULL is written as ``\\N`` and the empty string as a quoted empty field, so the two stay
    apart when the folder is read back with :func:`read_csv`.
    """
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("header", header).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with its declared schema."""
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("header", header)
            .option("emptyValue", "").option("mode", "FAILFAST").option("multiLine", "true").csv(path))
