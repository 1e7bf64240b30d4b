"""Interest and carrier dictionaries: loading, trimming and validation.

Dictionaries are small dimension tables (an interest taxonomy, mobile carrier codes).
They are trimmed, checked for duplicate codes (a duplicate would make a lookup ambiguous
and a join multiply rows) and then used as lookup maps by the cleaners.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlab.functions.cleaners import strip_whitespace
from ctrlab.schema import CARRIER_DICTIONARY_SCHEMA, INTEREST_DICTIONARY_SCHEMA


class DuplicateCodeError(ValueError):
    """Raised when a dictionary holds the same trimmed code twice."""


def _reject_duplicate_codes(df: DataFrame, what: str) -> None:
    dupes = (df.groupBy("code").count().filter(F.col("count") > 1)
             .select("code").limit(5).collect())
    if dupes:
        codes = ", ".join(repr(r["code"]) for r in dupes)
        raise DuplicateCodeError(f"{what} dictionary has duplicate trimmed codes: {codes}")


def read_interest_dictionary(raw: DataFrame) -> DataFrame:
    """Trimmed (code, label) rows; fails on a duplicate trimmed code.

    No code is invented for a parent that the table leaves out.
    """
    out = raw.select(strip_whitespace(F.col("code")).alias("code"), strip_whitespace(F.col("label")).alias("label"))
    _reject_duplicate_codes(out, "interest")
    return out


def carrier_name(brand, operator):
    """Display name of a carrier: the operator when the brand is the NO_BRAND sentinel."""
    return F.when(strip_whitespace(brand) == F.lit("NO_BRAND"), strip_whitespace(operator)).otherwise(strip_whitespace(brand))


def read_carrier_dictionary(raw: DataFrame) -> DataFrame:
    """Trimmed (code, brand, operator) rows; fails on a duplicate trimmed code."""
    out = raw.select(strip_whitespace(F.col("code")).alias("code"), strip_whitespace(F.col("brand")).alias("brand"),
                     strip_whitespace(F.col("operator")).alias("operator"))
    _reject_duplicate_codes(out, "carrier")
    return out


def carrier_names(carriers: DataFrame) -> DataFrame:
    """(code, name) for every carrier row: the brand, or the operator for NO_BRAND."""
    return carriers.select(strip_whitespace(F.col("code")).alias("code"),
                           carrier_name(F.col("brand"), F.col("operator")).alias("name"))


def load_interest_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Read an interest dictionary CSV (code, label), header names ignored, fields trimmed."""
    raw = (spark.read.schema(INTEREST_DICTIONARY_SCHEMA)
           .option("header", header).option("sep", sep).option("encoding", "UTF-8")
           .option("mode", "PERMISSIVE").csv(path))
    return read_interest_dictionary(raw)


def load_carrier_csv(spark: SparkSession, path: str, sep: str = ",", header: bool = True) -> DataFrame:
    """Read a carrier dictionary CSV (code, brand, operator); extra trailing fields are ignored."""
    raw = (spark.read.schema(CARRIER_DICTIONARY_SCHEMA)
           .option("header", header).option("sep", sep).option("encoding", "UTF-8")
           .option("mode", "PERMISSIVE").csv(path))
    return read_carrier_dictionary(raw)
