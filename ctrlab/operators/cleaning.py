"""Cleaning of bid requests.

The cleaning step decodes interest and carrier codes, normalises operating systems, formats
ad sizes, parses placement types, fills missing text with 'no-value' and imputes the bid
floor and the event timestamp with fitted means.  Fitting the two means is one aggregation
over the input; applying them is a single projection, so cleaning any number of rows costs
one scan and no shuffle.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrlab.functions import cleaners as C
from ctrlab.functions.lookup import collect_bounded, literal_map
from ctrlab.schema import MISSING
from ctrlab.sources.dictionaries import carrier_names


@dataclass(frozen=True)
class CleaningParams:
    """Fitted cleaning parameters: the two imputation means and the rows they used."""

    bidfloor_mean: float = 0.0
    timestamp_mean: float = 0.0
    n_rows: int = 0
    bidfloor_present: int = 0
    timestamp_present: int = 0

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "CleaningParams":
        return cls(**json.loads(text))


def cleaning_stats(df: DataFrame) -> DataFrame:
    """One-row table of the imputation statistics of ``df``.

    bidfloor_mean is the mean over values that are neither NULL nor NaN (0.0 when none);
    timestamp_mean is the mean of non-NULL timestamps rounded half to even (0.0 when none),
    computed in decimal so that the rounding is exact.  Statistics of a column that ``df``
    lacks are left out.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    if "bidfloor" in df.columns:
        present = C.present_double(F.col("bidfloor"))
        aggs += [F.count(present).alias("bidfloor_present"),
                 F.coalesce(F.avg(present), F.lit(0.0)).alias("bidfloor_mean")]
    if "timestamp" in df.columns:
        # Rounded from the exact sum: an average would be cut to a few decimals first.
        total = F.sum(F.col("timestamp").cast("decimal(20,0)")).cast("decimal(38,0)")
        present_ts = F.nullif(F.count("timestamp"), F.lit(0)).cast("decimal(20,0)")
        rest = F.pmod(total, present_ts)
        whole = ((total - rest) / present_ts).cast("decimal(20,0)")
        up = (2 * rest > present_ts) | ((2 * rest == present_ts) & (F.pmod(whole, F.lit(2)) == 1))
        ts_mean = whole + F.when(up, 1).otherwise(0)
        aggs += [F.count("timestamp").alias("timestamp_present"),
                 F.coalesce(ts_mean.cast("double"), F.lit(0.0)).alias("timestamp_mean")]
    return df.agg(*aggs)


def fit_cleaning_params(df: DataFrame) -> CleaningParams:
    """Fit the imputation means on ``df`` (one aggregation; one row reaches the driver)."""
    row = cleaning_stats(df).first().asDict()
    return CleaningParams(
        bidfloor_mean=float(row.get("bidfloor_mean", 0.0)),
        timestamp_mean=float(row.get("timestamp_mean", 0.0)),
        n_rows=int(row["n_rows"]), bidfloor_present=int(row.get("bidfloor_present", 0)),
        timestamp_present=int(row.get("timestamp_present", 0)))


class Dictionaries:
    """Lookup maps built from the trimmed interest and carrier dictionaries.

    The dictionaries are collected once after a size check (they are bounded by their
    domains: an interest taxonomy, mobile carrier codes) and turned into constant map
    expressions on demand.
    """

    def __init__(self, interest_pairs: list[tuple[str, str]], carrier_pairs: list[tuple[str, str]]):
        self.interest_pairs = list(interest_pairs)
        self.carrier_pairs = list(carrier_pairs)
        self._cache: dict[str, Column] = {}

    @classmethod
    def from_tables(cls, interests: DataFrame, carriers: DataFrame) -> "Dictionaries":
        """Build lookups from trimmed dictionary tables (size-checked)."""
        interest_rows = collect_bounded(interests.select("code", "label"))
        carrier_rows = collect_bounded(carrier_names(carriers).select("code", "name"))
        return cls([(r[0], r[1]) for r in interest_rows], [(r[0], r[1]) for r in carrier_rows])

    def _get(self, name: str, build) -> Column:
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def interest_map(self) -> Column:
        return self._get("interest_map", lambda: literal_map(self.interest_pairs))

    @property
    def carrier_map(self) -> Column:
        return self._get("carrier_map", lambda: literal_map(self.carrier_pairs))

    @property
    def interest_rules(self) -> Column:
        return self._get("interest_rules", lambda: substring_rules(self.interest_pairs))

    @property
    def interest_codes(self) -> list[str]:
        return [c for c, _ in self.interest_pairs]

    @property
    def interest_labels(self) -> list[str]:
        return sorted({lbl for _, lbl in self.interest_pairs})

    @property
    def carrier_codes(self) -> list[str]:
        return [c for c, _ in self.carrier_pairs]


def _rule_order(code: str) -> tuple:
    """Sort key of a code: parent number, parent before children, then child number."""
    body = code[3:] if code.startswith("IAB") else code
    parent, _, child = body.partition("-")
    try:
        return (0, int(parent), 0 if not child else 1, int(child) if child else 0, code)
    except ValueError:
        return (1, 0, 0, 0, code)


def substring_rules(interest_pairs: list[tuple[str, str]]) -> Column:
    """The rules in the historical replacement order, those in a row with the same parent together.

    Array of (parent, rules) structs, with rules of (code, label); every code begins with its parent.
    """
    ordered = sorted(interest_pairs, key=lambda kv: _rule_order(kv[0]))
    groups = [{"parent": parent, "rules": [{"code": code, "label": label} for code, label in rules]}
              for parent, rules in groupby(ordered, key=lambda kv: kv[0].partition("-")[0])]
    return F.from_json(F.lit(json.dumps(groups, ensure_ascii=False)),
                       "array<struct<parent:string,rules:array<struct<code:string,label:string>>>>")


# ---------------------------------------------------------------- single-column operators

def _replace_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    return df.withColumn(name, expr)


def decode_interests(df: DataFrame, dicts: Dictionaries, mode: str = "exact") -> DataFrame:
    """Decode the interests column: ``exact`` token lookup or the historical ``substring`` rules."""
    if mode == "exact":
        return _replace_column(df, "interests", C.decode_interest_list(F.col("interests"), dicts.interest_map))
    if mode == "substring":
        return _replace_column(df, "interests",
                               C.decode_interest_substrings(F.col("interests"), dicts.interest_rules))
    raise ValueError(f"unknown interest decoding mode {mode!r}")


def decode_network(df: DataFrame, dicts: Dictionaries) -> DataFrame:
    """Replace carrier codes by carrier names (alias fixed, unknown codes kept)."""
    return _replace_column(df, "network", C.decode_network(F.col("network"), dicts.carrier_map))


def normalize_os(df: DataFrame) -> DataFrame:
    return _replace_column(df, "os", C.normalize_os(F.col("os")))


def fill_impid(df: DataFrame) -> DataFrame:
    return _replace_column(df, "impid", C.fill_missing(F.col("impid")))


def fill_city(df: DataFrame) -> DataFrame:
    return _replace_column(df, "city", C.fill_missing(F.col("city")))


def format_size(df: DataFrame) -> DataFrame:
    return _replace_column(df, "size", C.format_size(F.col("size")))


def clean_type(df: DataFrame) -> DataFrame:
    return _replace_column(df, "type", C.clean_type(F.col("type")))


def encode_label(df: DataFrame, column: str = "label") -> DataFrame:
    """Encode the click label as 1.0 / 0.0, choosing the test by the column's type."""
    dtype = df.schema[column].dataType
    return _replace_column(df, column, C.encode_label(F.col(column), dtype))


def impute_bidfloor(df: DataFrame, mean: float | None = None) -> DataFrame:
    """Fill NULL or NaN bid floors with ``mean`` (fitted on ``df`` when not given)."""
    if mean is None:
        mean = fit_cleaning_params(df).bidfloor_mean
    return _replace_column(df, "bidfloor", C.impute_double(F.col("bidfloor"), mean))


def impute_timestamp(df: DataFrame, mean: float | None = None) -> DataFrame:
    """Timestamp as a double, NULL filled with the rounded mean (fitted on ``df`` when not given)."""
    if mean is None:
        mean = fit_cleaning_params(df).timestamp_mean
    return _replace_column(df, "timestamp", C.impute_timestamp(F.col("timestamp"), mean))


def fill_strings(df: DataFrame) -> DataFrame:
    """NULL becomes 'no-value' in every string column; other columns are untouched."""
    return df.select(*[
        C.fill_missing(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def stringify(df: DataFrame) -> DataFrame:
    """Every column cast to text, column order and NULLs kept (timestamps rendered in UTC)."""
    return df.select(*[C.as_text(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields])


# ---------------------------------------------------------------- whole-table cleaning

def cleaned_columns(df: DataFrame, dicts: Dictionaries, params: CleaningParams,
                    interest_mode: str = "exact") -> list[Column]:
    """Cleaned expression for every column of ``df``, in table order."""
    exprs = {
        "interests": (C.decode_interest_list(F.col("interests"), dicts.interest_map)
                      if interest_mode == "exact"
                      else C.decode_interest_substrings(F.col("interests"), dicts.interest_rules)),
        "network": C.decode_network(F.col("network"), dicts.carrier_map),
        "os": C.normalize_os(F.col("os")),
        "bidfloor": C.impute_double(F.col("bidfloor"), params.bidfloor_mean),
        "impid": C.fill_missing(F.col("impid")),
        "size": C.format_size(F.col("size")),
        "type": C.clean_type(F.col("type")),
        "city": C.fill_missing(F.col("city")),
        "timestamp": C.impute_timestamp(F.col("timestamp"), params.timestamp_mean),
    }
    out = []
    for f in df.schema.fields:
        if f.name in exprs:
            out.append(exprs[f.name].alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(C.fill_missing(F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return out


def clean_requests(df: DataFrame, dicts: Dictionaries, params: CleaningParams | None = None,
                   interest_mode: str = "exact") -> DataFrame:
    """Apply every cleaner in one projection, keeping every row and column.

    ``params`` are the imputation means; when omitted they are fitted on ``df`` itself.
    The label stays text ('no-value' when NULL); encode it with :func:`encode_label`.
    """
    if params is None:
        params = fit_cleaning_params(df)
    return df.select(*cleaned_columns(df, dicts, params, interest_mode))


