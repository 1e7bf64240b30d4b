"""Column cleaners for bid-request fields.

Each function maps a raw column to its cleaned value with built-in expressions only, so
cleaning stays inside whole-stage code generation.  All of them are safe under ANSI mode:
out-of-range array access uses ``get`` and number parsing uses ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrlab.functions.lookup import lookup
from ctrlab.schema import MISSING

#: Operating-system keywords, tested in this order on the lower-cased text, and the family
#: name each one gives.
OS_FAMILIES = [
    ("amazon", "Amazon"),
    ("windows", "Windows"),
    ("android", "Android"),
    ("ios", "Ios"),
]

#: Valid placement types; every other value is marked -1.0.
VALID_TYPES = [1.0, 2.0, 3.0, 4.0]

#: The one known carrier alias: a short code that stands for the zero-padded one.
CARRIER_ALIASES = {"208-1": "208-01"}


def strip_whitespace(col: Column) -> Column:
    """The text without leading and trailing white space (spaces, tabs, line ends)."""
    return F.btrim(col, F.lit(" \t\n\r\f\v"))


def fill_missing(col: Column) -> Column:
    """NULL becomes the 'no-value' marker; every other value is kept exactly."""
    return F.coalesce(col, F.lit(MISSING))


def normalize_os(col: Column, families: list[tuple[str, str]] = OS_FAMILIES) -> Column:
    """First keyword contained in the lower-cased text decides the family; others unchanged."""
    lowered = F.lower(col)
    expr = None
    for keyword, family in families:
        cond = lowered.contains(keyword)
        expr = F.when(cond, F.lit(family)) if expr is None else expr.when(cond, F.lit(family))
    return fill_missing(expr.otherwise(col) if expr is not None else col)


def format_size(col: Column) -> Column:
    """'WIDTHxHEIGHT' from the first two array elements, 'no-value' when either is missing."""
    width = F.get(col, 0).cast("string")
    height = F.get(col, 1).cast("string")
    return fill_missing(F.concat(width, F.lit("x"), height))


def clean_type(col: Column) -> Column:
    """Placement type as a double: 1 to 4 kept, everything else (0, 5, text, NULL) -1.0."""
    text = strip_whitespace(col.cast("string"))
    # A cast alone would also read "1d", "2f" and hexadecimal numbers.
    value = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))
    return F.when(value.isin(*VALID_TYPES), value).otherwise(F.lit(-1.0))


def encode_label(col: Column, data_type: T.DataType = T.StringType()) -> Column:
    """1.0 for a click, else 0.0.

    Text labels click only when exactly 'true'; boolean labels when true; numeric labels
    when equal to 1, so that encoding an encoded label is harmless.
    """
    if isinstance(data_type, T.BooleanType):
        is_click = col
    elif isinstance(data_type, T.NumericType):
        is_click = col == F.lit(1)
    else:
        is_click = col == F.lit("true")
    return F.when(is_click, F.lit(1.0)).otherwise(F.lit(0.0))


def decode_interest_list(col: Column, interest_map: Column) -> Column:
    """Decode a comma-separated interest list token by token.

    The text is cut at every comma (empty tokens kept), each token trimmed and replaced by
    its label when it equals a code exactly; unknown tokens stay as trimmed text.  Order and
    repeats are kept; tokens are joined with ',' again.  NULL becomes 'no-value'.
    """
    tokens = F.split(col, ",", -1)
    decoded = F.transform(tokens, lambda t: F.coalesce(lookup(interest_map, strip_whitespace(t)), strip_whitespace(t)))
    return fill_missing(F.array_join(decoded, ","))


def decode_interest_substrings(col: Column, rules: Column) -> Column:
    """Replace every occurrence of each code by its label, rule after rule, in rule order.

    ``rules`` is an array of (parent, rules) structs, with rules of (code, label).  This reproduces
    the historical substring decoding, where a parent code also rewrites the prefix of its children.
    A text without the parent code has none of its children either, so it skips their rules.
    """
    def apply(text: Column, group: Column) -> Column:
        decoded = F.aggregate(group["rules"], text, lambda acc, r: F.replace(acc, r["code"], r["label"]))
        return F.when(text.contains(group["parent"]), decoded).otherwise(text)

    replaced = F.aggregate(rules, col, apply)
    return fill_missing(replaced)


def resolve_carrier_alias(col: Column, aliases: dict[str, str] = CARRIER_ALIASES) -> Column:
    """Rewrite exact alias values to their canonical carrier code."""
    expr = col
    for alias, code in aliases.items():
        expr = F.when(col == F.lit(alias), F.lit(code)).otherwise(expr)
    return expr


def decode_network(col: Column, carrier_map: Column,
                   aliases: dict[str, str] = CARRIER_ALIASES) -> Column:
    """Carrier display name for a whole carrier code; unknown codes kept, NULL 'no-value'."""
    code = resolve_carrier_alias(col, aliases)
    return fill_missing(F.coalesce(lookup(carrier_map, code), code))


def present_double(col: Column) -> Column:
    """The value when it is neither NULL nor NaN, else NULL."""
    return F.when(~F.isnan(col), col)


def impute_double(col: Column, mean: float) -> Column:
    """Stored value when present, ``mean`` when NULL or NaN."""
    return F.coalesce(present_double(col), F.lit(float(mean)))


def impute_timestamp(col: Column, mean: float) -> Column:
    """Timestamp as a double, ``mean`` when missing."""
    return F.coalesce(col.cast("double"), F.lit(float(mean)))


def utc_timestamp_text(col: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.ffffff]' in UTC, trailing zeros of the fraction removed.

    Computed from epoch microseconds so that the text does not depend on the session
    time zone.
    """
    micros = F.unix_micros(col)
    secs = F.floor(micros / F.lit(1_000_000))
    frac = micros - secs * F.lit(1_000_000)
    days = F.floor(secs / F.lit(86400))
    sod = secs - days * F.lit(86400)
    day_text = F.date_from_unix_date(days.cast("int")).cast("string")
    clock = F.format_string("%s %02d:%02d:%02d", day_text,
                            (sod / 3600).cast("int"), ((sod % 3600) / 60).cast("int"),
                            (sod % 60).cast("int"))
    fraction = F.when(frac == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", "")))
    return F.when(col.isNotNull(), F.concat(clock, fraction))


def as_text(col: Column, data_type: T.DataType) -> Column:
    """Text rendering of a value for a text export; NULL stays NULL.

    Timestamps are rendered in UTC; everything else uses Spark's cast to string
    (shortest round-trip doubles, '[a, b]' arrays with 'null' elements).
    """
    if isinstance(data_type, T.TimestampType):
        return utc_timestamp_text(col)
    return col.cast("string")
