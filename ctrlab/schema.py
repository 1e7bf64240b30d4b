"""Declared schemas and column names of the bid-request data model."""

from __future__ import annotations

from pyspark.sql import types as T

#: Marker that stands for a missing text value after cleaning.
MISSING = "no-value"

#: The fifteen request fields, in table order (label included).
REQUEST_FIELDS = [
    "appOrSite", "bidfloor", "city", "exchange", "impid", "interests", "label",
    "media", "network", "os", "publisher", "size", "timestamp", "type", "user",
]

#: Raw bid-request log as delivered: key, receipt time and the request fields.
BID_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("appOrSite", T.StringType()),
    T.StructField("bidfloor", T.DoubleType()),
    T.StructField("city", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("impid", T.StringType()),
    T.StructField("interests", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("media", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("size", T.ArrayType(T.LongType())),
    T.StructField("timestamp", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("user", T.StringType()),
])

BID_REQUEST_COLUMNS = [f.name for f in BID_REQUEST_SCHEMA.fields]

#: Raw request lines: one line of a JSON Lines file with its position.
REQUEST_LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

#: Clicks reported on requests; a click may be delivered more than once.
CLICK_LOG_SCHEMA = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("clicked_at", T.TimestampType()),
])

INTEREST_DICTIONARY_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("label", T.StringType()),
])

CARRIER_DICTIONARY_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("operator", T.StringType()),
])

#: Text features of the model, indexed by frequency rank.
TEXT_FEATURES = [
    "appOrSite", "city", "exchange", "impid", "interests", "media", "network",
    "os", "publisher", "size", "user",
]

#: Numeric features used as they are after cleaning.
NUMERIC_FEATURES = ["bidfloor", "timestamp", "type"]

#: Model inputs in table order; text features enter as "<name>index".
MODEL_INPUTS = [
    "appOrSite", "bidfloor", "city", "exchange", "impid", "interests", "media",
    "network", "os", "publisher", "size", "timestamp", "type", "user",
]


def feature_column(name: str) -> str:
    """Name of the vector slot for a model input: text features carry an 'index' suffix."""
    return f"{name}index" if name in TEXT_FEATURES else name


#: The fourteen assembled feature columns, in vector order.
FEATURE_COLUMNS = [feature_column(c) for c in MODEL_INPUTS]

#: Cleaned request columns (the model inputs plus the label), in table order.
CLEAN_REQUEST_FIELDS = REQUEST_FIELDS
