"""Small inputs built by the tests."""

from __future__ import annotations

import datetime as dt

from ctrlab.operators.cleaning import Dictionaries
from ctrlab.schema import BID_REQUEST_SCHEMA

# A few interest codes and labels of the standard advertising taxonomy; IAB1 is left out on purpose.
INTERESTS = [
    ("IAB1-6", "Music"), ("IAB2", "Automotive"), ("IAB9", "Hobbies & Interests"),
    ("IAB9-30", "Video & Computer Games"), ("IAB17", "Sports"), ("IAB17-12", "Football"),
    ("IAB20", "Travel"), ("IAB20-3", "Air Travel"), ("IAB26", "Illegal Content"), ("IAB26-1", "Illegal Content"),
]

# Carriers and codes made up for the tests (code, brand, operator); only 208-01 is real, as the alias 208-1 stands for it.
CARRIERS = [
    ("901-77", "NO_BRAND", "Harbourline"), ("655-3", "Quill", "Quill"), ("208-01", "Fennec", "Fennec Wireless"),
    ("440-512", "Ostara South", "NO_BRAND"), ("274-09", "Fennec", "Ostara South"),
]


def dictionaries() -> Dictionaries:
    carriers = [(c, o if b == "NO_BRAND" else b) for c, b, o in CARRIERS]
    return Dictionaries(INTERESTS, carriers)


def request_row(request_id, **fields):
    """A raw request row with every field NULL except those given."""
    base = {f.name: None for f in BID_REQUEST_SCHEMA.fields}
    base["request_id"] = request_id
    base["received_at"] = dt.datetime(2026, 3, 2, 0, 0, 0) + dt.timedelta(minutes=request_id)
    base.update(fields)
    return tuple(base[f.name] for f in BID_REQUEST_SCHEMA.fields)


def requests_df(spark, rows):
    return spark.createDataFrame(rows, BID_REQUEST_SCHEMA)
