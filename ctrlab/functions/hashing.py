"""Keyed pseudo-random numbers for repeatable splits.

``u = first 8 hex digits of md5(seed || ':' || key) / 2^32`` depends only on the seed and
the key, so a split is the same however the data is partitioned, ordered or re-run, and
every copy of a key falls on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_uniform(key: Column, seed: int = 1) -> Column:
    """A number in [0, 1) derived from ``seed`` and the decimal text of ``key``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)
