"""Dictionary lookups as constant map expressions.

A dictionary (interest taxonomy, carrier codes) is a small dimension: its size is bounded by
the domain, not by the request volume.  It is folded into a literal that Catalyst
constant-folds, so every task looks tokens up locally without a join or a shuffle.  A map is
searched from its start, so the literal is an array of many small maps and a key's checksum tells
which of them holds it: a lookup takes as long in a large dictionary as in a small one.

The size is checked before the dictionary leaves the cluster; one beyond the bound is refused
rather than shipped to every task.
"""

from __future__ import annotations

import json
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest dictionary folded into a map expression (entries).
MAX_MAP_ENTRIES = 1_000_000
#: Entries of each small map, on average.
ENTRIES_A_MAP = 4


class DictionaryTooLargeError(ValueError):
    """Raised when a dictionary exceeds the size that may be shipped to every task."""


def collect_bounded(df: DataFrame, limit: int = MAX_MAP_ENTRIES) -> list:
    """Collect a small dimension table, refusing one with more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise DictionaryTooLargeError(f"dictionary has more than {limit} rows")
    return rows


def literal_map(pairs: list[tuple[str, str]]) -> Column:
    """A constant for :func:`lookup` that holds (key, value) pairs: an array of small maps.

    It is parsed from one JSON text, so it costs one call however many entries there are.
    """
    maps: list[dict[str, str]] = [{} for _ in range(1 + len(pairs) // ENTRIES_A_MAP)]
    for key, value in pairs:
        maps[crc32(key.encode()) % len(maps)][key] = value
    return F.from_json(F.lit(json.dumps(maps, ensure_ascii=False)), "array<map<string,string>>")


def lookup(maps: Column, key: Column) -> Column:
    """Value for ``key`` in a :func:`literal_map`, NULL when absent (never an error under ANSI mode)."""
    place = (F.crc32(key) % F.size(maps)).cast("int") + 1
    return F.try_element_at(F.try_element_at(maps, place), key)
