"""Words of whole Arrow text columns at once.

Spark hands a task its documents as Arrow batches.  The helpers here find, hash and count the
words of a batch with array operations on its UTF-8 bytes, so no Python object is made per
word.  A word is a run of bytes other than the six ASCII white-space characters.

Hashes are 64-bit polynomial sums over random byte values, so a word, a line or a window of
words has the same hash wherever it stands, in every task and every run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

#: Text handled at once.  A longer document is handled whole, alone.
SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_SOLID = np.ones(256, dtype=bool)
_SOLID[list(b" \t\n\v\f\r")] = False
_PLAIN = np.arange(256) >= 128
_PLAIN[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
_powers: tuple[np.ndarray, np.ndarray] = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..size-1 of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < size:
        made = []
        for base in (_BASE, _UNBASE):
            table = np.full(max(size, SLICE_BYTES), base, dtype=np.uint64)
            table[0] = 1
            made.append(np.multiply.accumulate(table))
        _powers = (made[0], made[1])
    return _powers[0][:size], _powers[1][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _spans_hash(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    power, unpower = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * unpower[starts])


class Words:
    """The words of a text column: where they stand, whose they are and their hashes."""

    def __init__(self, texts: pa.Array, lower: bool = False, plain: bool = False):
        """``lower`` lower-cases A-Z; ``plain`` also takes ASCII punctuation for white space."""
        texts = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        size = int(offsets[-1] - offsets[0]) if len(texts) else 0
        self.data = (np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if size
                     else np.zeros(0, np.uint8))
        if lower or plain:
            capital = (self.data >= 65) & (self.data <= 90)
            self.data = self.data + (capital * np.uint8(32))
        self.offsets = offsets - offsets[0] if len(texts) else np.zeros(1, np.int64)
        self.rows = len(texts)
        solid = (_PLAIN if plain else _SOLID)[self.data]
        first_of_row = np.zeros(size + 1, dtype=bool)
        first_of_row[self.offsets] = True
        gap = np.ones(size + 1, dtype=bool)
        gap[1:] = ~solid if size else True
        self.starts = np.flatnonzero(solid & (gap[:-1] | first_of_row[:-1]))
        gap = np.ones(size + 1, dtype=bool)
        gap[:-1] = ~solid
        self.ends = np.flatnonzero(solid & (gap[1:] | first_of_row[1:])) + 1
        self.row = np.searchsorted(self.offsets, self.starts, side="right") - 1
        self.solid = solid

    def hashes(self) -> np.ndarray:
        return self.spans(self.starts, self.ends)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start up to its end."""
        return _spans_hash(_BYTE_VALUES[self.data], starts, ends)

    def windows(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every window of ``length`` words within one text, and its first word."""
        count = len(hashes) - length + 1
        if count <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        first = np.flatnonzero(self.row[:count] == self.row[length - 1:])
        return _spans_hash(hashes, first, first + length), first

    def per_row(self, row: np.ndarray) -> np.ndarray:
        return np.bincount(row, minlength=self.rows)

    def bytes_per_row(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        sums = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with at most ``most`` bytes of text each, or one longer document."""
    lengths = pc.binary_length(batch.column(text)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    begin = 0
    while begin < len(lengths):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end
    # Arrow would keep what the batch took, beside the memory of the next tasks.
    pa.default_memory_pool().release_unused()


def with_text_columns(docs: DataFrame, text: str, added: list[StructField],
                      compute: Callable[[pa.RecordBatch], list]) -> DataFrame:
    """``docs`` with columns that ``compute`` makes from each slice of rows.

    A column of ``docs`` that has the name of an added one, in any case, gives way to it.
    """
    names = {field.name.lower() for field in added}
    kept = [field for field in docs.schema if field.name.lower() not in names]
    schema = StructType(kept + added)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                columns = [part.column(field.name) for field in kept]
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in compute(part)]
                yield pa.RecordBatch.from_arrays(
                    [x.cast(field.type) for x, field in zip(columns + made, arrow, strict=True)],
                    schema=arrow)

    return docs.mapInArrow(run, schema)


def words_in(text: str) -> F.Column:
    """Number of words of a text column; a missing text has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
