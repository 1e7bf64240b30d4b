"""Substring deduplication: remove passages that also stand elsewhere in the corpus.

A passage of ``window`` words that repeats would take one hash for every word of the corpus to
find.  Instead only shorter anchors are hashed, at word positions that belong to a difference
cover modulo its period.  Wherever two equal passages start, some position within the period is
in the cover for both of them, so they share an anchor.  Anchors that occur once rule out most
of the text; around the others every full window is hashed and counted, which extends the
matches exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from ctrlab.llm.tables import stored
from ctrlab.llm.text import Words, slices, with_text_columns

#: Every distance modulo the period is a difference of two of these positions.
COVER = (0, 1, 4, 14, 16)
PERIOD = 21
FILTER_BITS_PER_ANCHOR = 16
#: 256 MB.  With more repeated anchors than that serves, more windows are counted; the result is the same.
MOST_FILTER_BITS = 1 << 31
_BITMAP_BITS = 1 << 15


def _anchors(words: Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of the anchors of each text that is long enough for a window."""
    anchors, first = words.windows(hashes, window - PERIOD + 1)
    count = words.per_row(words.row)
    begin = np.cumsum(count) - count
    row = words.row[first]
    chosen = np.isin((first - begin[row]) % PERIOD, COVER) & (count[row] >= window)
    return anchors[chosen], first[chosen]


def _repeated_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of all rows with some hashes, the hashes that several rows have."""
    values = [batch.column(0).to_numpy() for batch in batches]
    if values:
        values = np.sort(np.concatenate(values))
        again = values[1:][values[1:] == values[:-1]]
        yield pa.RecordBatch.from_pydict({"anchor": np.unique(again)})


def repeated_anchor_filter(docs: DataFrame, text: str, window: int) -> np.ndarray:
    """Bits, as bytes, that are set for every anchor occurring more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                words = Words(part.column(text))
                values, times = np.unique(_anchors(words, words.hashes(), window)[0], return_counts=True)
                # Twice is enough to tell, however often an anchor stands here.
                yield pa.RecordBatch.from_pydict({"anchor": np.repeat(values, np.minimum(times, 2)).view(np.int64)})

    repeated = stored(docs.select(text).mapInArrow(run, "anchor long").repartition("anchor")
                      .mapInArrow(_repeated_values, "anchor long"))
    bits = min(MOST_FILTER_BITS, 1 << max(15, (FILTER_BITS_PER_ANCHOR * repeated.count()).bit_length()))
    place = F.col("anchor").bitwiseAND(F.lit(bits - 1)) + 1
    bitmaps = (repeated.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
               .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap")))
    found = np.zeros((bits // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for row in bitmaps.toLocalIterator():
        found[row.bucket - 1] = np.frombuffer(row.bitmap, np.uint8)
    return found.reshape(-1)


def _in_filter(found: np.ndarray, values: np.ndarray) -> np.ndarray:
    place = values & np.uint64(8 * len(found) - 1)
    return (found[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _runs(start: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of the runs in which ``start`` goes up by one and the rest stays."""
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    breaks = start[1:] != start[:-1] + 1
    for values in same:
        breaks |= values[1:] != values[:-1]
    first = np.flatnonzero(np.r_[True, breaks])
    return first, np.diff(np.r_[first, len(start)])


def _meeting_place(words: Words, hashes: np.ndarray, start: np.ndarray, window: int) -> np.ndarray:
    """Least hash of the five-word runs inside each window: the same for equal windows, and mostly
    the same for neighbouring ones."""
    least = np.full(len(hashes) + window, np.iinfo(np.uint64).max)
    runs, first = words.windows(hashes, 5)
    least[first] = runs
    reach, width = 1, window - 4
    while 2 * reach <= width:
        least[:-reach] = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    return np.minimum(least[start], least[start + width - reach])


def _repeated_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows that occur more than once, together for each document.

    A span is the position of its first window in the upper half of a number, its length below.
    """
    columns: list[list[np.ndarray]] = []
    known: list[list[np.ndarray]] = []
    for batch in batches:
        row_key, position, length = (batch.column(name).to_numpy() for name in ("_row_key", "position", "length"))
        values = batch.column("values")
        sizes = pc.binary_length(values).to_numpy() // 8
        known.append([x[sizes == 0] for x in (row_key, position, length)])
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        columns.append([np.frombuffer(b"".join(values.to_pylist()), np.uint64), row_key[row], position[row] + place])
    if not columns:
        return
    value, row_key, position = (np.concatenate(x) for x in zip(*columns))
    del columns
    order = np.argsort(value)
    same = value[order[1:]] == value[order[:-1]]
    again = np.zeros(len(value), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    row_key, position = row_key[again], position[again]
    first, length = _runs(position, row_key)
    row_key, position, length = (
        np.concatenate([mine, *theirs]) for mine, theirs in zip((row_key[first], position[first], length), zip(*known)))
    order = np.argsort(row_key, kind="stable")
    row_key, span = row_key[order], (position[order] << 32) + length[order]
    starts = np.flatnonzero(np.r_[True, row_key[1:] != row_key[:-1]][:len(row_key)])
    ends = np.r_[starts, len(row_key)].astype(np.int32)
    for at in range(0, len(starts), 10_000):
        part = ends[at:at + 10_001]
        yield pa.RecordBatch.from_arrays(
            [pa.array(row_key[part[:-1]]), pa.ListArray.from_arrays(part - part[0], pa.array(span[part[0]:part[-1]]))],
            names=["_row_key", "spans"])


def repeated_windows(docs: DataFrame, text: str, window: int) -> DataFrame:
    """Spans of windows that also start elsewhere: (_row_key, _spans)."""
    anchor_filter = docs.sparkSession.sparkContext.broadcast(repeated_anchor_filter(docs, text, window))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                words = Words(part.column(text))
                hashes = words.hashes()
                anchors, first = _anchors(words, hashes, window)
                near = np.zeros(len(hashes) + PERIOD + 1, np.int32)
                near[first[_in_filter(anchor_filter.value, anchors)] + 1] = 1
                near = np.cumsum(near)
                values, start = words.windows(hashes, window)
                candidate = near[start + PERIOD] > near[start]
                values, start = values[candidate], start[candidate]
                meet = _meeting_place(words, hashes, start, window).view(np.int64)
                row = words.row[start]
                count = words.per_row(words.row)
                position = start - (np.cumsum(count) - count)[row]
                row_key = part.column("_row_key").to_numpy()[row]
                _, which, inverse, times = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
                # What repeats within this slice is known to; one of each tells the other tasks.
                known = np.flatnonzero(times[inverse] > 1)
                at, length = _runs(position[known], row[known])
                at = known[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row_key[at]), pa.array(row_key[at]), pa.array(position[at]), pa.array(length),
                     pa.array([b""] * len(at), pa.binary())], names=names)
                which = np.sort(which)
                at, length = _runs(position[which], row[which], meet[which])
                sent = values[which].tobytes()
                sent = [sent[8 * a:8 * (a + n)] for a, n in zip(at, length)]
                at = which[at]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(meet[at]), pa.array(row_key[at]), pa.array(position[at]), pa.array(length),
                     pa.array(sent, pa.binary())], names=names)

    names = ["meet", "_row_key", "position", "length", "values"]
    found = (docs.select("_row_key", text)
             .mapInArrow(run, "meet long, _row_key long, position long, length long, values binary")
             .repartition("meet").mapInArrow(_repeated_spans, "_row_key long, spans array<long>"))
    return found.groupBy("_row_key").agg(F.flatten(F.collect_list("spans")).alias("_spans"))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if some window of ``window`` words that covers it also starts anywhere else, in
    the same text or another; windows are judged on the input.  ``kept_text`` holds the words
    that stay, joined by single spaces.  A missing text has no words.  Of repeated rows each is
    a repetition of the other, so long ones lose every word.
    """
    if window < PERIOD + 4:
        raise ValueError(f"a window takes at least {PERIOD + 4} words")
    keyed = docs.withColumn("_row_key", F.xxhash64(doc_id, text))
    found = repeated_windows(keyed, text, window).select(F.col("_row_key").alias("_key"), "_spans")
    joined = keyed.join(found, F.col("_row_key") == F.col("_key"), "left").drop("_key", "_row_key")

    def compute(part: pa.RecordBatch) -> list:
        words = Words(part.column(text))
        count = words.per_row(words.row)
        begin = np.cumsum(count) - count
        spans = part.column("_spans")
        at = pc.list_parent_indices(spans).to_numpy()
        span = spans.flatten().to_numpy()
        start = begin[at] + (span >> 32)
        covers = np.zeros(len(words.row) + 1, np.int64)
        np.add.at(covers, start, 1)
        np.add.at(covers, start + (span & 0xFFFFFFFF) + window - 1, -1)
        kept = np.cumsum(covers)[:-1] == 0
        length = (words.ends - words.starts + 1)[kept]
        after = np.cumsum(length)
        source = np.repeat(words.starts[kept] - (after - length), length) + np.arange(int(length.sum()))
        data = np.append(words.data, 32)[source].astype(np.uint8)
        data[after - 1] = 32
        left = words.per_row(words.row[kept])
        ends = np.r_[0, after][np.r_[0, np.cumsum(left)]]
        data = data.tobytes()
        texts = [data[a:max(a, b - 1)].decode() for a, b in zip(ends[:-1], ends[1:])]
        return [count, count - left, pa.array(texts, pa.string())]

    return with_text_columns(joined, text, [
        StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_text", StringType())],
        compute).drop("_spans")
