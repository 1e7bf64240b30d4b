"""Best-fit packing of tokenized documents into sequences of bounded length.

Documents are tokenized where they lie; a document longer than a sequence is cut.  How the
pieces share sequences depends only on how many there are of each length, and a table of
lengths has at most as many rows as a sequence has tokens.  Bin completion works on that table.
Its plan then tells every piece its place from its rank among equally long ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from ctrlab.llm.bin_completion import complete_bins
from ctrlab.llm.tables import stored
from ctrlab.llm.text import Words, slices

#: Distinct words whose tokens a Python worker remembers.
REMEMBERED_WORDS = 600_000


class WordTokens:
    """Tokens of words, encoded once and remembered under the word's hash.

    For tokenizers that drop white space: a text's tokens are then those of its words in turn.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.keys, self.first, self.length = (np.zeros(0, t) for t in (np.uint64, np.int64, np.int64))
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, words: list[str], keys: np.ndarray) -> None:
        # A word of small ASCII letters passes the tokenizer's first steps unchanged.
        plain = np.array([word.isascii() and word.isalpha() and word.islower() for word in words])
        order = np.argsort(~plain, kind="stable")
        words, keys, count = [words[k] for k in order], keys[order], int(plain.sum())
        direct = [[token.id for token in self.tokenizer.model.tokenize(word)] for word in words[:count]]
        other = self.tokenizer.encode(words[count:], is_pretokenized=True, add_special_tokens=False)
        length = np.concatenate([np.fromiter(map(len, direct), np.int64, count), np.bincount(
            np.array(other.word_ids, np.int64), minlength=len(words) - count)])
        first = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, np.fromiter(chain(*direct, other.ids), np.uint32, int(length.sum()))])
        order = np.argsort(keys)
        at = np.searchsorted(self.keys, keys[order])
        self.keys = np.insert(self.keys, at, keys[order])
        self.first = np.insert(self.first, at, first[order])
        self.length = np.insert(self.length, at, length[order])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of all texts in one array, and how many each text has."""
        # Special tokens are case-sensitive; otherwise case does not matter to the tokenizer.
        special = pc.any(pc.match_substring(texts, "<|")).as_py()
        words = Words(texts, lower=not special)
        starts, ends = _without_last_mark(words)
        row = np.searchsorted(words.offsets, starts, side="right") - 1
        hashes, which, inverse = np.unique(words.spans(starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.keys, hashes)
        at[at == len(self.keys)] = 0
        new = self.keys[at] != hashes if len(self.keys) else np.ones(len(hashes), dtype=bool)
        if new.any():
            if len(self.keys) + new.sum() > REMEMBERED_WORDS:
                self.forget()
                new[:] = True
            data = words.data.tobytes()
            self._learn([data[s:e].decode() for s, e in zip(starts[which[new]], ends[which[new]])], hashes[new])
            at = np.searchsorted(self.keys, hashes)
        first, length = self.first[at][inverse], self.length[at][inverse]
        before = np.cumsum(length) - length
        ids = self.ids[np.repeat(first - before, length) + np.arange(int(length.sum()))]
        return ids, np.bincount(row, length, words.rows).astype(np.int64)


def _without_last_mark(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word spans, with a mark such as a comma after an ASCII letter on its own.

    The tokenizer parts them as well, and far fewer different words are left.
    """
    last = words.data[words.ends - 1]
    before = words.data[np.maximum(words.ends - 2, 0)] | 32
    cut = (words.ends - words.starts > 1) & np.isin(last, list(b".,;:!?")) & (before >= 97) & (before <= 122)
    mark = words.ends[cut] - 1
    return np.sort(np.concatenate([words.starts, mark])), np.sort(np.concatenate([words.ends, mark]))


_remembered: dict[str, WordTokens] = {}


def tokenize_pieces(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                    length: int = 4096, end_token: int = 1, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` tokens of every document, ``end_token`` included.

    Columns: the document's id, piece, start, length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), and with ``keep_ids`` the ids themselves.  ``part`` and ``nth``
    number equally long pieces within a task.  A missing text counts as empty: it has one
    piece, the end token.
    """
    fields = [StructField(doc_id, docs.schema[doc_id].dataType), StructField("piece", IntegerType()),
              *(StructField(name, LongType()) for name in ("start", "length", "ids_crc32", "part", "nth"))]
    if keep_ids:
        fields.append(StructField("ids", ArrayType(LongType())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _remembered:
            _remembered[tokenizer] = WordTokens(tokenizer)
        seen = np.zeros(length + 1, np.int64)
        part_id = TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, text):
                tokens, sizes = _remembered[tokenizer].encode(part.column(text))
                all_ids = np.insert(tokens, np.cumsum(sizes), end_token).astype("<u4")
                sizes = sizes + 1
                pieces = -(-sizes // length)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * length
                size = np.minimum(sizes[row] - start, length)
                begin = (np.cumsum(sizes) - sizes)[row] + start
                crc = [zlib.crc32(all_ids[b:b + n]) for b, n in zip(begin, size)]
                nth = np.empty(len(row), np.int64)
                for k, n in enumerate(size):
                    nth[k] = seen[n]
                    seen[n] += 1
                columns = [part.column(doc_id).take(pa.array(row)), pa.array(piece, pa.int32()), start, size,
                           pa.array(crc, pa.int64()), np.full(len(row), part_id), nth]
                if keep_ids:
                    columns.append(pa.array([all_ids[b:b + n].astype(np.int64) for b, n in zip(begin, size)],
                                            pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns],
                                                 names=[field.name for field in fields])

    return docs.select(doc_id, text).mapInArrow(run, StructType(fields))


def plan_sequences(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int, int]]:
    """Places for ``counts[n]`` pieces of each length n.

    Rows (length, first rank, pieces per sequence, first sequence, offset): pieces of this
    length from this rank on go to sequences from the first one on, so many to each.
    """
    taken = dict.fromkeys(counts, 0)
    places, sequence = [], 0
    for filling, times in complete_bins(counts, length):
        offset = 0
        for n, k in filling.items():
            places.append((n, taken[n], k, sequence, offset))
            offset += n * k
            taken[n] += k * times
        sequence += times
    return places


def pack_documents(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
                   length: int = 4096, end_token: int = 1, keep_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their ``sequence_id`` and ``offset`` there.

    Sequences are gapless from offset 0.  Repeated rows are packed as often as they occur, and
    an empty table gives no pieces.
    """
    pieces = stored(tokenize_pieces(docs, tokenizer, doc_id, text, length, end_token, keep_ids))
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_part.select("length", "part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    counts = {row[0]: row[1] for row in per_part.groupBy("length").agg(F.sum("_n")).collect()}
    places = np.array(sorted(plan_sequences(counts, length)), np.int64).reshape(-1, 5)
    plan = docs.sparkSession.sparkContext.broadcast(places)
    ranked = pieces.join(ranks, ["length", "part"]).withColumn("_rank", F.col("_before") + F.col("nth"))
    ranked = ranked.select(*(c for c in pieces.columns if c not in ("part", "nth")), "_rank")
    schema = StructType([*ranked.schema.fields[:-1], StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, first, each, sequence, offset = plan.value.T
        # One ascending key for (length, first rank): ranks stay below the number of pieces.
        most = int(first.max(initial=0)) + 1
        for batch in batches:
            n, rank = (batch.column(name).to_numpy() for name in ("length", "_rank"))
            at = np.searchsorted(size * most + first, n * most + np.minimum(rank, most - 1), side="right") - 1
            nth = rank - first[at]
            columns = [*batch.columns[:-1], pa.array(sequence[at] + nth // each[at]),
                       pa.array(offset[at] + nth % each[at] * n)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return ranked.mapInArrow(place, schema)
