"""Near-duplicate documents: a grouped prefix join on the Jaccard similarity of word shingles.

Two sets that are similar enough share a shingle among the first few of each, in any fixed
order of all shingles.  So only those prefixes are shuffled.  Documents with the same prefix and
set size form one group there; groups that share a shingle are compared by size and by a
parity sketch that bounds how similar they can be, and the exact sets of their members decide.

The order puts very common shingles last, so a passage that many documents share does not
bring them together.  Of documents that meet at a shingle, only neighbours in a random order are
compared at first.  The links found join nearly all that belong together, and then only
documents in different components remain to be compared.  A large set of near copies thus costs
in proportion to its size, and no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrlab.llm.components import connected_components
from ctrlab.llm.tables import broadcast_if_small, stored, with_plain_names
from ctrlab.llm.text import Words, mix, slices

#: A shingle in more than one of this many documents is common.  At most this many times the
#: mean number of shingles of a document are, which bounds the broadcast list.
COMMON = 1000
SKETCH_LONGS = 8
#: Larger sets also have a sketch of about one bit for each shingle.
LARGE_SET = 1000


class ShingleSets:
    """The distinct shingles of each text, in the global order, one text after another."""

    def __init__(self, texts: pa.Array, words: int, common: np.ndarray):
        found = Words(texts, lower=True)
        hashes = found.hashes()
        shingles, first = found.windows(hashes, words)
        row = found.row[first]
        count = found.per_row(found.row)
        for size in range(1, words):
            whole, start = found.windows(hashes, size)
            short = count[found.row[start]] == size
            shingles = np.concatenate([shingles, whole[short]])
            row = np.concatenate([row, found.row[start[short]]])
        token = shingles >> np.uint64(1)
        if len(common):
            at = np.minimum(np.searchsorted(common, token), len(common) - 1)
            token = token | ((common[at] == token).astype(np.uint64) << np.uint64(63))
        order = np.argsort(token)
        order = order[np.argsort(row[order].astype(np.uint16 if found.rows < 1 << 16 else np.int64), kind="stable")]
        token, row = token[order], row[order]
        new = np.ones(len(token), dtype=bool)
        new[1:] = (token[1:] != token[:-1]) | (row[1:] != row[:-1])
        self.token, self.row = token[new], row[new]
        self.size = np.bincount(self.row, minlength=found.rows)
        self.start = np.cumsum(self.size) - self.size

    def key(self, length: np.ndarray) -> np.ndarray:
        """A 64-bit key of the first ``length`` shingles of each text and its set's size."""
        sums = np.zeros(len(self.token) + 1, np.uint64)
        np.cumsum(mix(self.token), out=sums[1:])
        return mix(sums[self.start + length] - sums[self.start] + self.size.astype(np.uint64)).view(np.int64)


    def large_sketches(self) -> list[bytes]:
        """Parity of the number of shingles in each of a power of two of classes, for large sets."""
        made = []
        for start, size in zip(self.start, self.size):
            if size < LARGE_SET:
                made.append(b"")
                continue
            classes = 1 << int(size).bit_length()
            place = (self.token[start:start + size] % np.uint64(classes)).astype(np.int64)
            made.append(np.packbits(np.bincount(place, minlength=classes) % 2 == 1).tobytes())
        return made


def _differing_bits(x: bytes, y: bytes) -> int:
    """In how many classes two sketches differ; the longer one is folded to the other's classes."""
    a, b = (np.frombuffer(s, np.uint8) for s in sorted((x, y), key=len))
    while len(b) > len(a):
        b = b[:len(b) // 2] ^ b[len(b) // 2:]
    return int(np.bitwise_count(a ^ b).sum())


def _prefix(size: np.ndarray, percent: int) -> np.ndarray:
    """How many first shingles two similar sets cannot both avoid sharing."""
    return np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)


def common_shingles(docs: DataFrame, text: str, words: int) -> np.ndarray:
    """Shingles that stand in at least a 1/COMMON part of all documents, ascending.

    Only a shingle frequent within some slice of a task is counted, which those are.  The list
    affects how much is compared, never the result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = 0
        for batch in batches:
            for part in slices(batch, text):
                rows += part.num_rows
                token, times = np.unique(ShingleSets(part.column(text), words, np.zeros(0)).token, return_counts=True)
                often = times >= max(3, part.num_rows / COMMON)
                yield pa.RecordBatch.from_pydict({"token": token[often].view(np.int64), "n": times[often]})
        yield pa.RecordBatch.from_pydict({"token": np.array([-1]), "n": np.array([rows])})

    counts = stored(docs.select(text).mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")))
    total = counts.where("token = -1").first()
    often = counts.where((F.col("token") >= 0) & (F.col("n") * COMMON >= (total.n if total else 0))).select("token")
    return np.sort(often.toArrow().column("token").to_numpy()).view(np.uint64)


def _alike(percent: int) -> Column:
    """Whether sizes and sketches of x and y allow them to be similar.

    The sketch holds the parity of the number of shingles in each of 512 classes, so two sets
    differ by at least as many shingles as their sketches differ by bits.
    """
    total = F.col("x.size") + F.col("y.size")
    bits = reduce(Column.__add__, (F.bit_count(F.col("x.sketch")[k].bitwiseXOR(F.col("y.sketch")[k])) for k in range(SKETCH_LONGS)))
    return ((100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size"))
            & ((100 + percent) * bits <= (100 - percent) * total))


def near_copy_components(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id) for every document.

    A set holds the distinct runs of ``words`` words, A-Z lower-cased; a shorter text is one
    run.  Two documents are linked if 100 * shared >= percent * all shingles of both.  The
    component is named by its smallest id.  A text without words, or a missing one, is linked
    with nothing.  Repeated rows are returned as often as they occur.
    """
    spark = docs.sparkSession
    common = spark.sparkContext.broadcast(common_shingles(docs, text, words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                sets = ShingleSets(part.column(text), words, common.value)
                cell = sets.row * (64 * SKETCH_LONGS) + (sets.token % np.uint64(64 * SKETCH_LONGS)).astype(np.int64)
                odd = np.bincount(cell, minlength=part.num_rows * 64 * SKETCH_LONGS) % 2 == 1
                sketch = np.packbits(odd, bitorder="little").view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part.column("id"), part.column("row_key"), pa.array(sets.size), pa.array(sets.key(sets.size)),
                    pa.array(sets.key(_prefix(sets.size, percent))),
                    pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * SKETCH_LONGS, pa.array(sketch)),
                    pa.array(sets.large_sketches(), pa.binary())],
                    names=["id", "row_key", "size", "set", "grp", "sketch", "large_sketch"])

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                sets = ShingleSets(part.column(text), words, common.value)
                length = _prefix(sets.size, percent)
                group, which = np.unique(sets.key(length), return_index=True)
                length = length[which]
                at = np.repeat(sets.start[which] - (np.cumsum(length) - length), length) + np.arange(int(length.sum()))
                yield pa.RecordBatch.from_pydict({"token": sets.token[at].view(np.int64), "grp": np.repeat(group, length)})

    id_type = docs.schema[doc_id].dataType.simpleString()
    keyed = docs.select(F.col(doc_id).alias("id"), F.xxhash64(doc_id, text).alias("row_key"), F.col(text).alias(text))
    described = stored(keyed.mapInArrow(
        describe, f"id {id_type}, row_key long, size long, set long, grp long, sketch array<long>, large_sketch binary"))
    sets = stored(described.where("size > 0").groupBy("set").agg(
        F.min("id").alias("id"), F.min("row_key").alias("row_key"), F.first("size").alias("size"),
        F.first("grp").alias("grp"), F.first("sketch").alias("sketch"), F.first("large_sketch").alias("large_sketch")))
    met = stored(docs.select(text).mapInArrow(prefixes, "token long, grp long").repartition("token")
                 .mapInArrow(_meetings, "token long, grp long, next long, several boolean"))

    # First comparison: neighbours at a shingle, and each group's members with its first one.
    first = sets.groupBy("grp").agg(F.min("set").alias("a"), F.count("*").alias("members"))
    ends = (met.where("next is not null").select("grp", "next").distinct()
            .join(first.select("grp", "a"), "grp").join(first.select(F.col("grp").alias("next"), F.col("a").alias("b")), "next"))
    inside = sets.join(first, "grp").where("set != a").select("a", F.col("set").alias("b"))
    pairs = ends.select("a", "b").unionByName(inside).distinct()
    pairs = (pairs.join(sets.select(F.col("set").alias("a"), F.struct("size", "sketch").alias("x")), "a")
             .join(sets.select(F.col("set").alias("b"), F.struct("size", "sketch").alias("y")), "b")
             .where(_alike(percent)).select("a", "b"))
    links = verified_links(keyed, text, sets, pairs, words, percent)
    roots = connected_components(links)

    # Second comparison: whatever met but is still in different components.  Where only two groups
    # met, their first members were compared, so a group of more members comes here too.
    placed = sets.join(roots.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    couples = (met.where("next is not null and not several").select("grp", "next").distinct()
               .join(first.select("grp", "members"), "grp")
               .join(first.select(F.col("grp").alias("next"), F.col("members").alias("others")), "next")
               .where("members + others > 2").select(F.xxhash64("grp", "next").alias("at"), F.explode(F.array("grp", "next")).alias("grp")))
    crowds = (met.where("several").select(F.col("token").alias("at"), "grp").unionByName(couples).join(placed, "grp")
              .unionByName(placed.join(first.where("members > 2").select("grp"), "grp").withColumn("at", F.col("grp"))))
    mixed = crowds.groupBy("at").agg(F.min("root").alias("_low"), F.max("root").alias("_high")).where("_low != _high")
    crowds = stored(crowds.join(mixed.select("at"), "at").select("at", "set", "root", "size", "sketch"))
    rest = (crowds.alias("x").join(crowds.alias("y"), (F.col("x.at") == F.col("y.at")) & (F.col("x.set") < F.col("y.set"))
                                   & (F.col("x.root") != F.col("y.root")) & _alike(percent))
            .select(F.col("x.set").alias("a"), F.col("y.set").alias("b")).distinct())
    more = verified_links(keyed, text, sets, rest, words, percent)
    if not more.isEmpty():
        roots = connected_components(links.unionByName(more))

    named = sets.select("set", "id").join(roots.withColumnRenamed("node", "set"), "set")
    names = named.groupBy("root").agg(F.min("id").alias("component_id"))
    named = sets.select("set", "id").join(named.select("set", "root").join(names, "root"), "set", "left")
    named = named.select("set", F.coalesce("component_id", "id").alias("component_id"))
    return described.join(named, "set", "left").select(
        F.col("id").alias(doc_id), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of all prefix rows of some shingles, those of shingles with several groups.

    ``next`` is the group that follows at this shingle in a random order.
    """
    tables = [(batch.column(0).to_numpy(), batch.column(1).to_numpy()) for batch in batches]
    if not tables:
        return
    token, group = (np.concatenate(column) for column in zip(*tables))
    del tables
    order = np.lexsort([mix(token.view(np.uint64) ^ mix(group.view(np.uint64))), token])
    token, group = token[order], group[order]
    new = np.ones(len(token), dtype=bool)
    new[1:] = (token[1:] != token[:-1]) | (group[1:] != group[:-1])
    token, group = token[new], group[new]
    same = token[1:] == token[:-1]
    follows, leads = np.r_[False, same], np.r_[same, False]
    keep = np.flatnonzero(follows | leads)
    # Three or more: the one before or after has a neighbour on its other side too.
    middle = follows & leads
    several = middle | np.r_[False, middle[:-1]] & follows | np.r_[middle[1:], False] & leads
    after = np.r_[group[1:], 0]
    for at in range(0, len(keep), 100_000):
        k = keep[at:at + 100_000]
        yield pa.RecordBatch.from_pydict({
            "token": token[k], "grp": group[k], "next": pa.array(after[k], mask=~leads[k]), "several": several[k]})


def verified_links(keyed: DataFrame, text: str, sets: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of sets whose exact similarity reaches the threshold.

    Large sets are first compared by sketch.  One text of each set still in question is then sent
    to its partners, as a text takes less room than its shingles.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "x"):
                x, y = (ShingleSets(part.column(name), words, np.zeros(0)) for name in ("x", "y"))
                linked = []
                for mine, theirs in zip(np.split(x.token, x.start[1:]), np.split(y.token, y.start[1:])):
                    both = np.sort(np.concatenate([mine, theirs]))
                    shared = int((both[1:] == both[:-1]).sum())
                    linked.append(100 * shared >= percent * (len(both) - shared))
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("x", "y", "total")))
            able = [not x or not y or (100 + percent) * _differing_bits(x, y) <= (100 - percent) * total for x, y, total in rows]
            yield batch.select(["a", "b"]).filter(pa.array(able, pa.bool_()))

    pairs = stored(pairs.join(sets.select(F.col("set").alias("a"), F.col("large_sketch").alias("x"), F.col("size").alias("_n")), "a")
                   .join(sets.select(F.col("set").alias("b"), F.col("large_sketch").alias("y"), "size"), "b")
                   .select("a", "b", "x", "y", (F.col("_n") + F.col("size")).alias("total"))
                   .mapInArrow(possible, "a long, b long"))
    wanted = stored(sets.join(pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), "set").select("set", "row_key"))
    texts = stored(keyed.join(broadcast_if_small(wanted), "row_key").dropDuplicates(["set"]).select("set", text))
    return stored(pairs.join(texts.select(F.col("set").alias("a"), F.col(text).alias("x")), "a")
                  .join(texts.select(F.col("set").alias("b"), F.col(text).alias("y")), "b")
                  .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))


def drop_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id.

    Of rows with equal ids one stays.  Rows without an id cannot be told apart and all stay.
    """
    return with_plain_names(lambda plain, **roles: _first_of_similar(plain, **roles, words=words, percent=percent),
                            docs, doc_id=doc_id, text=text)


def _first_of_similar(docs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    found = near_copy_components(docs, doc_id, text, words, percent).groupBy(F.col(doc_id).alias("_id")).agg(
        F.min("component_id").alias("_name"), F.count("*").alias("_rows"))
    found = stored(found.where((F.col("_id") != F.col("_name")) | (F.col("_rows") > 1) & F.col("_id").isNotNull()))
    same = F.col(doc_id) == F.col("_id")
    repeated = docs.join(found.where("_id = _name").select("_id"), same, "left_semi").dropDuplicates([doc_id])
    return docs.join(found.select("_id"), same, "left_anti").unionByName(repeated)
