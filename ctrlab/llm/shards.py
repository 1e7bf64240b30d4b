"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts lie in the order of a hash of the text, and each shard takes a run of
them.  The smallest capacity with which the shards suffice is found by binary search; for each
capacity tried, shards are filled one after another.

The groups stay in Spark.  The search works on an outline: sizes added up over sections of the
hash order, with the largest group in each.  That bounds how far a shard can reach.  Only the
few sections in which a cut may lie are outlined more finely, until every cut is known exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ctrlab.llm.tables import broadcast_if_small, stored

#: Bits of a place in the hash order, of the first outline's sections, and of each finer step.
_PLACE_BITS, _FIRST_BITS, _STEP_BITS = 63, 16, 8


def hash_place(text: str) -> Column:
    """Where a text lies in the order of groups; a missing text counts as empty."""
    return F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 1)


@dataclass(frozen=True)
class Outline:
    """Sections of the hash order: first place, size, largest group and number of groups."""

    first: np.ndarray
    size: np.ndarray
    largest: np.ndarray
    groups: np.ndarray

    @property
    def ends(self) -> np.ndarray:
        return np.cumsum(self.size)

    def section(self, total: int) -> int:
        """The section in which a shard that may reach up to ``total`` stops."""
        return int(np.searchsorted(self.ends, total, side="right"))

    def reach(self, total: int, far: bool) -> int:
        """The most (``far``) or the least size up to which whole groups fit below ``total``."""
        at = self.section(total)
        begin = int(self.ends[at - 1]) if at else 0
        if at == len(self.size) or self.groups[at] == 1:
            return begin
        return total if far else max(begin, total - int(self.largest[at]) + 1)

    def fills(self, capacity: int, shards: int, far: bool) -> bool:
        """Whether the shards suffice at this capacity, at best (``far``) or surely."""
        done, total = 0, int(self.size.sum())
        for _ in range(shards):
            done = self.reach(done + capacity, far)
        return done >= total

    def least_capacity(self, shards: int, far: bool) -> int:
        low, high = 0, int(self.size.sum())
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.fills(middle, shards, far) else (middle + 1, high)
        return low


def _outline(groups: DataFrame, bits: int) -> Outline:
    """Sections of 2**-bits of the hash order, as far as ``groups`` has any there."""
    rows = groups.groupBy(F.shiftright("place", _PLACE_BITS - bits)).agg(
        F.min("place").alias("first"), F.sum("size"), F.max("size"), F.count("*")).toArrow()
    columns = [rows.column(k).to_numpy().astype(np.int64) for k in range(1, 5)]
    order = np.argsort(columns[0])
    return Outline(*(column[order] for column in columns))


def _open_sections(outline: Outline, shards: int) -> tuple[int, np.ndarray]:
    """A sufficient capacity, and the sections to look into before the cuts are known."""
    least, enough = (outline.least_capacity(shards, far) for far in (True, False))
    near = far = 0
    wanted = np.zeros(len(outline.size) + 1, dtype=bool)
    for _ in range(shards):
        wanted[outline.section(near + least):outline.section(far + enough) + 1] = True
        near, far = outline.reach(near + least, False), outline.reach(far + enough, True)
    return enough, np.flatnonzero(wanted[:-1] & (outline.groups > 1))


def cut_places(groups: DataFrame, shards: int) -> np.ndarray:
    """First places of the second and later shards over ``groups``, rows (place, size)."""
    bits = _FIRST_BITS
    outline = _outline(groups, bits)
    if not len(outline.size):
        return np.zeros(0, np.int64)
    capacity, inside = _open_sections(outline, shards)
    while len(inside):
        codes = groups.sparkSession.createDataFrame(
            [(int(code),) for code in outline.first[inside] >> (_PLACE_BITS - bits)], "code long")
        part = groups.join(F.broadcast(codes), F.shiftright("place", _PLACE_BITS - bits) == F.col("code"), "left_semi")
        bits = min(_PLACE_BITS, bits + _STEP_BITS)
        finer = _outline(part, bits)
        columns = [np.concatenate([np.delete(old, inside), new]) for old, new in
                   zip(vars(outline).values(), vars(finer).values())]
        order = np.argsort(columns[0])
        outline = Outline(*(column[order] for column in columns))
        capacity, inside = _open_sections(outline, shards)
    cuts, done = [], 0
    while (at := outline.section(done + capacity)) < len(outline.size):
        cuts.append(int(outline.first[at]))
        done = int(outline.ends[at - 1])
    return np.array(cuts, np.int64)


@dataclass(frozen=True)
class ShardPlan:
    """Places of groups with a shard of their own, and where the later shards begin."""

    alone: np.ndarray
    cuts: np.ndarray

    def shard_of(self, places: np.ndarray) -> np.ndarray:
        shard = len(self.alone) + np.searchsorted(self.cuts, places, side="right")
        order = np.argsort(self.alone)
        at = np.minimum(np.searchsorted(self.alone[order], places), max(0, len(order) - 1))
        return np.where(self.alone[order][at] == places, order[at], shard) if len(order) else shard


def plan_shards(rows: DataFrame, shards: int) -> ShardPlan:
    """Plan shards for rows (place, size); rows with equal places stay together.

    A group larger than an equal share of what is left gets a shard of its own, so that it does
    not widen the others.
    """
    groups = stored(rows.groupBy("place").agg(F.sum("size").alias("size")))
    left = groups.agg(F.sum("size")).first()[0] or 0
    alone: list[int] = []
    for place, size in groups.orderBy(F.desc("size"), "place").limit(shards - 1).collect():
        if size * (shards - len(alone)) <= left:
            break
        alone.append(place)
        left -= size
    others = groups.where(~F.col("place").isin(alone)) if alone else groups
    return ShardPlan(np.array(alone, np.int64), cut_places(others, shards - len(alone)))


def assign_shards(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The shard of every document: (id, size, text_crc32, shard, slot).

    ``size`` is the text's UTF-8 bytes plus one and ``slot`` numbers a shard's documents from 0.
    A missing text counts as empty.  Repeated rows each get a slot, and an empty table gives no
    rows.  With fewer different texts than shards, some shards stay empty.  Other columns are not
    returned.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = stored(docs.select(F.col(doc_id).alias("id"), (F.octet_length(value) + 1).cast("long").alias("size"),
                              F.crc32(value).alias("text_crc32"), hash_place(text).alias("place")))
    plan = rows.sparkSession.sparkContext.broadcast(plan_shards(rows.select("place", "size"), shards))
    kept = rows.schema.fields[:3]
    schema = StructType([*kept, StructField("shard", IntegerType()), StructField("part", IntegerType()),
                         StructField("nth", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(shards, np.int64)
        part = TaskContext.get().partitionId()
        for batch in batches:
            shard = plan.value.shard_of(batch.column("place").to_numpy())
            order = np.argsort(shard, kind="stable")
            times = np.bincount(shard, minlength=shards)
            nth = np.empty(len(shard), np.int64)
            nth[order] = np.arange(len(shard)) + np.repeat(seen - np.cumsum(times) + times, times)
            seen += times
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(shard, pa.int32()), pa.array(np.full(len(shard), part), pa.int32()),
                 pa.array(nth)], names=schema.names)

    placed = rows.mapInArrow(run, schema)
    counts = stored(placed.groupBy("shard", "part").agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return placed.join(broadcast_if_small(before), ["shard", "part"]).select(
        F.col("id").alias(doc_id), "size", "text_crc32", "shard", (F.col("before") + F.col("nth")).alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = 16, text: str = "text", column: str = "shard") -> None:
    """Write ``docs`` to ``folder`` with one folder ``<column>=<number>`` per shard.

    The texts are read twice but not shuffled.  ``column`` must not be a column of ``docs``.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    plan = plan_shards(docs.select(hash_place(text).alias("place"), (F.octet_length(value) + 1).alias("size")), shards)
    place = hash_place(text)
    shard = F.lit(len(plan.alone)) + F.size(F.filter(F.lit(plan.cuts.tolist()).cast("array<bigint>"), lambda cut: cut <= place))
    own = F.array_position(F.lit(plan.alone.tolist()).cast("array<bigint>"), place)
    docs.withColumn(column, F.when(own > 0, own - 1).otherwise(shard).cast("int")).write.partitionBy(column).parquet(folder)
