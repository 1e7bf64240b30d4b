"""Distributed running totals and dense positions over a global order.

A window without ``partitionBy`` sends every row to one task, and one per key sends a large key
to one task.  Instead the table is range-partitioned and sorted by group and order, and written to
the checkpoint folder so that the partitions stay as they are.  Only the first group of a partition
can have begun in an earlier one.  So one short row per partition tells where each partition's
totals start, however many groups there are, and a second pass adds up inside the partitions.
Nothing is shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ctrlab.session import ensure_checkpoint_dir


def _values(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """One row of whole numbers per name; missing ones count as 0."""
    return np.stack([batch.column(name).fill_null(0).to_numpy() for name in names])


def _runs(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal keys begin."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])


def _partition_edges(ranged: DataFrame, sums: list[str]) -> list[tuple]:
    """(partition, first group, last group, sums of the last group here, sums of all) in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = first = last = None
        tail = total = np.zeros(len(sums), np.int64)
        for batch in batches:
            if batch.num_rows:
                groups, values = batch.column("_group").to_numpy(), _values(batch, sums)
                begin = int(_runs(groups)[-1])
                if last is None:
                    part, first = batch.column("_part")[0].as_py(), int(groups[0])
                tail = values[:, begin:].sum(1) + (tail if begin == 0 and groups[0] == last else 0)
                total, last = total + values.sum(1), int(groups[-1])
        if last is not None:
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "first": [first], "last": [last],
                "tail": [tail.tolist()], "total": [total.tolist()]})

    found = ranged.select("_part", "_group", *sums).mapInArrow(
        run, "part int, first long, last long, tail array<long>, total array<long>")
    return sorted(map(tuple, found.collect()))


def running_totals(df: DataFrame, order: list[Column], sums: dict[str, str],
                   group_cols: list[str] | None = None, with_totals: bool = False,
                   num_partitions: int | None = None) -> DataFrame:
    """Add, for each ``out: col`` of ``sums``, the running sum of the whole numbers ``col`` in
    ``order`` (current row included), restarted for each combination of ``group_cols``.

    With ``with_totals`` each row also gets ``<out>_total``, the sum over all groups.
    """
    ensure_checkpoint_dir(df.sparkSession)
    groups = [F.col(c) for c in group_cols or []]
    # Flags keep apart groups that differ only in which column is missing.
    group = F.xxhash64(*groups, *(c.isNull() for c in groups)) if groups else F.lit(0).cast("long")
    addends = {f"_s{k}": F.col(source).cast("long") for k, source in enumerate(sums.values())}
    keys = [*groups, *order]
    rows = df.select("*", group.alias("_group"), *(value.alias(name) for name, value in addends.items()))
    ranged = rows.repartitionByRange(num_partitions, *keys) if num_partitions else rows.repartitionByRange(*keys)
    ranged = (ranged.sortWithinPartitions(*keys).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))

    names, width = list(addends), len(df.columns)
    edges = _partition_edges(ranged, names)
    starts, open_group, carried = {}, None, np.zeros(len(sums), np.int64)
    for part, first, last, tail, _ in edges:
        starts[part] = carried if first == open_group else np.zeros(len(sums), np.int64)
        carried = np.array(tail) + (starts[part] if first == last else 0)
        open_group = last
    starts = df.sparkSession.sparkContext.broadcast(starts)
    schema = StructType([*df.schema.fields, *(StructField(out, LongType()) for out in sums)])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = last = None
        carried = np.zeros(0)
        for batch in batches:
            if not batch.num_rows:
                continue
            # A task may hold several partitions if they are few and small.
            begins = _runs(batch.column("_part").to_numpy())
            for begin, end in zip(begins, [*begins[1:], batch.num_rows]):
                rows = batch.slice(begin, end - begin)
                groups, values = rows.column("_group").to_numpy(), _values(rows, names)
                if rows.column("_part")[0].as_py() != part:
                    part, last = rows.column("_part")[0].as_py(), groups[0]
                    carried = starts.value[part]
                runs = _runs(groups)
                totals = np.cumsum(values, axis=1)
                before = totals[:, runs] - values[:, runs]
                if groups[0] == last:
                    before[:, 0] -= carried
                totals -= np.repeat(before, np.diff([*runs, len(groups)]), axis=1)
                carried, last = totals[:, -1].copy(), groups[-1]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns[:width], *map(pa.array, totals)], names=schema.names)

    result = ranged.mapInArrow(add_up, schema)
    if with_totals:
        total = reduce(np.add, (np.array(edge[-1]) for edge in edges), np.zeros(len(sums), np.int64))
        result = result.select("*", *(F.lit(int(value)).alias(f"{out}_total") for out, value in zip(sums, total)))
    return result


def dense_positions(df: DataFrame, order: list[Column], out: str = "position",
                    group_cols: list[str] | None = None) -> DataFrame:
    """0-based position of each row in ``order`` within its group (rows must be distinct in order)."""
    counted = running_totals(df.withColumn("_one", F.lit(1)), order, {out: "_one"}, group_cols)
    return counted.withColumn(out, F.col(out) - F.lit(1)).drop("_one")
