"""Mixing sources to target weights by entropy balancing.

Each document gets a rate, the number of times that the mix should hold it.  Of all rates that
give every source its target number of words, entropy balancing takes those closest to one copy
of everything: rate = min(limit, exp(tilt * size)), with one tilt for each source.  Newton steps
on the convex dual find the tilts.  They need only the table of distinct (source, size) pairs,
which holds all that the rates depend on, so all steps for a source run in one short task.  The
rates are then rounded to whole copies so that each source's words stay close to its target.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ctrlab.llm.tables import stored
from ctrlab.llm.text import words_in

#: A source's words may miss its target by this share before rounding.
TOLERANCE = 1e-6
MOST_STEPS = 60
#: Equally long documents of a source that are ranked together when copies are dealt out.
DEALT_TOGETHER = 10_000


def source_targets(sizes: DataFrame, weights: list[float], share: float, limit: float) -> DataFrame:
    """Words that each source should give: (source, source_size, target).

    Sources in order of code point, null last, take the weights in turn and split ``share`` of
    all words by them.  A target stops at ``limit`` times its source; what is left is split
    among the others by weight.  So all targets are min(limit * size, level * weight), and
    going through the sources by limit * size / weight finds the level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    upwards = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = upwards.rowsBetween(Window.unboundedPreceding, -1)
    onwards = upwards.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything)
             - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(onwards)
    return (sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
            .withColumn("_weight", weight).withColumn("_cap", limit * F.col("source_size"))
            .withColumn("_level", level)
            # The first source whose cap is above the level, and all after it, stay at that level.
            .withColumn("_level", F.min(F.when(F.col("_cap") >= F.col("_level") * F.col("_weight"), F.struct(
                F.col("_cap") / F.col("_weight"), F.col("_level")))).over(everything)["_level"])
            .select("source", "source_size", F.least("_cap", F.coalesce(
                F.col("_level") * F.col("_weight"), F.col("_cap"))).alias("target")))


def _rates(tilt: float, size: np.ndarray, limit: float) -> np.ndarray:
    return np.minimum(limit, np.exp(np.minimum(tilt * size, 50.0)))


def solve_tilt(size: np.ndarray, n: np.ndarray, target: float, limit: float) -> float:
    """The tilt, per word, with which ``n`` documents of each ``size`` give ``target`` words.

    A step that would leave the interval known to hold the tilt is replaced by its middle, so the
    iteration ends for any input.
    """
    tilt, low, high = 0.0, -np.inf, np.inf
    for _ in range(MOST_STEPS if target > 0 else 0):
        rate = _rates(tilt, size, limit)
        words = n * size * rate
        over = words.sum() - target
        if abs(over) <= TOLERANCE * target:
            break
        low, high = (tilt, high) if over < 0 else (low, tilt)
        slope = (words * size)[rate < limit].sum()
        newton = tilt - over / slope if slope else np.nan
        if low < newton < high:
            tilt = newton
        elif np.isfinite(low) and np.isfinite(high):
            tilt = (low + high) / 2
        else:
            tilt = low * 2 + 1e-6 if np.isfinite(low) else high * 2 - 1e-6
    return tilt


def round_copies(size: np.ndarray, n: np.ndarray, rate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copies that all ``n`` documents of each ``size`` get, and how many of them get one more.

    Sizes fall.  From the longest documents down, each size makes up for the words that rounding the
    longer ones has added or left out.
    """
    whole, more, owed = np.floor(rate).astype("int64"), [], 0.0
    for length, count, wanted, base in zip(size.tolist(), n.tolist(), rate.tolist(), whole.tolist()):
        owed += count * length * (wanted - base)
        extra = min(count, max(0, round(owed / length))) if length else 0
        owed -= extra * length
        more.append(extra)
    return whole, np.array(more, "int64")


def copies_by_size(sizes: DataFrame, targets: DataFrame, limit: float) -> DataFrame:
    """(source, size, n, source_size, target, whole, more) for the rows (source, size, n) of ``sizes``.

    One task takes the sizes of a source.  They are few: k different sizes take k * (k - 1) / 2 words
    at least, so a million million words have fewer than one and a half million.
    """

    def run(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("size", ascending=False)
        size, n = table["size"].to_numpy(), table["n"].to_numpy()
        tilt = solve_tilt(size.astype("float64"), n, table["target"].iloc[0], limit)
        whole, more = round_copies(size, n, _rates(tilt, size, limit))
        return table.assign(whole=whole, more=more)

    totals = targets.withColumnRenamed("source", "_source")
    return (sizes.join(totals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
            .groupBy("source").applyInPandas(
                run, "source string, size long, n long, source_size long, target double, whole long, more long"))


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.5, limit: float = 2.0,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Copies of each document in the mix: (id, size, source_size, target, copies, taken).

    ``size`` is the document's number of words and ``taken`` is that times its copies.  A
    missing text has size 0; such documents, and empty ones, keep one copy.  Documents without a
    source form a source of their own.  Which of several equally long documents get the odd
    copy depends on a hash of their id, so runs agree; equal rows are interchangeable.
    """
    if share > limit:
        raise ValueError("the sources cannot give that many words")
    sized = stored(docs.select(F.col(doc_id).alias("_id"), F.col(source).cast("string").alias("source"),
                               words_in(text).alias("size")))
    sizes = stored(sized.groupBy("source", "size").agg(F.count("*").alias("n")))
    copies = copies_by_size(sizes, source_targets(sizes, weights, share, limit), limit)
    copies = copies.withColumnsRenamed({"source": "_source", "size": "_size"})
    dealt = sized.join(copies, F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size")))
    # Many equally long documents are ranked in groups by hash, each with its share of the odd copies.
    key = F.xxhash64("_id")
    group = F.pmod(F.xxhash64("_id", F.lit("group")), 1 + F.floor(F.col("n") / DEALT_TOGETHER))
    members = Window.partitionBy("source", "size", "_group")
    fair = F.col("more") * F.count("*").over(members) / F.col("n")
    part = F.pmod(F.xxhash64("source", "size", "_group"), F.lit(1000)) / 1000
    rank = F.row_number().over(members.orderBy(key, "_id"))
    return (dealt.withColumn("_group", group)
            .withColumn("copies", F.col("whole") + (rank <= F.floor(fair + part)).cast("long"))
            .select(F.col("_id").alias(doc_id), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
