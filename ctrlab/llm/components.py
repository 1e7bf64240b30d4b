"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrlab.llm.tables import in_few_tasks, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the component's least node.

    Alternates the large-star and small-star steps of Kiveris et al. (2014): every node's
    larger neighbours, then its smaller ones, are tied to the least node it knows.  The number
    of edges never grows, and paths shorten quickly however long they are.
    """

    def star(links: DataFrame, large: bool) -> DataFrame:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else links
        least = around.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        tied = around.join(least, "a")
        if large:
            tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
                least.select("a", F.col("least").alias("b")))
        return in_few_tasks(in_few_tasks(tied.where("a != b"), rows).distinct(), rows)

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before, now = None, state(links)
    rows = now[0]
    links = in_few_tasks(links, rows)
    while now != before:
        links = stored(star(star(links, large=True), large=False))
        before, now = now, state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
