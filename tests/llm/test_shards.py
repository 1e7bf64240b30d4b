"""Shards of nearly equal size, against a search over all cuts."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrlab.llm import queries, shards


def least_largest(sizes, parts):
    """Smallest possible size of the largest of ``parts`` runs, by trying every cut."""
    before = np.concatenate([[0], np.cumsum(sizes)])
    best = before.astype(float)
    for _ in range(parts - 1):
        best = np.array([min(max(best[j], before[i] - before[j]) for j in range(i + 1)) for i in range(len(before))])
    return int(best[-1])


@pytest.mark.parametrize("seed", range(6))
def test_cuts_give_the_smallest_largest_shard(spark, seed, monkeypatch):
    # A coarse first outline makes the search look into its sections several times.
    monkeypatch.setattr(shards, "_FIRST_BITS", 2)
    monkeypatch.setattr(shards, "_STEP_BITS", 3)
    rng = random.Random(seed)
    groups = sorted((rng.randrange(1 << 63), rng.choice([1, 2, 50, rng.randint(1, 400)])) for _ in range(120))
    parts = rng.randint(1, 9)
    cuts = shards.cut_places(spark.createDataFrame(groups, "place long, size long"), parts)
    assert len(cuts) < parts
    taken = defaultdict(int)
    for place, size in groups:
        taken[int(np.searchsorted(cuts, place, side="right"))] += size
    assert max(taken.values()) == least_largest([size for _, size in groups], parts)


@pytest.fixture(scope="module")
def docs(spark):
    # Invented texts; one has so many copies that it needs a shard of its own.
    rng = random.Random(1)
    texts = [None, "", "é", "x" * 3000] + ["".join(rng.choices("abé ", k=rng.randint(0, 90))) for _ in range(600)]
    texts += ["a text with many copies"] * 900
    return spark.createDataFrame([(k, text, -1) for k, text in enumerate(texts)] + [(4, texts[4], -1)],
                                 "doc_id long, text string, shard int").repartition(5)


def check(rows, texts, parts):
    """Every row is there once, equal texts share a shard, slots have no gaps; returns the sizes."""
    assert sorted((row.doc_id for row in rows)) == sorted(texts["doc_id"])
    text_of = dict(zip(texts["doc_id"], texts["text"]))
    shard_of, slots, sizes = {}, defaultdict(list), [0] * parts
    for row in rows:
        raw = (text_of[row.doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
        assert shard_of.setdefault(raw, row.shard) == row.shard
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row.size
    assert all(sorted(taken) == list(range(len(taken))) for taken in slots.values())
    return sizes


def test_large_group_gets_its_own_shard(spark, docs):
    placed = shards.assign_shards(docs, 8).collect()
    table = docs.select("doc_id", "text").toPandas()
    sizes = check(placed, {"doc_id": table["doc_id"].tolist(), "text": table["text"].tolist()}, 8)
    others = sorted(sizes)[:-1]
    assert max(sizes) == 900 * 24 and others[-1] - others[0] < 3100


def test_few_and_no_documents(spark, docs):
    two = docs.where("doc_id in (1, 4)")
    assert {row.slot for row in shards.assign_shards(two, 16).collect()} <= {0, 1}
    assert shards.assign_shards(docs.limit(0), 16).count() == 0


def test_written_shards_hold_the_same_documents(spark, docs, tmp_path):
    placed = {row.doc_id: row.shard for row in shards.assign_shards(docs, 8).collect()}
    shards.write_shards(docs.drop("shard"), str(tmp_path / "out"), 8)
    written = spark.read.parquet(str(tmp_path / "out"))
    assert written.count() == docs.count()
    assert {row.doc_id: row.shard for row in written.select("doc_id", "shard").collect()} == placed


def test_ready_query(spark, small_dir):
    rows = queries.document_shards(spark, small_dir).collect()
    table = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").toPandas()
    sizes = check(rows, {"doc_id": table["doc_id"].tolist(), "text": table["text"].tolist()}, 16)
    largest = table.groupby(table["text"].fillna("")).size()
    largest = max(n * (len(text.encode()) + 1) for text, n in largest.items())
    assert max(sizes) <= max(largest, sum(sizes) / 16 + largest)
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}
