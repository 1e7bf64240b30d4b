"""Fill-in-the-middle texts, against plain slicing of a list of lines."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ctrlab.llm import queries
from ctrlab.llm.fill_in_middle import SkipList, fill_in_middle, original_text


def plain_version(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    # Invented texts, with odd ones among them.
    rng = random.Random(3)
    texts = [None, "", "\n", "\n\n", "one", "one\n", "a<P>b\nc", "<<S\n<M\n<P", "\r\n\x85 x\ny", "é\U0001F600\nß" * 9]
    texts += ["".join(rng.choices("ab é\n", k=rng.randint(0, 60))) for _ in range(200)]
    texts.append("".join(rng.choices("abc é\U0001F600\n", k=300_000)))
    return [(k, text, "x", "y") for k, text in enumerate(texts)] + [(3, texts[3], "x", "y"), (None, "a\nb\nc\n", "x", "y")]


def test_lanes_add_up_to_any_rank():
    for size in (0, 1, 7, 8, 9, 64, 65, 1000):
        chars = np.random.default_rng(size).integers(1, 50, size)
        lines = SkipList(chars)
        assert [lines.chars_before(k) for k in range(size + 1)] == [0, *np.cumsum(chars)]


def test_texts_match_plain_slicing_and_can_be_restored(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, output string").repartition(3)
    made = fill_in_middle(docs).withColumn("restored", original_text(F.col("output"), F.col("form"))).collect()
    assert len(made) == len(rows)
    text_of = {row[0]: row[1] for row in rows}
    for row in made:
        assert row[1:6] == plain_version(row.doc_id, text_of[row.doc_id])
        assert row.restored == (text_of[row.doc_id] or "")
    assert {row.form for row in made} == {"plain", "psm", "spm"}


def test_rate_and_order_are_settings(spark, rows):
    docs = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    assert {row.form for row in fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert {row.form for row in fill_in_middle(docs, suffix_first=100).collect()} == {"plain", "spm"}
    with pytest.raises(ValueError):
        fill_in_middle(docs, markers=("<P>", "<P>>", "<M>"))
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_ready_query(spark, small_dir):
    made = queries.rearranged_texts(spark, small_dir).collect()
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert len(made) == len(texts)
    sha = {key: hashlib.sha256((text or "").encode()).hexdigest() for key, text in texts.items()}
    for row in made:
        n, form, prefix, middle, output = plain_version(row.doc_id, texts[row.doc_id])
        assert (row.n, row.form, row.prefix_chars, row.middle_chars) == (n, form, prefix, middle)
        assert row.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert row.restored_sha256 == sha[row.doc_id]
