"""A language column with far more values than there are languages."""

import random

import numpy as np
import pytest

from ctrlab.llm import language


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up texts: each of 2,000 language values has words of its own."""
    rng = random.Random(8)
    rows = []
    for k in range(2000):
        words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(6)]
        rows.append((k, " ".join(words), f"value {k:04}"))
    return spark.createDataFrame([*rows, (2000, None, "en"), (2001, "12 ?", None)], "doc_id long, text string, lang string").repartition(4)


def test_every_value_is_learned(texts):
    languages, blocks = language.fit_languages(texts)
    assert len(languages) == 2000 and len(blocks) == 8
    got = language.identify_language(texts, languages, blocks).collect()
    assert len(got) == 2002
    assert all(row.lang_pred == (row.lang if row.doc_id < 2000 else "und") for row in got)
    assert all((0.9 < row.score <= 1) if row.doc_id < 2000 else row.score == 0 for row in got)


def test_blocks_change_nothing(texts, monkeypatch):
    few = texts.where("doc_id < 7 or doc_id >= 2000").withColumn("text", texts.text.substr(1, 12))
    whole = {row.doc_id: row for row in language.identify_language(few, *language.fit_languages(few)).collect()}
    monkeypatch.setattr(language, "LANGUAGES_A_BLOCK", 3)
    languages, blocks = language.fit_languages(few)
    assert len(blocks) == 3
    for row in language.identify_language(few, languages, blocks).collect():
        assert row.lang_pred == whole[row.doc_id].lang_pred
        assert np.isclose(row.score, whole[row.doc_id].score, rtol=1e-9)
