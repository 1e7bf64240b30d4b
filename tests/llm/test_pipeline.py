"""The whole pipeline on a small made-up table whose columns have names that operators use themselves."""

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, _key string, _id int, n_words string, kept int, copies int"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " end", None, "", "too short"]
    return spark.createDataFrame([(k, text, rng.choice(["aa", None]), rng.choice(["s1", "s2", None]), f"key {k}", k, "mine", 7, 9)
                                  for k, text in enumerate(texts)], SCHEMA)


def test_stages_keep_the_columns_of_documents(spark, docs):
    kept = docs
    for _, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, kept, "").cache()
        assert kept.columns == docs.columns
        assert {(row.n_words, row.kept, row.copies) for row in kept.collect()} == {("mine", 7, 9)}
        assert all(row._key == f"key {row.doc_id}" and row._id == row.doc_id for row in kept.collect())
    ids = {row.doc_id for row in kept.collect()}
    # Of three equal texts the last stays, of two similar ones the first; poor texts go.
    assert not ids & {0, 60, 62, 63, 64, 65}
    assert kept.count() > len(ids) > 30


def test_run_packs_what_is_left(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = pipeline.run(spark, str(tmp_path)).collect()
    places = {}
    for row in packed:
        places.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096
    assert not {row.doc_id for row in packed} & {0, 60, 62, 63, 64, 65}
