import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F


from ctrlab.operators import metrics as mt
from ctrlab import session
from ctrlab.operators import cleaning as cl
from ctrlab.operators import model as click_model
from ctrlab.operators.model import ClickModel, ModelNotFoundError, feature_names, fit_stages
from ctrlab.operators import features as ft
from ctrlab.plans.common import dictionaries
from ctrlab.plans.modeling import (TRAINING_TABLES, model_coefficients, prediction_table, score_drift_by_hour, score_requests,
                                    train_model)
from ctrlab.sources.tables import read_bid_requests


@pytest.fixture(scope="module")
def trained(spark, medium_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "click_model")
    summary = train_model(read_bid_requests(spark, medium_dir), dictionaries(spark, medium_dir), path).first()
    return path, summary


def test_training_summary(trained):
    _, s = trained
    assert s["train_rows"] + s["test_rows"] == 16494
    assert s["n_features"] == 28
    assert 0.6 <= s["test_auc"] <= 1.0


def test_margins_are_linear_in_features(spark, trained, medium_dir):
    path, _ = trained
    model = ClickModel.load(spark, path)
    raw = read_bid_requests(spark, medium_dir).limit(300)
    cleaned = model.clean(raw)
    feats = model.features_of(cleaned).select("request_id", ft.as_array("features").alias("x"))
    scored = model.score_cleaned(cleaned).select("request_id", "margin", "probability", "prediction")
    w = np.array(model.classifier.coefficients.toArray())
    b = model.classifier.intercept
    joined = feats.join(scored, "request_id").collect()
    for r in joined:
        m = float(np.dot(w, np.array(r["x"])) + b)
        assert abs(m - r["margin"]) <= 1e-6 * max(1.0, abs(m))
        assert abs(r["probability"] - 1 / (1 + np.exp(-r["margin"]))) < 1e-9
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)
    coef = model.coefficients().collect()
    assert len(coef) == 29 and coef[-1]["feature"] == "intercept" and coef[-1]["position"] is None


def test_scores_do_not_depend_on_batch_and_unseen_values_score(spark, trained, medium_dir):
    path, _ = trained
    model = ClickModel.load(spark, path)
    raw = read_bid_requests(spark, medium_dir).limit(200).persist()
    whole = {r["request_id"]: r["margin"] for r in model.score(raw).collect()}
    part = {r["request_id"]: r["margin"] for r in model.score(raw.filter(F.col("request_id") % 2 == 0)).collect()}
    assert all(abs(whole[k] - v) < 1e-12 for k, v in part.items())
    unseen = raw.limit(3).withColumn("user", F.lit("never-seen-user")).withColumn("publisher", F.lit("pub-new"))
    rows = model.score(unseen).collect()
    assert len(rows) == 3 and all(np.isfinite(r["margin"]) for r in rows)


def test_load_missing_model_fails_clearly(spark, tmp_path):
    with pytest.raises(ModelNotFoundError):
        ClickModel.load(spark, str(tmp_path / "absent"))


def test_vocabulary_ties_and_unseen(spark):
    df = spark.createDataFrame([(1, "horse"), (2, "horse"), (3, "mouse"), (4, "bat")], "request_id int, word string")
    vocab = ft.build_vocabulary(df, ["word"])
    got = {r["value"]: r["value_index"] for r in vocab.collect()}
    assert got == {"horse": 0, "bat": 1, "mouse": 2}
    new = spark.createDataFrame([(5, "cat")], "request_id int, word string")
    assert ft.index_categoricals(new, vocab, ft.vocabulary_sizes(vocab), ["word"]).first()["wordindex"] == 3.0
    # Only the text column is indexed; the number keeps its name and value.
    words = spark.createDataFrame([(8, "bat"), (64, "mouse"), (-27, "horse")], "number int, word string")
    vocab = ft.build_vocabulary(words, ["word"])
    indexed = ft.index_categoricals(words, vocab, ft.vocabulary_sizes(vocab), ["word"])
    assert indexed.columns == ["number", "word", "wordindex"]


def test_large_vocabulary_part_is_joined_in_two_steps(spark, monkeypatch):
    words = ["horse"] * 9 + ["mouse"] * 4 + ["bat", "cat", "dog", None]
    df = spark.createDataFrame(list(enumerate(words)), "request_id int, word string")
    vocab = ft.build_vocabulary(df.where("word <> 'dog'"), ["word"])
    expected = ft.index_categoricals(df, vocab, ft.vocabulary_sizes(vocab), ["word"]).collect()
    monkeypatch.setattr(ft, "BROADCAST_MAX_BYTES", 0)
    monkeypatch.setattr(ft, "COMMON_VALUES", 2)
    indexed = ft.index_categoricals(df, vocab, ft.vocabulary_sizes(vocab), ["word"])
    assert sorted(indexed.collect(), key=str) == sorted(expected, key=str)
    assert {row["word"]: row["wordindex"] for row in expected} == {
        "horse": 0.0, "mouse": 1.0, "bat": 2.0, "cat": 3.0, "dog": 4.0, None: 4.0}


def test_rows_of_a_common_value_are_spread_in_a_shuffle_join(spark, monkeypatch):
    words = ["horse"] * 4000 + [f"word {k}" for k in range(400)]
    df = spark.createDataFrame(list(enumerate(words)), "request_id int, word string")
    vocab = ft.build_vocabulary(df, ["word"])
    monkeypatch.setattr(ft, "BROADCAST_MAX_BYTES", 0)
    monkeypatch.setattr(ft, "COMMON_VALUES", 1)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        indexed = ft.index_categoricals(df, vocab, ft.vocabulary_sizes(vocab), ["word"])
        rows = [row["count"] for row in indexed.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(rows) == len(words) and max(rows) < len(words) / 2


def test_classifier_learns_from_the_vectors_of_the_stages(spark):
    rows = spark.createDataFrame([(float(k % 2), 0.1 * k, 7.0, k / 3) for k in range(40)], "label double, a double, b double, c double")
    columns = ["a", "b", "c"]
    stages = fit_stages(rows, columns, [{}])[0]
    made = stages.transform(rows).select(ft.as_array("features").alias("v")).collect()
    vectors = ft.assembler("features", feature_names(columns=columns)).transform(
        rows.select("*", *ft.scaled_copies(stages.stages[1], columns)))
    assert [row.v for row in vectors.select(ft.as_array("features").alias("v")).collect()] == [row.v for row in made]


def test_training_reads_its_rows_in_small_splits(spark, monkeypatch, tmp_path):
    path = str(tmp_path / "numbers")
    spark.range(50_000).coalesce(1).write.parquet(path)
    monkeypatch.setattr(session, "SMALL_SPLIT_BYTES", 20_000)
    seen = []

    def fit(rows, *args):
        seen.append(spark.read.parquet(path).rdd.getNumPartitions())
        return fit_stages(rows, *args)

    monkeypatch.setattr(click_model, "fit_stages", fit)
    df = spark.createDataFrame([(k, float(k % 2), f"w{k % 3}") for k in range(20)], "number int, label double, word string")
    ClickModel.fit(df, cl.Dictionaries([], []), cl.CleaningParams(), inputs=["number", "word"])
    assert seen[0] > 1 == spark.read.parquet(path).rdd.getNumPartitions()


def test_scaler_divides_by_sample_std(spark):
    from pyspark.ml.linalg import Vectors
    df = spark.createDataFrame([(Vectors.dense([1.0, 5.0]),), (Vectors.dense([3.0, 5.0]),),
                                (Vectors.dense([5.0, 5.0]),)], ["features_raw"])
    out = ft.scaler().fit(df).transform(df).select(ft.as_array("features_scaled").alias("s")).collect()
    assert [r["s"] for r in out] == [[0.5, 0.0], [1.5, 0.0], [2.5, 0.0]]


def test_evaluation_belongs_to_its_version(spark, trained):
    path, s = trained
    model = ClickModel.load(spark, path)
    curve = model.saved_table("curve")
    assert abs(mt.area_under_curve(curve).first()["auc"] - s["test_auc"]) < 1e-12
    coarse = sorted(model.saved_table("coarse_curve").collect(), key=lambda row: row["threshold"])
    assert 10 <= len(coarse) <= 15
    assert coarse[0]["recall"] == 1 and coarse[0]["precision"] == pytest.approx(s["test_positives"] / s["test_rows"])
    assert all(a["recall"] >= b["recall"] for a, b in zip(coarse, coarse[1:]))


def test_copied_model_reads_its_own_files(spark, trained, tmp_path):
    path, _ = trained
    shutil.copytree(path, tmp_path / "first")
    shutil.move(tmp_path / "first", tmp_path / "copy")
    copy = ClickModel.load(spark, str(tmp_path / "copy"))
    assert all(str(tmp_path / "copy") in name for name in copy.vocabulary.inputFiles())
    old = next(iter(ClickModel.versions(spark, str(tmp_path / "copy"))))
    new = copy.save(str(tmp_path / "copy"), notes={"made": "later"})
    assert ClickModel.load(spark, str(tmp_path / "copy")).notes == {"made": "later"}
    assert ClickModel.load(spark, str(tmp_path / "copy"), old).folder.endswith(old) and new != old
    with pytest.raises(ModelNotFoundError):
        ClickModel.load(spark, str(tmp_path / "copy"), "unknown")


def test_changed_table_leads_to_a_new_fit(spark, small_dir, tmp_path):
    for name in TRAINING_TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    tables_dir = str(tmp_path)
    before = model_coefficients(spark, tables_dir).collect()
    assert model_coefficients(spark, tables_dir).collect() == before
    # Made up for the test: every label reversed.
    flipped = read_bid_requests(spark, small_dir).withColumn("label", F.when(F.col("label") == "true", "false").otherwise("true"))
    flipped.write.mode("overwrite").parquet(str(tmp_path / "bid_requests.parquet"))
    assert model_coefficients(spark, tables_dir).collect() != before
    scored = score_requests(spark, tables_dir)
    assert scored.where("probability > 0.5").count() > scored.count() / 2
    exported = prediction_table(spark, tables_dir)
    assert exported.count() == scored.count() and exported.columns[:2] == ["request_id", "appOrSite"]
    drift = score_drift_by_hour(spark, tables_dir).collect()
    assert all(0 <= row.mean_probability <= 1 and row.click_rate == row.clicks / row.requests for row in drift)
