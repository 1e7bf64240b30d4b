"""The saved model and the scoring export, on a few made-up requests."""

import json

import pytest
from pyspark.sql import functions as F

from ctrlab.operators import cleaning as cl
from ctrlab.operators.model import ClickModel, ModelNotFoundError
from ctrlab.operators import features as ft
from ctrlab.plans.modeling import score_files, train_model, train_on_files
from tests.helpers import dictionaries, request_row, requests_df


@pytest.fixture(scope="module")
def model_dir(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    rows = [request_row(k, label="true" if k % 3 == 0 else "false", os="ios" if k % 2 else "android", bidfloor=0.5 * (k % 5),
                        timestamp=1772409600 + k, exchange=f"x{k % 4}", city="Lyon" if k % 3 else None) for k in range(120)]
    train_model(requests_df(spark, rows), dictionaries(), path)
    return path


def test_model_keeps_the_training_means(spark, model_dir):
    params = ClickModel.load(spark, model_dir).params
    assert params.bidfloor_mean > 0 and params.timestamp_mean > 1772409600


def test_stopped_save_leaves_the_old_model(spark, model_dir, monkeypatch):
    model = ClickModel.load(spark, model_dir)
    before = model.coefficients().collect()

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(type(model.stages), "write", stop)
    with pytest.raises(RuntimeError):
        model.save(model_dir)
    assert ClickModel.load(spark, model_dir).coefficients().collect() == before


def test_only_an_absent_model_counts_as_absent(spark, tmp_path):
    with pytest.raises(ModelNotFoundError):
        ClickModel.load(spark, str(tmp_path / "none"))
    broken = tmp_path / "broken" / "versions" / "one" / "metadata"
    broken.mkdir(parents=True)
    (broken / "part-0.txt").write_text("not json\n")
    with pytest.raises(json.JSONDecodeError):
        ClickModel.load(spark, str(tmp_path / "broken"))


def test_timestamp_mean_is_rounded_once(spark):
    below_half = spark.range(100_000).select(F.when(F.col("id") < 49_999, 2).otherwise(1).alias("timestamp"))
    assert cl.fit_cleaning_params(below_half).timestamp_mean == 1.0
    assert cl.fit_cleaning_params(spark.createDataFrame([(1,), (2,)], "timestamp long")).timestamp_mean == 2.0
    assert cl.fit_cleaning_params(spark.createDataFrame([(2,), (3,)], "timestamp long")).timestamp_mean == 2.0


def test_train_and_score_from_files(spark, tmp_path):
    # Made-up requests without an id, and two lines that hold no request.
    lines = [json.dumps({"os": "ios" if k % 2 else "android", "label": k % 3 == 0, "bidfloor": 0.1 * k,
                         "timestamp": 1772409600 + k, "size": [320, 50], "user": f"u{k}"}) for k in range(80)]
    log = tmp_path / "log.jsonl"
    log.write_text("\n".join([*lines, "not json", lines[0][:-1]]) + "\n")
    summary = train_on_files(spark, str(log), dictionaries(), str(tmp_path / "model"), str(tmp_path / "parsed"),
                             str(tmp_path / "bad")).first()
    assert summary.train_rows + summary.test_rows == 80 and summary.test_rows > 0
    bad = spark.read.parquet(str(tmp_path / "bad")).collect()
    assert sorted((row.line_no, row.line) for row in bad) == [(81, "not json"), (82, lines[0][:-1])]
    scored = score_files(spark, str(log), str(tmp_path / "model"), str(tmp_path / "scores"))
    assert sorted(row.user for row in scored.collect()) == sorted(f"u{k}" for k in range(80))


def test_model_learns_from_the_columns_a_table_has(spark, tmp_path):
    rows = [(k, "red" if k % 2 else "blue", float(k % 5), [k], float(k % 2)) for k in range(60)]
    table = spark.createDataFrame(rows, "key long, colour string, price double, tags array<long>, label double")
    inputs = ft.choose_inputs(table, exclude=["key", "label"])
    assert inputs == ["colour", "price"]
    ClickModel.fit(table, dictionaries(), cl.CleaningParams(), scaled_copy=False, inputs=inputs).save(str(tmp_path / "m"))
    model = ClickModel.load(spark, str(tmp_path / "m"))
    assert [row.feature for row in model.coefficients().collect()] == ["colourindex", "price", "intercept"]
    assert all(row.prediction == row.label for row in model.score_cleaned(table).collect())
