"""Feature, model, training and scoring jobs.

``train_click_model`` and ``score_request_lines`` are the two end-to-end jobs: the first
reads the labelled log, fits cleaning means on the training side of the keyed split, fits
and evaluates the model and saves it; the second loads that model and scores raw JSON
request lines into a CSV folder.  The other jobs expose the intermediate steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrlab.operators import cleaning as cl
from ctrlab.operators import features as ft
from ctrlab.operators import metrics as mt
from ctrlab.operators import sampling as sp
from ctrlab.operators.model import ClickModel, ModelNotFoundError, check_required
from ctrlab.operators.reports import event_seconds, utc_hour_of
from ctrlab.plans.common import dictionaries, output_path
from ctrlab.plans.ingest import ingest_lines, parsed_scoring_requests
from ctrlab.schema import FEATURE_COLUMNS, MODEL_INPUTS, TEXT_FEATURES
from ctrlab.session import checkpointed, written
from ctrlab.sources import request_lines as rl
from ctrlab.sources.sinks import read_csv, write_csv, write_table
from ctrlab.sources.tables import fingerprint, read_bid_requests, read_request_lines

SPLIT_WEIGHTS = (0.8, 0.2)
SPLIT_SEED = 1
#: Tables that the click model is made from.
TRAINING_TABLES = ("bid_requests", "interest_codes", "carrier_codes")


def model_path(spark: SparkSession, tables_dir: str, name: str = "click_model") -> str:
    return output_path(spark, tables_dir, "models", name)


# ------------------------------------------------------------------ features on all cleaned rows

def _cleaned_all(spark: SparkSession, tables_dir: str, params: cl.CleaningParams | None = None) -> DataFrame:
    raw = read_bid_requests(spark, tables_dir)
    return cl.clean_requests(raw, dictionaries(spark, tables_dir), params)


def _indexed_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = _cleaned_all(spark, tables_dir)
    vocabulary = ft.build_vocabulary(cleaned)
    return ft.index_categoricals(cleaned, vocabulary, ft.vocabulary_sizes(vocabulary))


def category_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vocabulary of every text feature over all cleaned requests, saved as a table."""
    vocabulary = ft.build_vocabulary(_cleaned_all(spark, tables_dir))
    path = output_path(spark, tables_dir, "vocabulary")
    write_table(vocabulary, path)
    return spark.read.parquet(path)


def index_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency index of every text feature of every cleaned request."""
    return _indexed_all(spark, tables_dir).select("request_id", *[f"{f}index" for f in TEXT_FEATURES])


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fourteen model inputs of every cleaned request as one array, in table order."""
    assembled = ft.assembler("features_raw").transform(_indexed_all(spark, tables_dir))
    return assembled.select("request_id", ft.as_array("features_raw").alias("features"))


def _scaled_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled features and their scaled copies; rows are indexed once, for fitting and for scaling."""
    indexed = written(_indexed_all(spark, tables_dir).select("request_id", *FEATURE_COLUMNS))
    assembled = ft.assembler("features_raw").transform(indexed)
    return ft.scaler().fit(assembled).transform(assembled)


def scale_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled features divided by their sample standard deviations over all rows."""
    return _scaled_all(spark, tables_dir).select("request_id", ft.as_array("features_scaled").alias("standard_features"))


def combine_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fourteen raw features followed by their fourteen scaled copies."""
    return ft.combiner().transform(_scaled_all(spark, tables_dir)).select("request_id", ft.as_array("features").alias("features"))


# ------------------------------------------------------------------ model on the training side

def _labelled_split(spark: SparkSession, tables_dir: str, params: cl.CleaningParams):
    """Cleaned requests with encoded labels, split into train and test."""
    cleaned = cl.encode_label(_cleaned_all(spark, tables_dir, params))
    return sp.random_split(cleaned, SPLIT_WEIGHTS, SPLIT_SEED, key="request_id")


def _fit_and_save(spark: SparkSession, tables_dir: str) -> ClickModel:
    """Fit on the training side, cleaned with the means of the whole log, and save the model."""
    params = cl.fit_cleaning_params(read_bid_requests(spark, tables_dir).select("bidfloor", "timestamp"))
    train = _labelled_split(spark, tables_dir, params)[0]
    model = ClickModel.fit(train, dictionaries(spark, tables_dir), params)
    model.save(model_path(spark, tables_dir, "fit_click_model"),
               notes={"tables": fingerprint(spark, tables_dir, *TRAINING_TABLES)})
    return model


def _fitted_model(spark: SparkSession, tables_dir: str) -> ClickModel:
    """The model that :func:`fit_click_model` saved for these tables.

    It is fitted now if there is none, or if the tables have changed since.
    """
    try:
        model = ClickModel.load(spark, model_path(spark, tables_dir, "fit_click_model"))
    except ModelNotFoundError:
        return _fit_and_save(spark, tables_dir)
    same = model.notes.get("tables") == fingerprint(spark, tables_dir, *TRAINING_TABLES)
    return model if same else _fit_and_save(spark, tables_dir)


def fit_click_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the model on the training side of the cleaned log; report rows, width and training AUC."""
    model = _fit_and_save(spark, tables_dir)
    scored = model.score_indexed(model.training_rows, ["label"])
    auc = mt.area_under_roc(scored.select(F.col("margin").alias("score"), "label")).first()["auc"]
    rows = model.training_rows.count()
    return spark.createDataFrame([(rows, len(model.feature_names), auc)],
                                 "train_rows bigint, n_features int, train_auc double")


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the fitted model, one row per vector slot plus the intercept."""
    return _fitted_model(spark, tables_dir).coefficients()


def score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin, probability and prediction of every test-side request."""
    model = _fitted_model(spark, tables_dir)
    test = _labelled_split(spark, tables_dir, model.params)[1]
    return model.score_cleaned(test).select("request_id", "label", "margin", "probability", "prediction")


def prediction_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The prediction export of the test side: key, cleaned inputs as text, prediction, probability."""
    model = _fitted_model(spark, tables_dir)
    test = _labelled_split(spark, tables_dir, model.params)[1]
    scored = model.score_cleaned(test)
    return export_rows(scored).select("request_id", *MODEL_INPUTS, "prediction", "probability")


def score_drift_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean click probability and actual click rate of the test side by UTC hour of the event."""
    model = _fitted_model(spark, tables_dir)
    requests = read_bid_requests(spark, tables_dir)
    hour = utc_hour_of(event_seconds(F.col("timestamp")))
    test = sp.random_split(requests, SPLIT_WEIGHTS, SPLIT_SEED, key="request_id")[1].withColumn("event_hour", hour)
    scored = model.score_cleaned(cl.encode_label(model.clean(test.where("event_hour is not null"))))
    return (scored.groupBy("event_hour").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("label").cast("bigint").alias("clicks"), F.avg("label").alias("click_rate"),
        F.avg("probability").alias("mean_probability")))


def export_rows(scored: DataFrame) -> DataFrame:
    """Key, the fourteen cleaned inputs rendered as text, probability and prediction."""
    texts = [cl.C.as_text(F.col(c), scored.schema[c].dataType).alias(c) for c in MODEL_INPUTS]
    return scored.select("request_id", *texts, "probability", "prediction")


# ------------------------------------------------------------------ end-to-end jobs

def labelled_sides(raw: DataFrame, dicts: cl.Dictionaries) -> tuple[DataFrame, DataFrame, cl.CleaningParams]:
    """Cleaned training and test rows with encoded labels, and the means fitted on the training rows."""
    train, test = sp.random_split(raw, SPLIT_WEIGHTS, SPLIT_SEED, key="request_id")
    params = cl.fit_cleaning_params(train.select("bidfloor", "timestamp"))
    return *(cl.encode_label(cl.clean_requests(side, dicts, params)) for side in (train, test)), params


def train_model(raw: DataFrame, dicts: cl.Dictionaries, path: str) -> DataFrame:
    """Training job on a raw labelled log: keyed 80/20 split, means fitted on the training rows,
    model fitted on the training rows only, holdout evaluation, all saved as one version.

    Returns one summary row.
    """
    spark = raw.sparkSession
    train, test, params = labelled_sides(raw, dicts)
    model = ClickModel.fit(train, dicts, params)

    pairs = model.score_cleaned(test).select(F.col("margin").alias("score"), "label")
    curve = checkpointed(mt.threshold_counts(pairs, with_totals=True, with_rank=True))
    auc = mt.area_under_curve(curve).first()
    summary = spark.createDataFrame(
        [(params.n_rows, int(auc["positives"] + auc["negatives"]), int(auc["positives"]),
          len(model.feature_names), params.bidfloor_mean, params.timestamp_mean, auc["auc"])],
        "train_rows bigint, test_rows bigint, test_positives bigint, n_features int, "
        "bidfloor_mean double, timestamp_mean double, test_auc double")
    version = model.save(path, notes={"train_rows": params.n_rows}, tables={
        "summary": summary, "curve": mt.with_rates(curve), "coarse_curve": mt.with_rates(mt.coarse_curve(curve))})
    return ClickModel.load(spark, path, version).saved_table("summary")


def train_click_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on ``bid_requests`` and save the click model with its cleaning parameters."""
    return train_model(read_bid_requests(spark, tables_dir), dictionaries(spark, tables_dir),
                       model_path(spark, tables_dir))


def model_holdout_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 at about ten thresholds, as the training job saved them.

    Fails with :class:`ModelNotFoundError` before that job has run.
    """
    model = ClickModel.load(spark, model_path(spark, tables_dir))
    return model.saved_table("coarse_curve").select("threshold", "precision", "recall", "f1")


def train_on_table(table: DataFrame, path: str, label: str = "label", key: str = "request_id") -> DataFrame:
    """Training job on a table with columns of any name; the model is saved under ``path``.

    All columns of text, numbers or flags but ``label`` (1.0 for a click) and ``key`` are features.
    Returns one row per feature: (feature, position, indexed, vocabulary_size, test_auc).
    """
    inputs = ft.choose_inputs(table, exclude=[label, key])
    train, test = sp.random_split(table, SPLIT_WEIGHTS, SPLIT_SEED, key=key)
    model = ClickModel.fit(train, cl.Dictionaries([], []), cl.CleaningParams(), label=label, inputs=inputs)
    scored = model.score_cleaned(test).select(F.col("margin").alias("score"), F.col(label).alias("label"))
    auc = mt.area_under_roc(scored).first()["auc"]
    rows = [(name, k, name in model.text_features, model.sizes[name].values if name in model.sizes else None, auc)
            for k, name in enumerate(inputs)]
    features = table.sparkSession.createDataFrame(
        rows, "feature string, position int, indexed boolean, vocabulary_size bigint, test_auc double")
    model.save(path, tables={"features": features})
    return features


def train_on_files(spark: SparkSession, path: str, dicts: cl.Dictionaries, model_dir: str, parsed_path: str,
                   quarantine_path: str) -> DataFrame:
    """Train on labelled JSON Lines files at ``path``; malformed lines go to the quarantine.

    A request without an id gets one from its content, since the split into training and holdout
    rows goes by id.
    """
    requests = ingest_lines(rl.read_line_files(spark, path), parsed_path, quarantine_path).select(*rl.REQUEST_COLUMNS)
    own_id = F.coalesce("request_id", F.xxhash64(*(c for c in rl.REQUEST_COLUMNS if c != "request_id")))
    return train_model(requests.withColumn("request_id", own_id), dicts, model_dir)


def train_from_files(spark: SparkSession, path: str, dicts: cl.Dictionaries, folder: str) -> DataFrame:
    """:func:`train_on_files` with its tables under ``folder`` (``model``, ``parsed``, ``malformed``).

    One row: all lines, the malformed ones set aside, and the figures of the training.
    """
    summary = train_on_files(spark, path, dicts, f"{folder}/model", f"{folder}/parsed", f"{folder}/malformed")
    parsed, malformed = (spark.read.parquet(f"{folder}/{name}").count() for name in ("parsed", "malformed"))
    return summary.select(
        F.lit(parsed + malformed).cast("bigint").alias("lines"), F.lit(malformed).cast("bigint").alias("malformed"),
        "train_rows", "test_rows", "test_positives", "bidfloor_mean", "timestamp_mean", "test_auc")


#: Columns of the prediction export: key, the fourteen cleaned inputs as text, probability, prediction.
SCORE_EXPORT_SCHEMA = T.StructType(
    [T.StructField("request_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in MODEL_INPUTS]
    + [T.StructField("probability", T.DoubleType()), T.StructField("prediction", T.DoubleType())])


def score_lines(lines: DataFrame, model_dir: str, out_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Prediction job: load the model, parse lines with the declared schema, clean with the
    model's means, score every well-formed line and write a CSV folder (overwritten).

    Returns the written export read back.
    """
    spark = lines.sparkSession
    model = ClickModel.load(spark, model_dir)
    # Parse once into a staged table; the scored rows and the quarantine both read it.
    staged_path = out_path.rstrip("/") + "_parsed"
    write_table(rl.parse_lines(lines), staged_path)
    parsed = spark.read.parquet(staged_path)
    requests = parsed.filter("_ok").select(*rl.REQUEST_COLUMNS)
    check_required(requests)
    scored = model.score(requests)
    write_csv(export_rows(scored), out_path)
    if quarantine_path:
        write_table(parsed.filter("not _ok").select("file_name", "line_no", "line"), quarantine_path)
    return read_csv(spark, out_path, SCORE_EXPORT_SCHEMA)


def score_files(spark: SparkSession, path: str, model_dir: str, out_path: str,
                quarantine_path: str | None = None) -> DataFrame:
    """Score the requests of the JSON Lines files at ``path``; see :func:`score_lines`."""
    return score_lines(rl.read_line_files(spark, path), model_dir, out_path, quarantine_path)


def score_request_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every well-formed request line with the model that :func:`train_click_model` saved.

    Fails with :class:`ModelNotFoundError` before that job has run.
    """
    return score_lines(read_request_lines(spark, tables_dir), model_path(spark, tables_dir),
                       output_path(spark, tables_dir, "predictions_csv"),
                       output_path(spark, tables_dir, "predictions_quarantine"))


# ------------------------------------------------------------------ drift between training and scoring

SHIFT_FEATURES = [f for f in TEXT_FEATURES if f not in ("impid", "user")]


def _long_values(df: DataFrame, features: list[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features
    ])).alias("_fv")).select("_fv.feature", "_fv.value")


def category_share_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each value of each text feature among training and scoring requests."""
    train = _cleaned_all(spark, tables_dir)
    params = cl.fit_cleaning_params(read_bid_requests(spark, tables_dir).select("bidfloor", "timestamp"))
    score = cl.clean_requests(parsed_scoring_requests(spark, tables_dir), dictionaries(spark, tables_dir), params)
    return share_shift(train, score, SHIFT_FEATURES)


def share_shift(train: DataFrame, score: DataFrame, features: list[str]) -> DataFrame:
    """(feature, value, train_share, score_share, diff) over two cleaned request tables."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return (_long_values(df, features).groupBy("feature", "value")
                .agg(F.count(F.lit(1)).alias(f"_{name}_n")))
    n_train = train.count()
    n_score = score.count()
    both = side(train, "train").join(side(score, "score"), ["feature", "value"], "full_outer")

    def share(col: str, total: int):
        return F.coalesce(F.col(col), F.lit(0)) / F.lit(total) if total else F.lit(None).cast("double")
    return both.select("feature", "value", share("_train_n", n_train).alias("train_share"),
                       share("_score_n", n_score).alias("score_share")) \
        .withColumn("diff", F.col("score_share") - F.col("train_share"))


def unseen_category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text feature: scoring requests whose value the training vocabulary has never seen."""
    vocabulary = ft.build_vocabulary(_cleaned_all(spark, tables_dir))
    params = cl.fit_cleaning_params(read_bid_requests(spark, tables_dir).select("bidfloor", "timestamp"))
    score = cl.clean_requests(parsed_scoring_requests(spark, tables_dir), dictionaries(spark, tables_dir), params)
    return unseen_share(score, vocabulary, TEXT_FEATURES)


def unseen_share(score: DataFrame, vocabulary: DataFrame, features: list[str]) -> DataFrame:
    """(feature, scoring_rows, unseen_rows, unseen_share) of ``score`` against ``vocabulary``."""
    values = _long_values(score, features)
    known = vocabulary.select("feature", "value", F.lit(True).alias("_known"))
    # Counted before the join, so a value that most rows share is one row there.
    per_feature = (values.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"))
                   .join(known, ["feature", "value"], "left").groupBy("feature")
                   .agg(F.sum("_n").alias("scoring_rows"),
                        F.sum(F.when(F.col("_known").isNull(), F.col("_n")).otherwise(0)).alias("unseen_rows")))
    spark = score.sparkSession
    names = spark.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(per_feature, "feature", "left")
    rows = F.coalesce(F.col("scoring_rows"), F.lit(0))
    return out.select("feature", rows.alias("scoring_rows"),
                      F.coalesce(F.col("unseen_rows"), F.lit(0)).alias("unseen_rows"),
                      F.when(rows > 0, F.col("unseen_rows") / rows).alias("unseen_share"))


__all__ = [n for n in dir() if not n.startswith("_")]
