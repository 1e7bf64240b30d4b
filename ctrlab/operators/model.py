"""The click model: cleaning parameters, dictionaries, vocabularies and a logistic regression.

Everything a score depends on is kept together and saved together, so scoring needs only
raw requests and the model folder:

* ``params``       imputation means fitted on the training rows;
* ``dictionaries`` the interest and carrier lookups used for cleaning;
* ``vocabulary``   the frequency index of every text feature (a table, not driver state);
* ``stages``       a ``pyspark.ml`` PipelineModel: assembler, scaler, second assembler and
                   an unregularised binary logistic regression.

Scoring is a projection plus the vocabulary joins: a row's score depends only on that row
and the model, never on the batch it arrives in.
"""

from __future__ import annotations

import json
import time

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlab.operators import cleaning as cl
from ctrlab.operators import features as ft
from ctrlab.schema import FEATURE_COLUMNS, MODEL_INPUTS, TEXT_FEATURES
from ctrlab.session import run_tag, small_splits, written
from ctrlab.sources.sinks import write_table

#: Classifier settings: at most 10 iterations, tolerance 0.01, no regularisation,
#: internal standardisation, threshold 0.5.
CLASSIFIER_PARAMS = dict(maxIter=10, tol=0.01, regParam=0.0, elasticNetParam=0.0, fitIntercept=True,
                         standardization=True, threshold=0.5, family="binomial", aggregationDepth=2)


class ModelNotFoundError(FileNotFoundError):
    """Raised when no model has been saved in a folder."""


def feature_names(scaled_copy: bool = True, columns: list[str] = FEATURE_COLUMNS) -> list[str]:
    """Names of the model's vector slots, in order."""
    return [*columns, *(f"{n}_scaled" for n in columns)] if scaled_copy else list(columns)


def feature_columns(inputs: list[str], text_features: list[str]) -> list[str]:
    """Column that stands for each input in the vector: its index if it is text."""
    return [f"{name}index" if name in text_features else name for name in inputs]


def click_classifier(features: str = "features", label: str = "label", **overrides) -> LogisticRegression:
    return LogisticRegression(featuresCol=features, labelCol=label, **{**CLASSIFIER_PARAMS, **overrides})


def fit_stages(rows: DataFrame, columns: list[str], settings: list[dict], scaled_copy: bool = True,
               label: str = "label") -> list[PipelineModel]:
    """The model's stages, fitted on indexed rows for each of several classifier settings.

    The scaler is fitted once.  The classifiers then learn from vectors that are put together in one
    step; they equal those that the stages make one after the other.
    """
    raw = ft.assembler("features_raw", columns)
    if not scaled_copy:
        vectors = raw.transform(rows)
        return [PipelineModel([raw, click_classifier("features_raw", label, **chosen).fit(vectors)]) for chosen in settings]
    scaler = ft.scaler("features_raw", "features_scaled").fit(raw.transform(rows))
    vectors = ft.assembler("features", feature_names(columns=columns)).transform(
        rows.select("*", *ft.scaled_copies(scaler, columns)))
    return [PipelineModel([raw, scaler, ft.combiner(), click_classifier("features", label, **chosen).fit(vectors)])
            for chosen in settings]


class ClickModel:
    """A fitted click model; see the module documentation for its parts."""

    def __init__(self, params: cl.CleaningParams, dicts: cl.Dictionaries, vocabulary: DataFrame,
                 sizes: dict[str, ft.VocabularySize], stages: PipelineModel, scaled_copy: bool = True,
                 inputs: list[str] = MODEL_INPUTS, text_features: list[str] = TEXT_FEATURES,
                 folder: str | None = None, notes: dict | None = None):
        self.params = params
        self.dicts = dicts
        self.vocabulary = vocabulary
        self.sizes = sizes
        self.stages = stages
        self.scaled_copy = scaled_copy
        self.inputs = list(inputs)
        self.text_features = list(text_features)
        #: Where the model was loaded from, and what was noted when it was saved.
        self.folder = folder
        self.notes = notes or {}
        #: The indexed rows it was fitted on; only a model fitted in this session has them.
        self.training_rows: DataFrame | None = None

    @property
    def feature_names(self) -> list[str]:
        return feature_names(self.scaled_copy, feature_columns(self.inputs, self.text_features))

    # ------------------------------------------------------------ fitting

    @classmethod
    def fit(cls, cleaned: DataFrame, dicts: cl.Dictionaries, params: cl.CleaningParams,
            scaled_copy: bool = True, label: str = "label", inputs: list[str] = MODEL_INPUTS,
            vocabulary: DataFrame | None = None, **classifier_overrides) -> "ClickModel":
        """Fit vocabularies, scaler and classifier on cleaned rows with an encoded label.

        ``inputs`` are the columns to learn from; :func:`features.choose_inputs` lists those that
        a table with other columns offers.  A ``vocabulary`` of the same rows saves counting them.
        """
        return cls.fit_each([classifier_overrides], cleaned, dicts, params, scaled_copy, label, inputs, vocabulary)[0]

    @classmethod
    def fit_each(cls, settings: list[dict], cleaned: DataFrame, dicts: cl.Dictionaries, params: cl.CleaningParams,
                 scaled_copy: bool = True, label: str = "label", inputs: list[str] = MODEL_INPUTS,
                 vocabulary: DataFrame | None = None) -> list["ClickModel"]:
        """A model for each of several classifier settings, on rows that are indexed once."""
        text = ft.text_inputs(cleaned, inputs)
        columns = feature_columns(inputs, text)
        vocabulary = ft.build_vocabulary(cleaned, text) if vocabulary is None else vocabulary
        sizes = ft.vocabulary_sizes(vocabulary)
        weights = {overrides["weightCol"] for overrides in settings if "weightCol" in overrides}
        indexed = written(ft.index_categoricals(cleaned, vocabulary, sizes, text).select(*columns, label, *sorted(weights)))
        with small_splits(indexed.sparkSession):
            fitted = fit_stages(indexed, columns, settings, scaled_copy, label)
        models = [cls(params, dicts, vocabulary, sizes, pipeline, scaled_copy, inputs, text) for pipeline in fitted]
        for model in models:
            model.training_rows = indexed
        return models

    # ------------------------------------------------------------ scoring

    @property
    def classifier(self):
        return self.stages.stages[-1]

    def index(self, cleaned: DataFrame) -> DataFrame:
        """Cleaned rows with the index columns; models with the same vocabulary index alike."""
        return ft.index_categoricals(cleaned, self.vocabulary, self.sizes, self.text_features)

    def features_of(self, cleaned: DataFrame) -> DataFrame:
        """Cleaned rows with the index columns and the assembled vectors (no scoring)."""
        return PipelineModel(stages=self.stages.stages[:-1]).transform(self.index(cleaned))

    def score_cleaned(self, cleaned: DataFrame) -> DataFrame:
        """Cleaned rows plus ``margin``, ``probability`` (of a click) and ``prediction``."""
        return self.score_indexed(self.index(cleaned), cleaned.columns)

    def score_indexed(self, indexed: DataFrame, keep: list[str]) -> DataFrame:
        """The columns ``keep`` of rows from :meth:`index`, with the columns that scoring adds."""
        scored = self.stages.transform(indexed)
        margin = vector_to_array(F.col("rawPrediction"))[1]
        prob = vector_to_array(F.col("probability"))[1]
        return scored.select(*keep, margin.alias("margin"), prob.alias("probability"),
                             F.col("prediction").cast("double").alias("prediction"))

    def clean(self, raw: DataFrame) -> DataFrame:
        """Clean raw requests with the model's fitted means and dictionaries."""
        return cl.clean_requests(raw, self.dicts, self.params)

    def score(self, raw: DataFrame) -> DataFrame:
        """Clean and score raw requests."""
        return self.score_cleaned(self.clean(raw))

    def coefficients(self) -> DataFrame:
        """(feature, position, weight) per vector slot, plus the intercept (position NULL)."""
        spark = self.vocabulary.sparkSession
        weights = [float(w) for w in self.classifier.coefficients.toArray()]
        rows = [(name, i, w) for i, (name, w) in enumerate(zip(self.feature_names, weights))]
        rows.append(("intercept", None, float(self.classifier.intercept)))
        return spark.createDataFrame(rows, "feature string, position int, weight double")

    # ------------------------------------------------------------ persistence

    def save(self, path: str, tables: dict[str, DataFrame] | None = None, notes: dict | None = None) -> str:
        """Write the model as a new version under ``path`` and return the version's name.

        ``tables``, such as its evaluation, and ``notes`` are kept with this version.  The metadata
        comes last and makes the version count, so a save that stops midway leaves the model saved
        before it in use.
        """
        spark = self.vocabulary.sparkSession
        version = run_tag()
        folder = f"{path}/versions/{version}"
        spark.createDataFrame(self.dicts.interest_pairs, "code string, label string") \
            .write.parquet(f"{folder}/dictionaries/interests")
        spark.createDataFrame(self.dicts.carrier_pairs, "code string, name string") \
            .write.parquet(f"{folder}/dictionaries/carriers")
        self.vocabulary.write.option("compression", "zstd").parquet(f"{folder}/vocabulary")
        self.stages.write().save(f"{folder}/stages")
        for name, table in (tables or {}).items():
            table.write.parquet(f"{folder}/tables/{name}")
        meta = {"params": json.loads(self.params.to_json()), "sizes": self.sizes,
                "scaled_copy": self.scaled_copy, "features": self.feature_names, "inputs": self.inputs,
                "text_features": self.text_features, "saved_at": time.time_ns(), "notes": notes or self.notes}
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.text(f"{folder}/metadata")
        return version

    @classmethod
    def versions(cls, spark: SparkSession, path: str) -> dict[str, dict]:
        """Metadata of the finished versions under ``path`` by name, oldest first."""
        try:
            saved = spark.read.text(f"{path}/versions/*/metadata").select("value", "_metadata.file_path").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            saved = []
        found = {row["file_path"].split("/")[-3]: json.loads(row["value"]) for row in saved}
        return dict(sorted(found.items(), key=lambda item: item[1]["saved_at"]))

    @classmethod
    def load(cls, spark: SparkSession, path: str, version: str | None = None) -> "ClickModel":
        """Read a version saved under ``path``, the last one if none is named.

        :class:`ModelNotFoundError` if there is none; any other failure to read it is raised as it
        is.  All files are taken from ``path``, so a copied folder is a model of its own.
        """
        saved = cls.versions(spark, path)
        version = version or next(reversed(saved), None)
        if version not in saved:
            raise ModelNotFoundError(f"no click model {version or ''} at {path}")
        meta, folder = saved[version], f"{path}/versions/{version}"
        interests = [(r[0], r[1]) for r in spark.read.parquet(f"{folder}/dictionaries/interests").collect()]
        carriers = [(r[0], r[1]) for r in spark.read.parquet(f"{folder}/dictionaries/carriers").collect()]
        return cls(cl.CleaningParams(**meta["params"]), cl.Dictionaries(interests, carriers),
                   spark.read.parquet(f"{folder}/vocabulary"), {k: ft.VocabularySize(*v) for k, v in meta["sizes"].items()},
                   PipelineModel.load(f"{folder}/stages"), bool(meta["scaled_copy"]), meta["inputs"], meta["text_features"],
                   folder, meta["notes"])

    def add_table(self, name: str, table: DataFrame) -> None:
        """Keep a table with this saved version, in place of an earlier one of that name."""
        write_table(table, f"{self.folder}/tables/{name}")

    def saved_table(self, name: str) -> DataFrame:
        """A table that is kept with this version."""
        return self.vocabulary.sparkSession.read.parquet(f"{self.folder}/tables/{name}")


def required_columns() -> list[str]:
    """Raw request columns a model needs to score."""
    return ["appOrSite", "bidfloor", "city", "exchange", "impid", "interests", "media", "network", "os",
            "publisher", "size", "timestamp", "type", "user"]


def check_required(df: DataFrame) -> None:
    """Fail before scoring when a required request column is missing."""
    missing = [c for c in required_columns() if c not in df.columns]
    if missing:
        raise ValueError(f"cannot score: input lacks the columns {missing}")
