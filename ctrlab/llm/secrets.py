"""Secret scans: long key-like strings, with a random forest that removes false positives.

Everything runs as DataFrame expressions and Spark ML in the JVM.  A candidate is described by
its length, its mix of characters and how often their kind changes, how much of it common words
cover, the words beside it and the path of its document.  The forest learns from labelled
findings which of these make a secret.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 16
KEY_CHARACTERS = "A-Za-z0-9+/_-"
#: Words that identifiers, file names and placeholders are made of.
COMMON_WORDS = ("address", "class", "config", "content", "data", "default", "example", "field", "file", "image", "index",
                "letter", "license", "list", "name", "number", "page", "path", "sample", "string", "table", "test", "text",
                "the", "time", "type", "user", "value", "version", "with", "your")
NAMING_WORDS = "(?i)(token|secret|key|passw|credential|auth|bearer)"
TEST_PATHS = "(?i)(test|example|sample|mock|fixture|doc)"
#: Most labelled findings that the forest is fitted on; of more, a random part is taken.
MOST_LABELLED = 200_000


def find_candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", path: str = "source") -> DataFrame:
    """Key-like strings with their neighbours: (id, position, candidate, before, after, path).

    Positions count the key-like strings of a text.  The neighbours are the parts before and after,
    between white space, quotes and signs of assignment; strings within one part share them.
    A missing text has no candidates; a repeated row has its candidates again.
    """
    key_like = f"[{KEY_CHARACTERS}]{{{LEAST_LENGTH},}}"
    # Most texts have no such string and are not split.
    with_any = docs.where(F.col(text).rlike(key_like)).select(
        F.col(doc_id).alias("_id"), F.col(path).cast("string").alias("_path"),
        F.split(F.col(text), r"[\s\"'=:;,()<>]+").alias("_parts"))
    parts = F.transform("_parts", lambda part, k: F.struct(part.alias("part"), k.alias("k")))
    found = F.filter(parts, lambda x: (F.length(x["part"]) >= LEAST_LENGTH) & x["part"].rlike(key_like))
    runs = F.flatten(F.transform(found, lambda x: F.transform(
        F.regexp_extract_all(x["part"], F.lit(key_like), F.lit(0)), lambda run: F.struct(run.alias("run"), x["k"].alias("k")))))
    return with_any.select("_id", "_path", "_parts", F.posexplode(runs).alias("_position", "_x")).select(
        F.col("_id").alias(doc_id), F.col("_position").cast("long").alias("position"), F.col("_x.run").alias("candidate"),
        F.coalesce(F.get("_parts", F.col("_x.k") - 1), F.lit("")).alias("before"),
        F.coalesce(F.get("_parts", F.col("_x.k") + 1), F.lit("")).alias("after"),
        F.coalesce("_path", F.lit("")).alias("path"))


def _features() -> dict[str, Column]:
    value = F.col("candidate")
    length = F.length(value).cast("double")

    def share(pattern: str) -> Column:
        return F.length(F.regexp_replace(value, f"[^{pattern}]", "")) / length

    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[a-z]+", "1"), "[A-Z]+", "2")
    uncovered = F.length(F.regexp_replace(F.lower(value), "|".join(COMMON_WORDS), ""))
    return {
        "_length": length, "_digits": share("0-9"), "_capitals": share("A-Z"), "_hex": share("0-9a-fA-F"),
        "_changes": F.length(kinds) / length, "_covered": 1 - uncovered / length,
        "_named": F.col("before").rlike(NAMING_WORDS).cast("double"), "_before": F.length("before").cast("double"),
        "_after": F.length("after").cast("double"), "_test_path": F.col("path").rlike(TEST_PATHS).cast("double"),
    }


def label_by_naming() -> Column:
    """Whether a candidate is a secret, or null where no rule decides.

    ``before`` is the name in every form of assignment: KEY=value, key="value", key: value and
    "key": "value".  A random value under a telling name is a secret.  Placeholders made of common
    words are none, nor are values of letters only that look like words and have no such name.
    """
    value = F.col("candidate")
    named = F.col("before").rlike(NAMING_WORDS)
    changes = F.regexp_count(value, F.lit("(?<=[0-9])[A-Za-z]|(?<=[A-Za-z])[0-9]|(?<=[a-z])[A-Z]"))
    random = 5 * changes >= F.length(value)
    uncovered = F.length(F.regexp_replace(F.lower(value), "|".join(COMMON_WORDS), ""))
    return (F.when(2 * uncovered <= F.length(value), False).when(named & random, True)
            .when(~named & ~random & ~value.rlike("[0-9]"), False))


def fit_secret_filter(labelled: DataFrame, label: str = "is_secret", seed: int = 7) -> PipelineModel | None:
    """A random forest on labelled candidates; rows without a label teach nothing.

    Without any labelled row there is no forest (None).
    """
    rows = labelled.where(F.col(label).isNotNull()).withColumns(_features() | {"_label": F.col(label).cast("double")})
    n_rows = rows.count()
    if not n_rows:
        return None
    share = MOST_LABELLED / n_rows
    if share < 1:
        rows = rows.sample(share, seed)
    forest = RandomForestClassifier(featuresCol="_features", labelCol="_label", numTrees=20, maxDepth=6, seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=list(_features()), outputCol="_features"), forest]).fit(rows)


def judge_candidates(candidates: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``candidates`` with ``probability`` of being a secret and ``is_secret``; both null without a forest."""
    if model is None:
        return candidates.select("*", F.lit(None).cast("double").alias("probability"), F.lit(None).cast("boolean").alias("is_secret"))
    judged = model.transform(candidates.withColumns(_features()))
    classes = F.size(vector_to_array("probability"))
    # A forest that saw only false positives knows one class.
    probability = F.when(classes > 1, F.get(vector_to_array("probability"), F.lit(1))).otherwise(F.lit(0.0))
    return judged.select(*candidates.columns, probability.alias("probability"), (F.col("prediction") > 0.5).alias("is_secret"))
