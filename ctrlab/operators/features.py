"""Feature construction: frequency vocabularies, index lookup, vector assembly and scaling.

The vocabulary of every text feature is one table ``(feature, value, row_count,
value_index)``: values ranked by row count descending, then value ascending, from 0.  It is
built with a single aggregation over the features in long form and a distributed dense
ranking, and it is saved with the model, so no vocabulary is ever held on the driver: an
id-like feature (impression ids, users) can have as many values as there are rows.

Indexing joins each feature with its part of the vocabulary.  A part of at most
``BROADCAST_MAX_BYTES`` is broadcast.  Of a larger one only the most common values are, and the
rest takes part in a shuffle join, so no task gets all rows of a common value.  Before rows are
shuffled, all broadcasts are done and long values have given way to digests, so text that is not
asked for afterwards is never sent.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ctrlab.operators.ranking import dense_positions
from ctrlab.schema import FEATURE_COLUMNS, TEXT_FEATURES
from ctrlab.session import written

#: Largest vocabulary part, in bytes of values and indexes, that is broadcast for indexing.
BROADCAST_MAX_BYTES = 8_000_000
#: Values of a larger part that are broadcast all the same, the most common ones.
COMMON_VALUES = 1_000
#: Rows with a common value are spread over this many keys in the shuffle join of the others.
_SPREAD = 10_007
#: Bytes of the digest that stands for a value of this length or more in a shuffle join.
_DIGEST_BYTES = 16
#: Bytes of a joined row besides its value.
_ROW_BYTES = 32


class VocabularySize(NamedTuple):
    """Number of values of a feature and the bytes they take in a join."""

    values: int
    bytes: int


def choose_inputs(df: DataFrame, exclude: list[str] = ("label",)) -> list[str]:
    """Columns of ``df`` that a model can take, in table order: text, numbers and flags."""
    usable = (T.StringType, T.NumericType, T.BooleanType)
    return [f.name for f in df.schema if f.name not in exclude and isinstance(f.dataType, usable)]


def text_inputs(df: DataFrame, inputs: list[str]) -> list[str]:
    """Those of ``inputs`` that hold text, and so are indexed."""
    return [name for name in inputs if isinstance(df.schema[name].dataType, T.StringType)]


def count_values(df: DataFrame, features: list[str] = TEXT_FEATURES, by: tuple[str, ...] = ()) -> DataFrame:
    """(feature, value, row_count) for every distinct value of every feature, within each ``by``."""
    long = df.select(*by, F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("value")) for f in features
    ])).alias("_fv")).select(*by, "_fv.feature", "_fv.value")
    return long.groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("row_count"))


def rank_values(counts: DataFrame) -> DataFrame:
    """The vocabulary of value counts, written once: many joins read it."""
    ranked = dense_positions(counts, [F.col("row_count").desc(), F.col("value").asc()],
                             out="value_index", group_cols=["feature"])
    return written(ranked.select("feature", "value", "row_count", F.col("value_index").cast("bigint")))


def build_vocabulary(df: DataFrame, features: list[str] = TEXT_FEATURES) -> DataFrame:
    """(feature, value, row_count, value_index) for every distinct value of every feature."""
    return rank_values(count_values(df, features))


def vocabulary_sizes(vocabulary: DataFrame) -> dict[str, VocabularySize]:
    """Size of each feature's part (one small aggregation)."""
    measured = vocabulary.groupBy("feature").agg(
        F.count(F.lit(1)), F.sum(F.coalesce(F.octet_length("value"), F.lit(0)) + _ROW_BYTES))
    return {feature: VocabularySize(int(n), int(size)) for feature, n, size in measured.collect()}


def index_categoricals(df: DataFrame, vocabulary: DataFrame, sizes: dict[str, VocabularySize],
                       features: list[str] = TEXT_FEATURES) -> DataFrame:
    """Add ``<feature>index`` (double) to ``df``: the value's index, or the vocabulary size
    for a value the vocabulary has never seen."""
    sizes = {f: sizes.get(f, VocabularySize(0, 0)) for f in features}
    large = sorted((f for f in features if sizes[f].bytes > BROADCAST_MAX_BYTES), key=lambda f: sizes[f].bytes)
    index = F.col("value_index").cast("double")
    out = df
    for f in features:
        part = vocabulary.filter(F.col("feature") == f)
        common = part.filter(F.col("value_index") < COMMON_VALUES) if f in large else part
        out = (out.join(F.broadcast(common.select(F.col("value").alias("_value"), index.alias(f"_i_{f}"))),
                        F.col(f).cast("string") == F.col("_value"), "left").drop("_value"))
    if large:
        # Rows that have their index, or no value, match nothing; a key from their other columns spreads them.
        plain = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.NumericType, T.StringType))]
        spread = F.pmod(F.xxhash64(*plain), F.lit(_SPREAD)).cast("string").cast("binary")
        out = out.withColumns({f"_k_{f}": F.coalesce(F.when(F.col(f"_i_{f}").isNull(), _join_key(F.col(f).cast("string"))), spread)
                               for f in large})
    for f in large:
        rare = vocabulary.filter((F.col("feature") == f) & (F.col("value_index") >= COMMON_VALUES)).select(
            _join_key(F.col("value")).alias("_rare"), index.alias("_rare_index"))
        out = (out.join(rare, F.col(f"_k_{f}") == F.col("_rare"), "left")
               .withColumn(f"_i_{f}", F.coalesce(f"_i_{f}", "_rare_index")).drop(f"_k_{f}", "_rare", "_rare_index"))
    return out.select(*df.columns, *(F.coalesce(f"_i_{f}", F.lit(float(sizes[f].values))).alias(f"{f}index") for f in features))


def _join_key(value: Column) -> Column:
    """The bytes of a short value, and the start of the SHA-256 digest of a longer one."""
    digest = F.unhex(F.substring(F.sha2(value, 256), 1, 2 * _DIGEST_BYTES))
    return F.when(F.octet_length(value) < _DIGEST_BYTES, value.cast("binary")).otherwise(digest)


def assembler(output: str = "features_raw", columns: list[str] = FEATURE_COLUMNS) -> VectorAssembler:
    """Packs the model inputs, in table order, into one vector."""
    return VectorAssembler(inputCols=columns, outputCol=output, handleInvalid="error")


def scaler(input_col: str = "features_raw", output: str = "features_scaled") -> StandardScaler:
    """Divides each slot by its sample standard deviation (0 for a constant slot), no centring."""
    return StandardScaler(inputCol=input_col, outputCol=output, withStd=True, withMean=False)


def scaled_copies(fitted: StandardScalerModel, columns: list[str]) -> list[Column]:
    """``<column>_scaled`` for each of the scaler's columns: the numbers that it would put in a vector."""
    return [(F.col(name) * F.lit(1.0 / float(std) if std else 0.0)).alias(f"{name}_scaled")
            for name, std in zip(columns, fitted.std.toArray())]


def combiner(inputs=("features_raw", "features_scaled"), output: str = "features") -> VectorAssembler:
    """Raw features followed by their scaled copies."""
    return VectorAssembler(inputCols=list(inputs), outputCol=output)


def as_array(col: str):
    """A vector column as ``array<double>``."""
    return vector_to_array(F.col(col), "float64")
