"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; its result is written and
read again before the next stage runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlab.llm.exact_copies import drop_exact_copies
from ctrlab.llm.mixing import mix_sources
from ctrlab.llm.near_copies import drop_near_copies
from ctrlab.llm.packing import pack_documents
from ctrlab.llm.quality import drop_poor_texts
from ctrlab.llm.queries import SOURCE_WEIGHTS, tokenizer_file
from ctrlab.llm.tables import with_plain_names
from ctrlab.session import run_tag, work_path


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules; missing, empty and very short texts do not."""
    return drop_poor_texts(docs)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text, the one with the largest id; a missing text equals an empty one."""
    return drop_exact_copies(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Documents without words are like no other.
    """
    return drop_near_copies(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources holds them.

    Those without a source form a source of their own.  Of rows with equal ids, whose copies cannot
    be told apart, all are repeated as often as one of them.
    """
    return with_plain_names(_mixed, docs, doc_id="doc_id", text="text", source="source")


def _mixed(docs: DataFrame, doc_id: str, text: str, source: str) -> DataFrame:
    copies = mix_sources(docs, SOURCE_WEIGHTS, doc_id=doc_id, text=text, source=source).select(
        F.col(doc_id).alias("id"), "copies").dropDuplicates(["id"])
    return (docs.join(copies, F.col(doc_id).eqNullSafe(F.col("id")))
            .withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places of all documents in sequences of 4096 tokens; repeated ones are packed each time."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", keep_good_text),
    ("exact copies", keep_one_of_equal),
    ("near copies", keep_one_of_similar),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; the last one's result is returned."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = work_path(spark, "corpus", run_tag())
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
