"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ctrlab.llm.exact_copies import mark_exact_copies
from ctrlab.llm.fill_in_middle import fill_in_middle, original_text
from ctrlab.llm.language import fit_languages, identify_language
from ctrlab.llm.licenses import scan_licenses
from ctrlab.llm.mixing import mix_sources
from ctrlab.llm.near_copies import near_copy_components
from ctrlab.llm.packing import pack_documents
from ctrlab.llm.repeated_passages import remove_repeated_passages
from ctrlab.llm.secrets import find_candidates, fit_secret_filter, judge_candidates, label_by_naming
from ctrlab.llm.shards import assign_shards
from ctrlab.llm.source_terms import compare_sources
from ctrlab.llm.tables import stored
from ctrlab.llm.wordpieces import count_word_pieces, read_vocabulary

#: Weights of the sources of a mix, in turn.
SOURCE_WEIGHTS = [3, 1, 2]


def tokenizer_file() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet").select(*columns)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents tokenized and packed into sequences of 4096 tokens."""
    return pack_documents(_documents(spark, tables_dir, "doc_id", "text"), tokenizer_file())


def license_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in the documents."""
    return scan_licenses(_documents(spark, tables_dir, "doc_id", "text"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key-like strings of all documents, judged by a forest fitted on findings that a rule labels."""
    found = stored(find_candidates(_documents(spark, tables_dir, "doc_id", "text", "source")))
    return judge_candidates(found, fit_secret_filter(found.withColumn("is_secret", label_by_naming())))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    docs = _documents(spark, tables_dir, "doc_id", "text")
    return count_word_pieces(docs, read_vocabulary(tokenizer_file())).select("doc_id", "n_words", "n_tokens")


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal documents and the one that stays."""
    return mark_exact_copies(_documents(spark, tables_dir, "doc_id", "text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    docs = _documents(spark, tables_dir, "doc_id", "text", "lang")
    languages, log_p = fit_languages(docs.where(fold != 0))
    return identify_language(docs.select("doc_id", "text"), languages, log_p).select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 35 words and more that repeat in the corpus."""
    cleaned = remove_repeated_passages(_documents(spark, tables_dir, "doc_id", "text"), window=35)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of every document in a mix of one and a half times the corpus."""
    mixed = mix_sources(_documents(spark, tables_dir, "doc_id", "text", "source"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 85 % of their four-word shingles."""
    return near_copy_components(_documents(spark, tables_dir, "doc_id", "text"), words=4, percent=85)


def rearranged_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every text in fill-in-the-middle order, and of the text rebuilt from it."""
    made = fill_in_middle(_documents(spark, tables_dir, "doc_id", "text"), seed=7, rate=100, suffix_first=50)
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal size."""
    placed = assign_shards(_documents(spark, tables_dir, "doc_id", "text"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the ten terms that set each apart most."""
    return compare_sources(_documents(spark, tables_dir, "text", "lang", "source"), least_docs=10, top=10)
