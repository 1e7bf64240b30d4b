"""Exact deduplication with a two-pass Bloom filter.

Most documents have no copy, so they need not move.  Each text's digest sets one bit of a
filter, and a bit that two rows set marks both as possibly repeated.  A second filter with
another hash, over those rows alone, clears nearly all that only met by chance.  The rows still
marked are shuffled and compared by their whole digest; all others pass straight through.

The filters take a byte or two for each document.  Beyond ``MOST_BITS`` they stop growing, which
bounds what is broadcast: more rows are then compared by digest, and the result is the same.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ctrlab.llm.tables import stored, with_plain_names

BITS_PER_DOCUMENT = 16
#: 512 MB, enough for 270 million documents at the full number of bits each.
MOST_BITS = 1 << 32


def normalized_digest(text: str) -> Column:
    """SHA-256 (hex) of a text with A-Z lower-cased; a missing text counts as empty."""
    value = F.coalesce(F.col(text), F.lit(""))
    # For pure ASCII the quicker general lower() does the same.
    ascii_only = F.length(value) == F.octet_length(value)
    return F.sha2(F.when(ascii_only, F.lower(value)).otherwise(
        F.translate(value, ascii_uppercase, ascii_lowercase)).cast("binary"), 256)


def _place(key: str, turn: int, bits: int) -> Column:
    """The row's bit in the filter of this turn, from 1 on."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(turn)), F.lit(bits)) + 1


def _marked(rows: DataFrame, key: str, turn: int, bits: int, shared: DataFrame) -> DataFrame:
    """``rows`` with ``_maybe``: whether the row's bit is among the shared ones."""
    place = _place(key, turn, bits)
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col("_bitmap"), (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    on = F.floor(byte / F.pow(F.lit(2), at % 8)) % 2 == 1
    return (rows.join(F.broadcast(shared), F.bitmap_bucket_number(place) == F.col("_bucket"), "left")
            .withColumn("_maybe", F.coalesce(on, F.lit(False))).drop("_bucket", "_bitmap"))


def repeat_filters(keys: DataFrame, key: str) -> list[tuple[int, int, DataFrame]]:
    """Two filters of the bits that several rows of ``keys`` set: (turn, bits, bitmaps)."""
    bits = min(MOST_BITS, 1 << max(15, (BITS_PER_DOCUMENT * keys.count() - 1).bit_length()))
    filters = []
    for turn in (1, 2):
        place = _place(key, turn, bits).alias("_place")
        shared = stored(keys.groupBy(place).count().where("count > 1")
                        .groupBy(F.bitmap_bucket_number("_place").alias("_bucket"))
                        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bitmap")))
        filters.append((turn, bits, shared))
        keys = _marked(keys, key, turn, bits, shared).where("_maybe").drop("_maybe")
    return filters


def possibly_repeated(rows: DataFrame, key: str, filters: list[tuple[int, int, DataFrame]]) -> DataFrame:
    """``rows`` with ``_repeated``: false only if no other row has the same key."""
    rows = rows.withColumn("_repeated", F.lit(True))
    for turn, bits, shared in filters:
        rows = _marked(rows, key, turn, bits, shared).withColumn("_repeated", F.col("_repeated") & F.col("_maybe"))
    return rows.drop("_maybe")


def mark_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: (id, keep_id, group_size, kept, text_sha256).

    Of equal texts the row with the largest id stays; a missing id counts as smallest, and of
    rows with equal ids one stays.  Texts are equal if they are after lower-casing A-Z.
    """
    digest = stored(docs.select(F.col(doc_id).alias("_id"), normalized_digest(text).alias("text_sha256"),
                                F.monotonically_increasing_id().alias("_row")))
    rows = possibly_repeated(digest, "text_sha256", repeat_filters(digest.select("text_sha256"), "text_sha256"))
    alone = rows.where(~F.col("_repeated")).select(
        F.col("_id").alias(doc_id), F.col("_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    several = rows.where("_repeated")
    groups = several.groupBy("text_sha256").agg(F.max(F.struct("_id", "_row")).alias("_keep"), F.count("*").alias("group_size"))
    return alone.unionByName(several.join(groups, "text_sha256").select(
        F.col("_id").alias(doc_id), F.col("_keep._id").alias("keep_id"), "group_size",
        (F.col("_row") == F.col("_keep._row")).alias("kept"), "text_sha256"))


def drop_exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each text, the one with the largest id.

    Of equal texts with the same id any one row stays.  Only rows that may have a copy are shuffled,
    and copies meet in partial aggregates first.
    """
    return with_plain_names(_first_of_equal, docs, doc_id=doc_id, text=text)


def _first_of_equal(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    digest = stored(docs.select(normalized_digest(text).alias("_key")))
    rows = possibly_repeated(docs.withColumn("_key", normalized_digest(text)), "_key", repeat_filters(digest, "_key"))
    whole = F.struct(*(F.col(f"`{name}`") for name in docs.columns))
    several = (rows.where("_repeated").groupBy("_key")
               .agg(F.max_by(whole, F.struct(F.col(doc_id))).alias("_doc")).select("_doc.*"))
    return rows.where(~F.col("_repeated")).select(docs.columns).unionByName(several)
