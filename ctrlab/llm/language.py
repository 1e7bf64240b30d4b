"""Language identification: multinomial naive Bayes over hashed character n-grams.

The features of a text are the 1- to 4-grams of the bytes of its lower-cased words, ends of
words included, hashed to a fixed number of columns.  Spark counts them per language over every
training document; the matrix of log probabilities has one row per language and is broadcast.
A batch is scored word by word: each distinct word once, then summed per text.

A language column that holds many values, such as one with stray entries, gives several matrices
of bounded size.  Texts are scored with one after another and keep the best language so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField

from ctrlab.llm.tables import stored
from ctrlab.llm.text import Words, mix, slices, with_text_columns

UNDETERMINED = "und"
BUCKETS = 1 << 15
LONGEST_NGRAM = 4
#: Languages in one matrix, which bounds what is broadcast at once to 64 MB.
LANGUAGES_A_BLOCK = 250
SMOOTHING = 0.1


def _word_features(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of the chosen words, and the word that each belongs to."""
    lengths = words.ends[which] - words.starts[which] + 2
    owner = np.repeat(np.arange(len(which)), lengths)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = np.clip(words.starts[which][owner] + place - 1, 0, max(0, len(words.data) - 1))
    edge = (place == 0) | (place == lengths[owner] - 1)
    symbol = np.where(edge, 32, words.data[at]).astype(np.uint64)
    features, owners, code = [], [], np.zeros(len(symbol), np.uint64)
    for size in range(1, LONGEST_NGRAM + 1):
        back = size - 1
        earlier = np.zeros_like(symbol)
        earlier[back:] = symbol[:len(symbol) - back]
        code = code | (earlier << np.uint64(8 * back))
        full = place >= back
        hashed = mix(code[full] + np.uint64(size << 40)) % np.uint64(BUCKETS)
        features.append(hashed.astype(np.int64))
        owners.append(owner[full])
    return np.concatenate(features), np.concatenate(owners)


def count_features(docs: DataFrame, languages: list[str], text: str, lang: str) -> DataFrame:
    """Occurrences of each feature in each language: (language index, bucket, n)."""
    index = {name: k for k, name in enumerate(languages)}

    def counted(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for k, row in counts.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({
                "language": np.full(len(seen), k), "bucket": seen, "n": row[seen].astype(np.int64)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch, text):
                of_row = np.array([index[x] for x in part.column(lang).to_pylist()])
                words = Words(part.column(text), lower=True)
                key = words.hashes() + of_row[words.row].astype(np.uint64)
                _, which, times = np.unique(key, return_index=True, return_counts=True)
                features, owner = _word_features(words, which)
                label = of_row[words.row[which]][owner]
                for k in np.unique(of_row):
                    if k not in counts and len(counts) == LANGUAGES_A_BLOCK:
                        yield from counted(counts)
                        counts.clear()
                    mine = label == k
                    counts[k] = counts.get(k, 0) + np.bincount(
                        features[mine], times[owner][mine], BUCKETS)
        yield from counted(counts)

    return (docs.select(text, lang).mapInArrow(run, "language long, bucket long, n long")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n")))


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> tuple[list[str], list[Broadcast]]:
    """Learned language values, in order, and the log probability of each feature in each.

    The probabilities come in blocks of ``LANGUAGES_A_BLOCK`` languages.  Rows without a text or a
    language teach nothing.
    """
    docs = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    languages = sorted(row[0] for row in docs.select(lang).distinct().collect())
    table = stored(count_features(docs, languages, text, lang))
    blocks = []
    for first in range(0, len(languages), LANGUAGES_A_BLOCK):
        counts = np.full((min(LANGUAGES_A_BLOCK, len(languages) - first), BUCKETS), SMOOTHING)
        seen = table.where(F.col("language").between(first, first + len(counts) - 1)).toArrow()
        counts[seen.column("language").to_numpy() - first, seen.column("bucket").to_numpy()] += seen.column("n").to_numpy()
        blocks.append(docs.sparkSession.sparkContext.broadcast(np.log(counts / counts.sum(1, keepdims=True))))
    return languages, blocks


def _has_letter(words: Words, texts: pa.Array) -> np.ndarray:
    small = words.data | 32
    found = words.bytes_per_row((small >= 97) & (small <= 122)) > 0
    for k in np.flatnonzero(~found):
        found[k] = any(map(str.isalpha, texts[k].as_py() or ""))
    return found


def _judge(docs: DataFrame, text: str, languages: list[str], log_p: Broadcast, judged: bool) -> DataFrame:
    """``docs`` with the likeliest language so far as ``lang_pred``.

    ``score`` holds its log likelihood, and the likelihood of all languages so far as a multiple of
    it.  With ``judged`` the rows have both columns from languages that come before these.
    """
    names = np.array(languages, dtype=object)

    def compute(part: pa.RecordBatch) -> list:
        words = Words(part.column(text), lower=True)
        _, which, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        features, owner = _word_features(words, which)
        total = np.empty((len(names), words.rows))
        for k, row in enumerate(log_p.value):
            by_word = np.bincount(owner, row[features], len(which))
            total[k] = np.bincount(words.row, by_word[inverse], words.rows)
        best, name = total.max(0), names[total.argmax(0)]
        share = np.exp(total - best).sum(0)
        if judged:
            earlier, earlier_share = np.array(part.column("score").to_pylist()).reshape(-1, 2).T
            name = np.where(best > earlier, name, part.column("lang_pred").to_numpy(zero_copy_only=False))
            top = np.maximum(best, earlier)
            best, share = top, share * np.exp(best - top) + earlier_share * np.exp(earlier - top)
        known = _has_letter(words, part.column(text))
        return [pa.array(np.where(known, name, UNDETERMINED), pa.string()),
                pa.array(list(np.stack([best, np.where(known, share, np.inf)], 1)), pa.list_(pa.float64()))]

    added = [StructField("lang_pred", StringType()), StructField("score", ArrayType(DoubleType()))]
    return with_text_columns(docs, text, added, compute)


def identify_language(docs: DataFrame, languages: list[str], blocks: list[Broadcast],
                      text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the posterior probability of that language.

    All languages are equally likely beforehand; of equally likely ones the first by code
    point is predicted.  A text that is missing or has no letter is ``und`` with score 0, and
    so is every text if no language was learned.
    """
    if not blocks:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    for k, log_p in enumerate(blocks):
        # Stored between blocks, so that a task holds one matrix at a time.
        docs = _judge(stored(docs) if k else docs, text,
                      languages[k * LANGUAGES_A_BLOCK:(k + 1) * LANGUAGES_A_BLOCK], log_p, judged=k > 0)
    return docs.withColumn("score", 1 / F.col("score")[1])
