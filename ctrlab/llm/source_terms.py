"""How the sources of a language differ: pairs of sources, and the terms that set each apart.

Every group of documents with the same language and source gives each term of the language a
share, in billionths, from its count there.  Two shares p and q differ by
floor((p - q)**2 / (p + q)).  Added up over all terms that compares two sources; term by term,
against the whole language, it shows what a source is about.

The terms of a source are ranked without sorting them all.  A term that is more frequent in the
source, less frequent in the language and earlier in UTF-8 order than another always comes first.
So tasks keep only terms that fewer than k others dominate (the skyband), these are merged, and
what is left is ranked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ctrlab.llm.tables import stored
from ctrlab.llm.text import slices

#: Everything between terms: ASCII other than letters.
BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SHARES = 1_000_000_000
#: Terms compared with a skyband at once.
_BLOCK = 2048


def _groups(docs: DataFrame, text: str, lang: str, source: str) -> DataFrame:
    """``docs`` as (text, lang, source); missing values count as empty."""
    return docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(to)
                         for name, to in ((text, "text"), (lang, "lang"), (source, "source"))))


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): how often a term occurs and in how many documents.

    A-Z are lower-cased.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                split = pc.split_pattern_regex(part.column("text"), BETWEEN_TERMS)
                row = pc.list_parent_indices(split).to_numpy()
                found = pc.ascii_lower(pc.list_flatten(split)).dictionary_encode()
                size = len(found.dictionary)
                in_doc, times = np.unique(row * size + found.indices.to_numpy(), return_counts=True)
                names = list(zip(part.column("lang").to_pylist(), part.column("source").to_pylist()))
                number = {name: k for k, name in enumerate(dict.fromkeys(names))}
                group = np.array([number[name] for name in names], np.int64)[in_doc // size]
                keys, inverse, n_docs = np.unique(group * size + in_doc % size, return_inverse=True, return_counts=True)
                langs, sources = (pa.array(column, pa.string()).take(pa.array(keys // size)) for column in zip(*number))
                term = found.dictionary.take(pa.array(keys % size))
                n = np.bincount(inverse, times, len(keys)).astype(np.int64)
                # A text that begins or ends between terms has an empty part there.
                yield pa.RecordBatch.from_arrays(
                    [langs, sources, term, pa.array(n), pa.array(n_docs)],
                    names=["lang", "source", "term", "n", "docs"]).filter(pc.not_equal(term, ""))

    return (docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def share(count: Column, total: Column, n_terms: Column) -> Column:
    """Billionths of ``total`` that a term with this count gets, smoothed, rounded down, plus 1.

    Decimals keep it exact for any count.
    """
    whole = (count + 2).cast("decimal(19,0)") * F.lit(SHARES).cast("decimal(10,0)")
    parts = (total + 2 * n_terms).cast("decimal(19,0)")
    return 1 + F.call_function("div", whole, parts)


def difference(p: Column, q: Column) -> Column:
    """floor((p - q)**2 / (p + q)) of two shares; the square stays below 2**63."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def _dominated_less(n: np.ndarray, lang_n: np.ndarray, order: np.ndarray, k: int) -> np.ndarray:
    """Positions of the terms that fewer than ``k`` others dominate.

    Terms that dominate another one stand before it when sorted by all three measures.  Whether k
    terms dominate it shows from those kept so far alone.
    """
    rank = np.lexsort((order, lang_n, -n))
    kept = np.zeros(0, np.int64)
    for begin in range(0, len(rank), _BLOCK):
        block = rank[begin:begin + _BLOCK]
        before = ((lang_n[kept] <= lang_n[block, None]) & (order[kept] < order[block, None])).sum(1)
        block = block[before < k]
        among = ((lang_n[block] <= lang_n[block, None]) & (order[block] < order[block, None]))
        # Only earlier terms of the block count; dropped ones never decide, as k kept ones stand in for them.
        before = before[before < k] + np.tril(among, -1).sum(1)
        kept = np.concatenate([kept, block[before < k]])
    return kept


def skybands(terms: DataFrame, k: int) -> DataFrame:
    """Of rows (lang, source, term, n, lang_n), each partition's skyband for every group.

    A task holds the skybands found so far and one batch of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if kept is None else pa.concat_tables([kept, table])
            groups = pc.rank(table.column("lang"), tiebreaker="dense").to_numpy().astype(np.int64) * len(table)
            groups += pc.rank(table.column("source"), tiebreaker="dense").to_numpy().astype(np.int64)
            order = pc.rank(table.column("term"), tiebreaker="dense").to_numpy().astype(np.int64)
            n, lang_n = table.column("n").to_numpy(), table.column("lang_n").to_numpy()
            by_group = np.argsort(groups, kind="stable")
            bounds = np.flatnonzero(np.diff(groups[by_group])) + 1
            chosen = [rows[_dominated_less(n[rows], lang_n[rows], order[rows], k)] for rows in np.split(by_group, bounds)]
            kept = table.take(pa.array(np.concatenate(chosen)))
        if kept is not None:
            yield from kept.combine_chunks().to_batches()

    return terms.mapInArrow(run, terms.schema)


def pair_sums(shares: DataFrame) -> DataFrame:
    """From rows (lang, shares), one per term: (lang, one, other, value) for places one < other.

    Tasks add up the differences of all pairs over their terms, so what they pass on does not
    depend on how many terms there are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.column("shares").filter(pc.equal(langs.indices, code))
                p = rows.flatten().to_numpy().reshape(len(rows), -1)
                total = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
                for k in range(p.shape[1] - 1):
                    one, others = p[:, k:k + 1], p[:, k + 1:]
                    total[k, k + 1:] += ((one - others) ** 2 // (one + others)).sum(0)
        for lang, total in sums.items():
            one, other = np.triu_indices(len(total), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(one), pa.string()), pa.array(one, pa.int32()), pa.array(other, pa.int32()),
                 pa.array(total[one, other])], names=["lang", "one", "other", "value"])

    return (shares.mapInArrow(run, "lang string, one int, other int, value long")
            .groupBy("lang", "one", "other").agg(F.sum("value").alias("value")))


def compare_sources(docs: DataFrame, least_docs: int = 10, top: int = 10, text: str = "text", lang: str = "lang",
                    source: str = "source") -> DataFrame:
    """How each source differs within its language: (lang, source, part, item, value, rank).

    Part ``pair`` compares it with every other source; part ``term`` names the ``top`` terms that
    it uses more than its language does.  A language's terms are those in at least ``least_docs``
    of its documents.  Missing texts, languages and sources count as empty; repeated rows count
    as often as they occur; an empty table gives no rows.  Work and result of part ``pair`` grow
    with the square of a language's number of sources.
    """
    docs = _groups(docs, text, lang, source)
    terms = stored(count_terms(docs).groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"),
        F.collect_list(F.struct("source", "n")).alias("counts")).where(F.col("docs") >= least_docs).drop("docs"))
    in_source = terms.select("lang", "term", "lang_n", F.inline("counts")).select("lang", "source", "term", "n", "lang_n")

    totals = in_source.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"),
                                       F.array_sort(F.collect_list(F.struct("source", "total"))).alias("sources"))
    langs = stored(langs.join(terms.groupBy("lang").agg(F.count("*").alias("n_terms")), "lang", "left")
                   .fillna(0, ["n_terms"]))
    return _term_part(in_source, langs, top).unionByName(_pair_part(terms, langs))


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _term_part(in_source: DataFrame, langs: DataFrame, top: int) -> DataFrame:
    band = skybands(skybands(in_source, top).repartition("lang", "source"), top)
    groups = langs.select("lang", "lang_total", "n_terms", F.inline("sources"))
    shares = band.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        share(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("q")).where("p > q")
    return _ranked(shares.select("lang", "source", "part", "item", difference(F.col("p"), F.col("q")).alias("value"))
                   ).where(F.col("rank") <= top)


def _pair_part(terms: DataFrame, langs: DataFrame) -> DataFrame:
    found = F.map_from_entries("counts")
    shares = terms.join(langs, "lang").select("lang", F.transform("sources", lambda group: share(
        F.coalesce(F.try_element_at(found, group["source"]), F.lit(0)), group["total"], F.col("n_terms"))).alias("shares"))
    sums = pair_sums(shares)
    both = sums.select("lang", "one", "other", "value").unionByName(
        sums.select("lang", F.col("other").alias("one"), F.col("one").alias("other"), "value"))
    # A language without terms has pairs, too.
    one = langs.select("lang", "sources", F.posexplode("sources").alias("one", "_one"))
    pairs = one.select("lang", "one", F.col("_one.source").alias("source"), F.posexplode("sources").alias("other", "_other"))
    return _ranked(pairs.where("one != other").join(both, ["lang", "one", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), F.col("_other.source").alias("item"),
        F.coalesce("value", F.lit(0)).alias("value")))
