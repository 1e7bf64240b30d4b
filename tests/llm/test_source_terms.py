"""Differences between sources, against plain counting."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ctrlab.llm import queries
from ctrlab.llm.source_terms import _dominated_less, compare_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_version(rows, least_docs, top):
    """Rows (lang, source, part, item, value, rank) for rows (text, lang, source)."""
    counts, in_docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        sources[lang].add(source)
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), word) for word in TERM.findall(text or "")]
        counts[lang, source].update(words)
        in_docs[lang].update(set(words))
    made = []
    for lang, names in sources.items():
        terms = [term for term, n in in_docs[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[term] for term in terms)
            return {term: 1 + 10**9 * (count[term] + 2) // (total + 2 * len(terms)) for term in terms}

        def differ(p, q):
            return (p - q) ** 2 // (p + q)

        whole = shares(sum((counts[lang, name] for name in names), Counter()))
        of = {name: shares(counts[lang, name]) for name in names}
        for name in names:
            pairs = [(sum(differ(of[name][term], of[other][term]) for term in terms), other) for other in names - {name}]
            own = [(differ(of[name][term], whole[term]), term) for term in terms
                   if counts[lang, name][term] and of[name][term] > whole[term]]
            for part, found, most in (("pair", pairs, None), ("term", own, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                made += [(lang, name, part, item, value, k + 1) for k, (value, item) in enumerate(ranked)]
    return sorted(made)


@pytest.fixture(scope="module")
def rows():
    # Invented texts: sources prefer different words; some groups have no terms at all.
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 4))) for _ in range(300)] + ["\U0001F600", "�", "Zed"]
    made = [(None, None, None), ("", "aa", None), ("12 3!", "aa", "s9"), ("a b", "zz", "s1"), ("a", "zz", "s2")]
    for k in range(400):
        lang, source = rng.choice(["aa", "bb", None]), rng.choice(["s1", "s2", "s3", None])
        favourites = words[:40] if source == "s1" else words[30:]
        made.append((rng.choice([" ", "-", "\n"]).join(rng.choices(favourites, k=rng.randint(0, 60))), lang, source))
    return made + made[20:25]


def test_same_rows_as_plain_counting(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(4)
    assert sorted(map(tuple, compare_sources(docs, least_docs=10, top=10).collect())) == plain_version(rows, 10, 10)
    assert compare_sources(docs.limit(0)).count() == 0


def test_skyband_keeps_terms_with_few_dominators():
    rng = np.random.default_rng(4)
    n, lang_n, order = rng.integers(1, 40, 5000), rng.integers(1, 60, 5000), rng.permutation(5000)
    dominators = [int(((n >= a) & (lang_n <= b) & (order < c)).sum()) for a, b, c in zip(n, lang_n, order)]
    assert sorted(_dominated_less(n, lang_n, order, 7)) == [k for k, times in enumerate(dominators) if times < 7]


def test_ready_query(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("text", "lang", "source").collect()
    assert sorted(map(tuple, queries.source_differences(spark, small_dir).collect())) == plain_version(docs, 10, 10)
