"""License scans: find known license notices anywhere in a text.

Every text is read in overlapping windows of eight words.  The MinHash values of a window's word
pairs look up notices in a table, each value a band of its own: a notice of five words shares at
least four of the seven pairs of some window, so all 16 bands miss it once in 700,000 times, and
a longer one is found surely.  The word pairs of the notice must then stand in the text around
that window.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ctrlab.llm.text import Words, mix, slices

def _gnu_notices(kind: str, short: str, version: str, date: str) -> tuple[str, ...]:
    """Usual wordings of a GNU license: its title, the standard file header and short references."""
    name = f"GNU {kind}General Public License"
    return (
        f"{name} Version {version}, {date}",
        f"the {name} as published by the Free Software Foundation, either version {version} of the License",
        f"the {name} as published by the Free Software Foundation, version {version} of the License",
        f"the {name} as published by the Free Software Foundation, version {version}.",
        f"the {name} version {version} as published by the Free Software Foundation",
        f"licensed under the {name}, version {version}",
        f"{name} {short}",
    )


#: Notices by SPDX identifier or expression.  Of a notice with up to 20 different word pairs every
#: pair must be there, so those that tell versions and relatives apart are kept that short.
NOTICES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0", "Apache License Version 2.0, January 2004"),
    "GPL-3.0": _gnu_notices("", "v3.0", "3", "29 June 2007"),
    "GPL-2.0": _gnu_notices("", "v2.0", "2", "June 1991"),
    "LGPL-3.0": _gnu_notices("Lesser ", "v3.0", "3", "29 June 2007"),
    "LGPL-2.1": _gnu_notices("Lesser ", "v2.1", "2.1", "February 1999"),
    "AGPL-3.0": _gnu_notices("Affero ", "v3.0", "3", "19 November 2007"),
    # Both begin alike; this stands only where neither of them can be told.
    "BSD-2-Clause OR BSD-3-Clause": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "BSD-2-Clause": (
        "other materials provided with the distribution. This software is provided by the",
        "Licensed under the BSD 2-Clause License",
    ),
    "BSD-3-Clause": (
        "contributors may be used to endorse or promote products derived from this software without specific prior "
        "written permission",
        "Licensed under the BSD 3-Clause License",
    ),
    "ISC": (
        "with or without fee is hereby granted, provided that the above copyright notice and this permission notice "
        "appear in all copies",
    ),
    "0BSD": ("for any purpose with or without fee is hereby granted. The software is provided as is",),
    "Unlicense": ("This is free and unencumbered software released into the public domain",),
    "CC0-1.0": (
        "waived all copyright and related or neighboring rights to",
        "CC0 1.0 Universal Public Domain Dedication",
        "Creative Commons Legal Code CC0 1.0 Universal",
    ),
    "MPL-2.0": ("subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    "EPL-2.0": ("under the terms of the Eclipse Public License 2.0", "under the terms of the Eclipse Public License v. 2.0",
                "Eclipse Public License - v 2.0"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "Zlib": ("In no event will the authors be held liable for any damages arising from the use of this software",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
}
WINDOW, STEP, BANDS = 8, 4, 16
LEAST_WORDS = 5
#: Share of a notice's word pairs that must be there.
CONTAINMENT = 0.95


def _min_hashes(pairs: np.ndarray, starts: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each band, the least hash of ``width`` word pairs from each start."""
    for band in range(BANDS):
        hashed = mix(pairs + np.uint64((band + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        least = hashed[starts]
        for k in range(1, width):
            least = np.minimum(least, hashed[np.minimum(starts + k, len(hashed) - 1)])
        yield least


class NoticeIndex:
    """Word pairs of each notice and, for each band, the notices by MinHash value."""

    def __init__(self, notices: Mapping[str, Sequence[str]]):
        named = [(name, text) for name, texts in notices.items() for text in texts]
        self.names = [name for name, _ in named]
        self.pairs: list[np.ndarray] = []
        values: list[list[np.ndarray]] = [[] for _ in range(BANDS)]
        owners = []
        for k, (_, text) in enumerate(named):
            words = Words(pa.array([text]), plain=True)
            if len(words.starts) < LEAST_WORDS:
                raise ValueError(f"a notice takes at least {LEAST_WORDS} words: {text!r}")
            pairs, _ = words.windows(words.hashes(), 2)
            self.pairs.append(np.unique(pairs))
            starts = np.arange(max(1, len(pairs) - WINDOW + 2))
            owners.append(np.full(len(starts), k))
            for band, least in enumerate(_min_hashes(pairs, starts, WINDOW - 1)):
                values[band].append(least)
        owner = np.concatenate(owners)
        self.bands = []
        for band in values:
            value = np.concatenate(band)
            order = np.argsort(value, kind="stable")
            self.bands.append((value[order], owner[order]))

    def find(self, texts: pa.Array) -> list[tuple[int, str, float, int]]:
        """(text, license, containment, word at which the window starts), the first of each kind."""
        words = Words(texts, plain=True)
        hashes = words.hashes()
        pairs, first = words.windows(hashes, 2)
        if not len(pairs):
            return []
        row = words.row[first]
        count = np.bincount(row, minlength=words.rows)
        begin = np.cumsum(count) - count
        starts = np.flatnonzero((np.arange(len(pairs)) - begin[row]) % STEP == 0)
        hits = set()
        for (values, owner), least in zip(self.bands, _min_hashes(pairs, starts, WINDOW - 1)):
            low, high = (np.searchsorted(values, least, side=side) for side in ("left", "right"))
            for at in np.flatnonzero(high > low):
                hits.update((int(starts[at]), int(k)) for k in owner[low[at]:high[at]])
        found: dict[tuple[int, str], tuple[float, int]] = {}
        for at, notice in sorted(hits):
            wanted, text = self.pairs[notice], int(row[at])
            reach = len(wanted) + WINDOW
            around = pairs[max(begin[text], at - reach):min(begin[text] + count[text], at + reach)]
            share = float(np.isin(wanted, around).mean())
            key = (text, self.names[notice])
            if share >= CONTAINMENT and key not in found:
                found[key] = (share, at - int(begin[text]))
        return [(text, name, *rest) for (text, name), rest in found.items()
                if " OR " not in name or not any((text, one) in found for one in name.split(" OR "))]


def scan_licenses(docs: DataFrame, notices: Mapping[str, Sequence[str]] = NOTICES, doc_id: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row for each document and license found in it: (id, license, containment, position).

    Case and ASCII punctuation do not matter; ``position`` counts words so read.  Texts without
    a notice, and missing ones, have no rows; a repeated row has its findings again.
    """
    index = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices))
    schema = StructType([StructField(doc_id, docs.schema[doc_id].dataType), StructField("license", StringType()),
                         StructField("containment", DoubleType()), StructField("position", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = index.value.find(part.column(text))
                if found:
                    row, name, share, position = map(list, zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [part.column(doc_id).take(pa.array(row)), pa.array(name), pa.array(share), pa.array(position)],
                        names=schema.names)

    return docs.select(doc_id, text).mapInArrow(run, schema)
