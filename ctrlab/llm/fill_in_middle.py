"""Fill-in-the-middle texts: prefix and suffix first, the middle last.

A text is cut into lines, and two line numbers drawn from a hash of the document's id bound its
middle.  An indexable skip list over the lines finds where both cuts lie: the nodes of its lanes
carry how many lines and how many code points they pass, so walking down the lanes by the first
width adds up the second.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ctrlab.llm.text import slices

#: Stand before the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
#: A node of a lane passes as much as this many of the lane below.
STRIDE = 8
_LINE_END = re.compile("\n")


class SkipList:
    """Lines in order, with lanes that pass many of them at once."""

    def __init__(self, chars: np.ndarray):
        """``chars``: code points of each line."""
        self.lanes = [(np.ones(len(chars), np.int64), chars)]
        while len(chars) > STRIDE:
            first = np.arange(0, len(chars), STRIDE)
            lines, chars = (np.add.reduceat(widths, first) for widths in self.lanes[-1])
            self.lanes.append((lines, chars))

    def chars_before(self, rank: int) -> int:
        """Code points of the first ``rank`` lines."""
        node = passed = place = 0
        for lines, chars in reversed(self.lanes):
            while node < len(lines) and passed + lines[node] <= rank:
                passed += int(lines[node])
                place += int(chars[node])
                node += 1
            node *= STRIDE
        return place


def line_lengths(text: str) -> np.ndarray:
    """Code points of each line, its line end included; the last line may have none."""
    ends = [0, *(found.end() for found in _LINE_END.finditer(text))]
    if ends[-1] < len(text):
        ends.append(len(text))
    return np.diff(np.array(ends, np.int64))


def _rearranged(text: str, draws: tuple[int, ...], rate: int, suffix_first: int,
                markers: tuple[str, str, str]) -> tuple[int, str, int | None, int | None, str]:
    lengths = line_lengths(text)
    n = len(lengths)
    if not text or draws[2] % 100 >= rate or any(marker in text for marker in markers):
        return n, "plain", None, None, text
    lines = SkipList(lengths)
    begin, end = (lines.chars_before(cut) for cut in sorted(draw % (n + 1) for draw in draws[:2]))
    prefix, suffix = markers[0] + text[:begin], markers[1] + text[end:]
    form, start = ("spm", suffix + prefix) if draws[3] % 100 < suffix_first else ("psm", prefix + suffix)
    return n, form, begin, end - begin, start + markers[2] + text[begin:end]


def _check_markers(markers: tuple[str, str, str]) -> None:
    """Markers that run into each other would make a text impossible to take apart."""
    for one, other in product(markers, repeat=2):
        longest = min(len(one), len(other)) - (one == other)
        if not one or any(one.endswith(other[:k]) for k in range(1, longest + 1)) or (one != other and one in other):
            raise ValueError(f"markers overlap: {markers}")
    if len(set(markers)) < 3:
        raise ValueError(f"markers repeat: {markers}")


def fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 7, rate: int = 100,
                   suffix_first: int = 50, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """Every text in its new order: (id, n_lines, form, prefix_chars, middle_chars, output).

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of these with the suffix
    before the prefix (form ``spm``, else ``psm``).  The others, texts that hold a marker and empty
    ones stay as they are (``plain``, without the two lengths).  A missing text counts as empty.
    Everything follows from seed and id, so equal rows get equal results; rows without an id share
    their draws.  Other columns are not returned.
    """
    _check_markers(markers)
    fields = [StructField("id", docs.schema[doc_id].dataType), StructField("n_lines", LongType()),
              StructField("form", StringType()), StructField("prefix_chars", LongType()),
              StructField("middle_chars", LongType()), StructField("output", StringType())]
    arrow = to_arrow_schema(StructType(fields))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                made = []
                for key, value in zip(part.column("key").to_pylist(), part.column("text").to_pylist()):
                    draws = struct.unpack(">4I", hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16])
                    made.append(_rearranged(value or "", draws, rate, suffix_first, markers))
                columns = [pa.array(values, field.type) for values, field in zip(zip(*made), list(arrow)[1:])]
                yield pa.RecordBatch.from_arrays([part.column("id"), *columns], schema=arrow)

    key = F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("key")
    rows = docs.select(F.col(doc_id).alias("id"), key, F.col(text).alias("text"))
    return rows.mapInArrow(run, StructType(fields)).withColumnRenamed("id", doc_id)


def original_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    part = F.split(output, "|".join(f"\\Q{marker}\\E" for marker in markers), -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
