"""Token counts: greedy longest-match word pieces, counted in linear time.

The vocabulary becomes a trie.  Each node has a failure link, the node at which matching goes
on when no edge fits, and the number of pieces that are complete by then.  A text is counted by
following edges and links; the pieces themselves are never built.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from ctrlab.llm.text import Words, with_text_columns


def read_vocabulary(path: str, word_end: str = "</w>") -> list[bytes]:
    """Pieces of a byte-level tokenizer file, without their marks for the end of a word."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    # Byte-level vocabularies write a byte that has no printable character as one from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in byte_of.values())}
    pieces = {piece.removesuffix(word_end) for piece in vocabulary}
    return sorted(bytes(byte_of[c] for c in piece) for piece in pieces if piece and all(c in byte_of for c in piece))


@dataclass(frozen=True)
class PieceAutomaton:
    """Sorted (node, byte) edges with their targets; link and completed pieces of each node."""

    edges: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    pops: np.ndarray

    @classmethod
    def build(cls, vocabulary: Iterable[bytes]) -> PieceAutomaton:
        """Every single byte counts as a piece, so that every word can be cut."""
        children: list[dict[int, int]] = [{}]
        whole = [False]
        for piece in {*vocabulary, *(bytes([b]) for b in range(256))} - {b""}:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    whole.append(False)
                node = children[node][byte]
            whole[node] = True
        link, pops = np.zeros(len(children), np.int64), np.zeros(len(children), np.int64)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in children[parent].items():
                waiting.append(node)
                if whole[node]:
                    pops[node] = 1
                    continue
                at, done = link[parent], pops[parent]
                while byte not in children[at]:
                    done += pops[at]
                    at = link[at]
                link[node], pops[node] = children[at][byte], done
        edges = np.array([(node << 8) + byte for node, own in enumerate(children) for byte in own])
        targets = np.array([target for own in children for target in own.values()])
        order = np.argsort(edges)
        return cls(edges[order], targets[order], link, pops)

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Number of pieces of each byte span, all spans advancing together."""
        order = np.argsort(starts - ends, kind="stable")
        starts, lengths = starts[order], (ends - starts)[order]
        node, total = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        for place in range(int(lengths[0]) if len(lengths) else 0):
            active = np.searchsorted(-lengths, -place, side="left")
            byte = data[starts[:active] + place].astype(np.int64)
            left = np.arange(active)
            while len(left):
                edge = (node[left] << 8) + byte[left]
                at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
                fits = self.edges[at] == edge
                node[left[fits]] = self.targets[at[fits]]
                left = left[~fits]
                total[left] += self.pops[node[left]]
                node[left] = self.link[node[left]]
        while node.any():
            total += self.pops[node]
            node = self.link[node]
        counts = np.empty_like(total)
        counts[order] = total
        return counts


def count_word_pieces(docs: DataFrame, vocabulary: Iterable[bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` of each whole text.

    Words stand between ASCII white space and are matched with A-Z lower-cased.  A missing or
    empty text has no tokens.  Equal words of a batch are counted once.
    """
    automaton = docs.sparkSession.sparkContext.broadcast(PieceAutomaton.build(vocabulary))

    def compute(part: pa.RecordBatch) -> list:
        words = Words(part.column(text), lower=True)
        _, which, inverse = np.unique(words.hashes(), return_index=True, return_inverse=True)
        pieces = automaton.value.count(words.data, words.starts[which], words.ends[which])
        tokens = np.bincount(words.row, pieces[inverse], words.rows).astype(np.int64)
        return [words.per_row(words.row), tokens]

    return with_text_columns(docs, text, [StructField("n_words", LongType()), StructField("n_tokens", LongType())], compute)
