"""Token counts of greedy longest-match word pieces, in time linear in the text.

A trie of the vocabulary has a failure link for each node and the number of
pieces that are complete once a text leaves the trie there. Running a word
through it adds these numbers up; no piece is ever built.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from premium_recon.llm import words as W
from premium_recon.llm.frames import add_columns
from premium_recon.llm.vocabulary import ENGLISH, read_pieces

#: Words up to this many bytes advance together, a byte at a time; the few longer ones run alone.
TOGETHER = 512


class Automaton(NamedTuple):
    """Node 0 is the root; edges are sorted by 256 * node + byte."""

    edges: np.ndarray
    targets: np.ndarray
    failure: np.ndarray
    popped: np.ndarray
    rest: np.ndarray

    def step(self, state: np.ndarray, byte: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The states after one more byte each; pieces that this completes are added to counts."""
        state, todo = state.copy(), np.arange(len(state))
        while len(todo):
            key = state[todo] * 256 + byte[todo]
            at = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            found = self.edges[at] == key
            state[todo[found]] = self.targets[at[found]]
            todo = todo[~found]
            counts[todo] += self.popped[state[todo]]
            state[todo] = self.failure[state[todo]]
        return state

    def counts(self, vocabulary: pa.Array) -> np.ndarray:
        """Pieces of each word, led by a space."""
        words = [b" " + w for w in vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)]
        size = np.fromiter(map(len, words), np.int64, len(words))
        counts = np.zeros(len(words), np.int64)
        if (size > TOGETHER).any():
            edges = dict(zip(self.edges.tolist(), self.targets.tolist(), strict=True))
            for i in np.flatnonzero(size > TOGETHER):
                counts[i] = self.count_one(words[i], edges)
        order = np.flatnonzero(size <= TOGETHER)
        order = order[np.argsort(-size[order], kind="stable")]
        text, size = np.frombuffer(b"".join(words[i] for i in order), np.uint8), size[order]
        start, state, found = np.cumsum(size) - size, np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for j in range(int(size.max(initial=0))):
            live = int((size > j).sum())
            state[:live] = self.step(state[:live], text[start[:live] + j].astype(np.int64), part := found[:live])
            found[:live] = part
        counts[order] = found + self.rest[state]
        return counts

    def count_one(self, word: bytes, edges: dict[int, int]) -> int:
        failure, popped, state, count = self.failure.tolist(), self.popped.tolist(), 0, 0
        for byte in word:
            while (after := edges.get(state * 256 + byte)) is None:
                count += popped[state]
                state = failure[state]
            state = after
        return count + int(self.rest[state])


def build(pieces: list[bytes]) -> Automaton:
    """The automaton of a vocabulary; single bytes that it lacks are added, so every text has pieces."""
    edges, depth, ends, parent, last = {}, [0], {0: False}, [0], [0]
    for piece in [*map(bytes, zip(range(256))), *pieces]:
        node = 0
        for byte in piece:
            key = node * 256 + byte
            if key not in edges:
                edges[key] = len(depth)
                depth.append(depth[node] + 1)
                parent.append(node)
                last.append(byte)
            node = edges[key]
        ends[node] = True
    n = len(depth)
    failure, popped, rest = [0] * n, [0] * n, [0] * n
    for node in sorted(range(1, n), key=depth.__getitem__):
        if ends.get(node):
            popped[node] = 1  # the node's text is one piece, and the next one starts at the root
        else:
            state, count = failure[parent[node]], popped[parent[node]]
            while (after := edges.get(state * 256 + last[node])) is None:
                count += popped[state]
                state = failure[state]
            failure[node], popped[node] = after, count
        rest[node] = popped[node] + rest[failure[node]]
    keys = np.array(sorted(edges), np.int64)
    return Automaton(keys, np.array([edges[k] for k in keys.tolist()], np.int64), *(np.array(x, np.int64) for x in (failure, popped, rest)))


def count(texts: pa.Array, automaton) -> list[pa.Array]:
    words = W.split_words(texts, fold_case=False)
    sizes = np.append(automaton.value.counts(words.vocabulary)[words.codes], 0)
    return [pa.array(words.counts), pa.array(np.add.reduceat(sizes, words.starts[:-1]) * (words.counts > 0))]


def count_tokens(spark: SparkSession, documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Count the pieces that greedy longest match cuts each text into.

    documents: text and any other columns, which are returned with n_words and
    n_tokens. Each word is cut on its own, led by one space; other white space
    has no tokens. A null or empty text has 0. vocabulary: path of the piece
    file; bytes outside it count as one token each.
    """
    automaton = spark.sparkContext.broadcast(build(read_pieces(vocabulary, ENGLISH)))
    return add_columns(documents, "n_words long, n_tokens long", partial(count, automaton=automaton), limit=2 * W.SLICE_BYTES)
