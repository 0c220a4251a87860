"""Vectorised words, hashes and shingles of Arrow text batches.

Words are runs of characters other than the six ASCII white-space characters.
All functions work on whole columns of a batch, so a task's Python time does
not grow with a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a run of texts: text i has codes[starts[i]:starts[i + 1]]."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    @property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each vocabulary entry, the same in every task."""
        return hash_strings(self.vocabulary)


def hash_strings(values: pa.Array) -> np.ndarray:
    strings = values.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, strings), np.uint64, len(strings))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about `limit` bytes of text, so that memory doesn't follow the batch size."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
        for start, end in zip(cuts, cuts[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)


def split_words(texts: pa.Array, fold_case: bool = True) -> Words:
    """The words of each text (null: none), A-Z in lower case if `fold_case`."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if fold_case else texts)
    flat = lists.flatten()
    full = pc.greater(pc.binary_length(flat), 0)
    offsets = np.asarray(lists.offsets, np.int64)
    offsets = offsets - offsets[0]
    seen = np.concatenate([[0], np.cumsum(full.to_numpy(zero_copy_only=False), dtype=np.int64)])
    coded = flat.filter(full).dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), seen[offsets], coded.dictionary)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: nearby inputs get unrelated outputs."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def window_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each run of `width` words that lies in one text, and its first word's position."""
    n = len(hashes)
    if n < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sums = np.zeros(n - width + 1, np.uint64)
    for j in range(width):
        sums = sums * MIX + hashes[j : n - width + 1 + j]
    inside = np.ones(n, bool)
    for j in range(1, width):
        ends = starts[1:] - j
        inside[ends[ends >= starts[:-1]]] = False
    at = np.flatnonzero(inside[: n - width + 1])
    return mix(sums[at]), at


def shingles(hashes: np.ndarray, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and their texts; a text with fewer than `width` words is one shingle."""
    found, at = window_hashes(hashes, starts, width)
    owner = np.searchsorted(starts, at, side="right") - 1 if len(at) else at
    counts = np.diff(starts)
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = np.zeros(len(short), np.uint64)
    for j in range(width - 1):
        has = counts[short] > j
        word = hashes[np.where(has, starts[short] + j, 0)] if len(hashes) else whole
        whole = np.where(has, whole * MIX + word, whole)
    return np.concatenate([found, mix(whole + counts[short].astype(np.uint64))]), np.concatenate([owner, short])


def distinct_by_text(values: np.ndarray, owner: np.ndarray, n_texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text by their leading 64 - b bits (b bits number the texts of a slice), and range starts."""
    bits = np.uint64(max(1, int(n_texts).bit_length()))
    keys = np.sort((owner.astype(np.uint64) << (np.uint64(64) - bits)) | (values >> bits))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    texts = (keys >> (np.uint64(64) - bits)).astype(np.int64)
    return keys << bits, np.searchsorted(texts, np.arange(n_texts + 1))
