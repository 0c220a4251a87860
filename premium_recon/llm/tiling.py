"""Benchmark passages in documents, found by greedy string tiling.

Every run of `tile` words of a benchmark item is a seed. Seeds that a document
shares are joined into matches, and the longest match that is still free is
marked again and again, so the words of an item count once however the
document orders its parts. An item whose words are covered far enough has
leaked into the document.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from premium_recon.llm import words as W

#: Characters of benchmark text that are sent to the tasks at a time.
BLOCK_CHARS = 16 << 20
FILTER_BITS = 22


class Seeds:
    """The word runs of benchmark items, searchable by hash."""

    def __init__(self, ids: list, texts: list[str], tile: int):
        words = W.split_words(pa.array(texts, pa.string()))
        self.ids, self.lengths = ids, words.counts
        hashes = words.hashes()[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
        self.by_width = {}
        short = {int(n) for n in self.lengths if 0 < n < tile}
        for width in sorted({tile} | short):
            found, at = W.window_hashes(hashes, words.starts, width)
            item = np.searchsorted(words.starts, at, side="right") - 1
            if width < tile:  # such an item is one tile as a whole
                own = self.lengths[item] == width
                found, at, item = found[own], at[own], item[own]
            order = np.argsort(found, kind="stable")
            table = np.zeros(1 << FILTER_BITS, bool)
            table[found >> np.uint64(64 - FILTER_BITS)] = True
            self.by_width[width] = found[order], item[order], (at - words.starts[item])[order], table

    def shared(self, hashes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For each width the seeds found: rows of (text, item, place in the item, place in the text)."""
        for width, (keys, items, places, table) in self.by_width.items():
            found, at = W.window_hashes(hashes, starts, width)
            likely = table[found >> np.uint64(64 - FILTER_BITS)]
            found, at = found[likely], at[likely]
            first, last = np.searchsorted(keys, found), np.searchsorted(keys, found, side="right")
            n = last - first
            which = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = np.repeat(at, n)
            text = np.searchsorted(starts, at, side="right") - 1
            yield width, np.stack([text, items[which], places[which], at - starts[text]], 1) if len(at) else np.zeros((0, 4), np.int64)


def tiles(places: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """Greedy tiling from seeds (place in the item, place in the text) of `width` words: (item start, text start, length).

    The longest free match is taken first, of equal ones the first in the item,
    then in the text. What a taken tile leaves of another match stays a match
    if it still has `width` words.
    """
    order = np.lexsort((places[:, 0], places[:, 1] - places[:, 0]))
    x, y = places[order, 0], places[order, 1]
    breaks = np.flatnonzero((np.diff(y - x) != 0) | (np.diff(x) != 1)) + 1
    first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(x)]]) - 1
    heap = [(-int(x[b] - x[a] + width), int(x[a]), int(y[a])) for a, b in zip(first, last, strict=True)]
    heapq.heapify(heap)
    in_item, in_text, chosen = set(), set(), []
    while heap:
        length, i, j = heapq.heappop(heap)
        free = [k for k in range(-length) if i + k not in in_item and j + k not in in_text]
        if len(free) == -length:
            chosen.append((i, j, -length))
            in_item.update(range(i, i - length))
            in_text.update(range(j, j - length))
            continue
        while free:
            n = next((k for k in range(1, len(free)) if free[k] != free[0] + k), len(free))
            if n >= width:
                heapq.heappush(heap, (-n, i + free[0], j + free[0]))
            free = free[n:]
    return sorted(chosen)


def find_leaks(texts: pa.Array, seeds: Seeds, coverage: float) -> list[tuple[int, int, float, list[tuple[int, int, int]]]]:
    """(text, item, share of the item's words covered, tiles) for all items covered far enough."""
    words = W.split_words(texts)
    hashes = words.hashes()[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    leaks = []
    for width, found in seeds.shared(hashes, words.starts):
        found = found[np.lexsort((found[:, 1], found[:, 0]))]
        cuts = np.flatnonzero((np.diff(found[:, :2], axis=0) != 0).any(1)) + 1
        for group in np.split(found, cuts) if len(found) else []:
            text, item = map(int, group[0, :2])
            length = int(seeds.lengths[item])
            reach = np.unique((np.unique(group[:, 2])[:, None] + np.arange(width)).ravel())
            if len(reach) < coverage * length:  # no tiling can cover more
                continue
            chosen = tiles(group[:, 2:], width)
            covered = sum(t[2] for t in chosen) / length
            if covered >= coverage:
                leaks.append((text, item, covered, chosen))
    return leaks


def leak_slices(batches: Iterator[pa.RecordBatch], seeds, coverage: float, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for part in W.text_slices(batches):
        rows = []
        for text, item, covered, chosen in find_leaks(part.column("text"), seeds.value, coverage):
            spans = [dict(zip(("item_start", "text_start", "length"), t, strict=True)) for t in chosen]
            rows.append(dict(zip(schema.names, (part.column("doc_id")[text].as_py(), seeds.value.ids[item], covered, spans), strict=True)))
        yield pa.RecordBatch.from_pylist(rows, schema=schema)


def clean_slices(batches: Iterator[pa.RecordBatch], seeds, coverage: float) -> Iterator[pa.RecordBatch]:
    for part in W.text_slices(batches):
        clean = np.ones(len(part), bool)
        clean[[leak[0] for leak in find_leaks(part.column("text"), seeds.value, coverage)]] = False
        yield part.filter(pa.array(clean))


def seed_blocks(spark: SparkSession, benchmark: DataFrame, tile: int) -> Iterator:
    """The benchmark's seeds in broadcasts of about BLOCK_CHARS characters each."""
    benchmark = benchmark.where("text is not null").select("item_id", "text")
    blocks = (benchmark.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    for block in range(blocks):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        yield spark.sparkContext.broadcast(Seeds([r[0] for r in items], [r[1] for r in items], tile))


def leaked_passages(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, tile: int = 5, coverage: float = 0.5) -> DataFrame:
    """Benchmark items that documents contain, in one piece or in several in any order.

    documents: doc_id, text; benchmark: item_id, text; other columns are
    ignored. Returns a row for each document row and item of which matches of
    `tile` words or more cover at least `coverage`: doc_id, item_id, coverage
    and tiles (start in the item, start in the text, length, in words). A-Z
    and a-z are equal. An item with fewer than `tile` words counts if it
    occurs whole. Null or empty texts match nothing. The benchmark may have
    any size: it is compared in blocks of BLOCK_CHARS characters.
    """
    doc_type, item_type = documents.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()
    out = StructType.fromDDL(
        f"doc_id {doc_type}, item_id {item_type}, coverage double, tiles array<struct<item_start: long, text_start: long, length: long>>"
    )
    texts = documents.select("doc_id", "text")
    matches = [partial(leak_slices, seeds=s, coverage=coverage, schema=to_arrow_schema(out)) for s in seed_blocks(spark, benchmark, tile)]
    return reduce(DataFrame.unionByName, [texts.mapInArrow(match, out) for match in matches])


def drop_leaked(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, tile: int = 5, coverage: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item as `leaked_passages` finds them."""
    for seeds in seed_blocks(spark, benchmark, tile):
        documents = documents.mapInArrow(partial(clean_slices, seeds=seeds, coverage=coverage), documents.schema)
    return documents
