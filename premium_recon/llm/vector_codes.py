"""Short codes for vectors: every part is replaced by the nearest entry of a codebook.

A vector is cut into equal parts, and each part position has its own codebook,
fitted by k-means. All sums are of whole numbers, so results don't depend on
how Spark splits the rows. The driver only sees the codebooks and their sums.

The nearest entry is found by equal-average search. Entries are sorted by the
sum of their components; by the Cauchy-Schwarz inequality, a squared gap of two
sums over the dimension is never more than the squared distance. So the search
starts at the part's own sum, moves outwards and ends as soon as that bound is
above the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_recon.llm.scratch import Scratch

#: Largest sum of a part's components, so that squared gaps stay within 64 bits.
LARGEST_SUM = 1 << 30


def nearest_entries(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the nearest entry (ties: the lower index) and its squared distance."""
    n, width = parts.shape
    totals = codebook.sum(1)
    order = np.argsort(totals, kind="stable")
    totals, entries, last = totals[order], codebook[order], len(order) - 1
    own = parts.sum(1)
    above = np.searchsorted(totals, own)
    below = above - 1
    best, found = np.full(n, np.iinfo(np.int64).max), np.full(n, len(order))
    alive = np.arange(n)
    while len(alive):
        up, down, middle = above[alive], below[alive], own[alive]
        gap_up = np.where(up <= last, totals[np.minimum(up, last)] - middle, 2 * LARGEST_SUM + 1)
        gap_down = np.where(down >= 0, middle - totals[np.maximum(down, 0)], 2 * LARGEST_SUM + 1)
        upward = gap_up < gap_down
        gap = np.where(upward, gap_up, gap_down)
        open_ = (gap <= 2 * LARGEST_SUM) & ((gap * gap + width - 1) // width <= best[alive])
        alive, at = alive[open_], np.where(upward, up, down)[open_]
        above[alive] += upward[open_]
        below[alive] -= ~upward[open_]
        difference = parts[alive] - entries[at]
        distance = np.einsum("ij,ij->i", difference, difference)
        index = order[at]
        nearer = (distance < best[alive]) | ((distance == best[alive]) & (index < found[alive]))
        best[alive[nearer]], found[alive[nearer]] = distance[nearer], index[nearer]
    return found, best


def batch_parts(batch: pa.RecordBatch, codebooks: np.ndarray) -> Iterator[np.ndarray]:
    """The batch's parts by position."""
    n_parts, _, width = codebooks.shape
    values = batch.column("numbers").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    values = values.reshape(len(batch), n_parts, width)
    return (values[:, i] for i in range(n_parts))


def sum_parts(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A task's number of parts nearest to each entry, and their component sums."""
    n_parts, n_entries, width = codebooks.shape
    sums, counts = np.zeros((n_parts, n_entries, width), np.int64), np.zeros((n_parts, n_entries), np.int64)
    for batch in batches:
        for i, parts in enumerate(batch_parts(batch, codebooks)):
            found, _ = nearest_entries(parts, codebooks[i])
            np.add.at(sums[i], found, parts)
            counts[i] += np.bincount(found, minlength=n_entries)
    slots = np.arange(sums.size)
    yield pa.RecordBatch.from_arrays(
        [pa.array(slots), pa.array(sums.ravel()), pa.array(np.repeat(counts.ravel(), width))], ["slot", "total", "n"]
    )


def encode(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Replace `numbers` by the codes of the parts and the squared error."""
    for batch in batches:
        codes, error = np.zeros((len(batch), len(codebooks)), np.uint8), np.zeros(len(batch), np.int64)
        for i, parts in enumerate(batch_parts(batch, codebooks)):
            codes[:, i], distance = nearest_entries(parts, codebooks[i])
            error += distance
        hexes = [row.tobytes().hex() for row in codes]
        rest = batch.drop_columns("numbers")
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(hexes, pa.string()), pa.array(error)], [*rest.schema.names, "code", "error"])


def whole_numbers(vector: Column, scale: int, width: int) -> Column:
    """floor(scale * x) of each component, held within what the search can add up."""
    limit = LARGEST_SUM // max(width, 8)
    return F.transform(vector, lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(limit)), F.lit(-limit)).cast("int"))


def compress_vectors(
    spark: SparkSession, vectors: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """Codes for (vec_id, embedding, ...), and the codebooks by part, entry and component.

    Returns the input's other columns with `code` (two hex digits a part) and
    `error` (squared distance to what the code stands for); columns with these
    names or called `numbers` are replaced. Components are multiplied by
    `scale` and rounded down. Codebooks start as the parts of the vectors with
    the smallest vec_id and are refitted `rounds` times; an entry that no part
    is nearest to stays as it is.

    Vectors that are null, or hold a null, infinite or NaN, are left out, as
    are those with another length than the vector with the smallest vec_id.
    Repeated rows each count. Components too large for exact 64-bit distances
    (32768 and more at the usual settings) are taken as the largest allowed.
    """
    if not 1 <= n_entries <= 256:
        raise ValueError("a code has two hex digits, so a codebook holds 1 to 256 entries")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull() & finite)
    first = kept.select("embedding").orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(1).collect()
    length = len(first[0].embedding) if first else n_parts
    if length == 0 or length % n_parts:
        raise ValueError(f"vectors of {length} components can't be cut into {n_parts} equal parts")
    width = length // n_parts
    carried = [F.col(f"`{c}`") for c in vectors.columns if c not in ("embedding", "numbers", "code", "error")]
    kept = kept.where(F.size("embedding") == length).select(*carried, whole_numbers(F.col("embedding"), scale, width).alias("numbers"))
    kept = Scratch(spark, "vector-codes").save(kept)
    seeds = kept.orderBy(F.asc_nulls_last("vec_id"), "numbers").select("numbers").limit(n_entries).collect()
    codebooks = np.array([row.numbers for row in seeds], np.int64).reshape(-1, n_parts, width).transpose(1, 0, 2)
    for _ in range(rounds if seeds else 0):
        sums = kept.select("numbers").mapInArrow(partial(sum_parts, codebooks=codebooks), "slot long, total long, n long")
        sums = sums.groupBy("slot").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).where("n > 0")
        updated = codebooks.ravel().copy()
        for slot, total, n in sums.collect():
            updated[slot] = total // n
        codebooks = updated.reshape(codebooks.shape)
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "numbers")
    return kept.mapInArrow(partial(encode, codebooks=codebooks), f"{names}, code string, error long"), codebooks
