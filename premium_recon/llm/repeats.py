"""Runs: stretches of words that repeat with a fixed period, such as looped or pasted text.

Two words are a period apart and equal all along a run. To find runs in nearly
linear time, a text is cut into overlapping tiles, once for each octave of
periods: the tiles of an octave are as wide as its longest periods need. Each
tile has a boundary in its middle, and every run of the octave crosses a
boundary. From there, Z-values (how far a text agrees with itself, shifted by a
period) forwards and backwards give the part of a run that lies in the tile.
Spark then shuffles these fragments by text and period and stitches them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premium_recon.llm import words as W
from premium_recon.llm.scratch import Scratch

FRAGMENT = pa.struct([("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
#: Words compared at a time.
BLOCK = 1 << 20


@lru_cache(maxsize=2)
def least_factors(limit: int) -> np.ndarray:
    """The smallest prime factor of each number below `limit`, a power of two."""
    factors = np.arange(limit)
    for i in range(2, int(limit**0.5) + 1):
        if factors[i] == i:
            multiples = factors[i * i :: i]
            multiples[multiples == np.arange(i * i, limit, i)] = i
    return factors


def double_windows(names: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the 2 * `size` words from each place, from those of `size` words. Windows past the end equal no other."""
    last = np.arange(max(len(names) - size, 0), len(names), dtype=np.uint64)
    return np.concatenate([W.mix(names[:-size] * W.MIX + names[size:]), W.mix(last + W.mix(names[last.astype(np.int64)]) * W.MIX)])


def shifted_matches(names: np.ndarray, spacing: int, far: bool) -> np.ndarray:
    """For each multiple b of `spacing` and shift s below it: is the window at b equal to that at b + s (`far`: b + spacing + s)?"""
    n = -(-len(names) // spacing)
    padded = np.concatenate([names, np.zeros((n + 1) * spacing - len(names), np.uint64)]).reshape(n + 1, spacing)
    return padded[far : n + far] == padded[:n, :1]


def is_power(windows: dict[int, np.ndarray], at: np.ndarray, period: np.ndarray) -> np.ndarray:
    """Are the `period` words from `at` a shorter block several times over?"""
    found, rest = np.zeros(len(at), bool), period.copy()
    factors = least_factors(1 << int(period.max()).bit_length()) if len(at) else None
    while (open_ := np.flatnonzero((rest > 1) & ~found)).size:
        prime = factors[rest[open_]]
        rest[open_] //= prime
        block = period[open_] // prime
        length = period[open_] - block
        for size, names in windows.items():
            # Two windows that overlap cover any length from one to two window sizes.
            fits = (length >= size) & (length < 2 * size)
            i, d, more = at[open_[fits]], block[fits], length[fits] - size
            found[open_[fits]] = (names[i] == names[i + d]) & (names[i + more] == names[i + d + more])
    return found


def z_values(codes: np.ndarray, at: np.ndarray, period: np.ndarray, spacing: int, step: int) -> np.ndarray:
    """How many words from `at`, in the direction of `step`, equal those a period later; `spacing` at most."""
    steps = np.arange(spacing) if step > 0 else -1 - np.arange(spacing)
    out = np.zeros(len(at), np.int64)
    group = max(1, BLOCK // spacing)
    for first in range(0, len(at), group):
        part = slice(first, first + group)
        place = at[part, None] + steps
        other = place + period[part, None]
        outside = (place < 0) | (other >= len(codes))
        differs = outside | (codes.take(place, mode="clip") != codes.take(other, mode="clip"))
        out[part] = np.where(differs.any(1), differs.argmax(1), spacing)
    return out


def tile_fragments(codes: np.ndarray, windows: dict[int, np.ndarray], spacing: int, shortest: int, least: int) -> list[np.ndarray]:
    """Period, start and end of where the words in each tile equal those a period later, for periods from `shortest` to 2 * `spacing` - 1.

    Tiles lie around the multiples of `spacing`. Kept is what ends outside of
    its tile or is long enough for a run.
    """
    half = windows[spacing // 2]
    boundaries, periods = [], []
    for far in (False, True) if shortest < spacing else (True,):
        hits = shifted_matches(half, spacing, far)
        before = shifted_matches(half[spacing // 2 :], spacing, far)
        hits[1 : len(before) + 1] |= before[: len(hits) - 1]
        b, s = np.nonzero(hits)
        boundaries.append(b * spacing)
        periods.append(s + far * spacing)
    at, period = np.concatenate(boundaries), np.concatenate(periods)
    keep = (period >= shortest) & (at + period < len(codes))
    at, period = at[keep], period[keep]
    keep = ~is_power(windows, at, period)
    at, period = at[keep], period[keep]
    after, before = (z_values(codes, at, period, spacing, step) for step in (1, -1))
    keep = (after == spacing) | (before == spacing) | (after + before >= np.maximum(period, least - period))
    return [period[keep], (at - before)[keep], (at + after)[keep]]


def find_fragments(codes: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """Text, period, start and end of all fragments of runs of `least` words or more."""
    counts = np.diff(starts)
    # A code of its own ends each text, so that nothing matches across texts.
    owner = np.repeat(np.arange(len(counts)), counts + 1)
    ends = starts[1:] + np.arange(len(counts))
    joined = np.empty(len(owner), np.int64)
    is_end = np.zeros(len(owner), bool)
    is_end[ends] = True
    joined[~is_end], joined[is_end] = codes, -1 - np.arange(len(counts))
    places = np.arange(len(owner)) - np.repeat(ends - counts, counts + 1)
    spacing = 1 << max(1, (-(-least // 2)).bit_length() - 1)
    names = W.mix(joined.astype(np.uint64) * W.MIX + np.uint64(1))
    windows, size, shortest, found = {1: names}, 1, 1, []
    while True:
        keep = counts[owner] >= max(2 * shortest, least)
        if not keep.any():
            break
        if not keep.all():
            owner, places, joined = owner[keep], places[keep], joined[keep]
            windows = {k: v[keep] for k, v in windows.items()}
        while size < spacing:
            windows[2 * size] = double_windows(windows[size], size)
            size *= 2
        period, start, end = tile_fragments(joined, windows, spacing, shortest, least)
        found.append((owner[start], period, places[start], places[start] + end - start))
        windows = {size: windows[size]}
        spacing *= 2
        shortest = spacing
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 4


def add_fragments(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """The rows with their number of words and the fragments of their runs."""
    for part in W.text_slices(batches):
        words = W.split_words(part.column("text"), fold_case=False)
        text, *values = find_fragments(words.codes.astype(np.int64), words.starts, least)
        order = np.argsort(text, kind="stable")
        offsets = np.searchsorted(text[order], np.arange(len(part) + 1)).astype(np.int32)
        fragments = pa.StructArray.from_arrays([pa.array(v[order]) for v in values], fields=list(FRAGMENT))
        yield pa.RecordBatch.from_arrays(
            [*part.columns, pa.array(words.counts), pa.ListArray.from_arrays(offsets, fragments)], [*part.schema.names, "n_words", "fragments"]
        )


def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `text` by its words joined by one space, without those that only repeat a run's first period."""
    for part in W.text_slices(batches):
        words = W.split_words(part.column("text"), fold_case=False)
        runs = part.column("runs")
        found = runs.flatten()
        first = np.repeat(words.starts[:-1], pc.list_value_length(runs).to_numpy(zero_copy_only=False))
        start, period, length = (found.field(i).to_numpy(zero_copy_only=False) for i in range(3))
        depth = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(depth, first + start + period, 1)
        np.add.at(depth, first + start + length, -1)
        keep = np.cumsum(depth[:-1]) == 0
        kept = np.concatenate([[0], np.cumsum(keep)])[words.starts]
        texts = pa.ListArray.from_arrays(kept.astype(np.int32), words.vocabulary.take(pa.array(words.codes[keep])))
        columns = [pc.binary_join(texts, " ") if name == "text" else part.column(name) for name in part.schema.names]
        yield pa.RecordBatch.from_arrays(columns, part.schema.names)


def stitch(fragments: DataFrame, least: int) -> DataFrame:
    """(row, runs) from fragments (row, period, start, end): those of a text and period that overlap or touch are one."""
    order = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = fragments.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    parts = parts.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    whole = parts.groupBy("row", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    length = F.col("end") - F.col("start") + F.col("period")
    whole = whole.select("row", "start", "period", length.alias("length")).where(F.col("length") >= F.greatest(F.lit(least), 2 * F.col("period")))
    return whole.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def find_runs(spark: SparkSession, documents: DataFrame, least: int = 12) -> DataFrame:
    """Find all runs of `least` words or more in the `text` of each row, and take the repeats out.

    A run is a stretch with smallest period q, at least twice as long as q,
    that no neighbouring word extends. Returns the input's columns with `text`
    replaced by its words joined by single spaces, leaving out every word that
    some run contains after its first q words, and adds `n_words` and `runs`
    (start, period and length in words, by start, then period); columns with
    these names, or called `row` or `fragments`, are replaced.

    Texts that are null or have no words become empty and have no runs.
    Repeated rows are each returned.
    """
    if least < 4:
        raise ValueError("runs of fewer than 4 words aren't looked for")
    carried = documents.drop("n_words", "runs", "row", "fragments").withColumn("text", F.coalesce("text", F.lit("")))
    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried.schema)
    cut = carried.mapInArrow(partial(add_fragments, least=least), f"{names}, n_words long, fragments array<struct<period: long, start: long, end: long>>")
    # Row numbers depend on how the input is split, so they are fixed by saving them.
    cut = Scratch(spark, "repeats").save(cut.withColumn("row", F.monotonically_increasing_id()))
    some = F.size("fragments") > 0
    runs = stitch(cut.where(some).select("row", F.inline("fragments")), least)
    none = F.array().cast("array<struct<start: long, period: long, length: long>>")
    # Only texts with fragments are shuffled to meet their runs.
    found = cut.where(some).join(runs, "row", "left").select(*carried.columns, "n_words", F.coalesce("runs", none).alias("runs"))
    result = cut.where(~some).select(*carried.columns, "n_words", none.alias("runs")).union(found)
    return result.mapInArrow(collapse, result.schema)
