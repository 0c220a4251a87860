"""Near-duplicate documents: banded MinHash, sequential Bayesian pruning, exact verification.

Equal shingle sets are collapsed first, so exact copies cost one node. Nodes
that share a band of their signature are compared with one node of the band
and of about their size, which links most of a large group in one linear step;
a second step with central leads joins most of what is left. Nodes that share a
band and still differ in component are then joined on their rarest shingles,
which loses no pair, however crowded their bands are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_recon.llm import words as W
from premium_recon.llm.graph import components
from premium_recon.llm.scratch import Scratch

BAND_ROWS = 5
#: Signature values compared at a time before the posterior is looked at again.
STEP = 16


def band_count(similarity: float, miss: float) -> int:
    """Bands needed to lose a pair of this similarity with probability `miss` at most."""
    return math.ceil(math.log(miss) / math.log(1 - similarity**BAND_ROWS))


def multipliers(n: int) -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**32, (2, n), np.uint32) | np.uint32(1)


def least_matches(n: int, similarity: float, miss: float) -> list[int]:
    """Matches needed after each step for P(similarity reached | matches) >= miss, under a uniform prior.

    The posterior is Beta(1 + k, 1 + m - k), whose upper tail is the chance of
    at most k successes in m + 1 draws.
    """
    needed = []
    for m in range(STEP, n + 1, STEP):
        tail = 0.0
        for k in range(m + 1):
            tail += math.comb(m + 1, k) * similarity**k * (1 - similarity) ** (m + 1 - k)
            if tail >= miss:
                break
        needed.append(k)
    return needed


def sign_slices(batches: Iterator[pa.RecordBatch], width: int, n: int) -> Iterator[pa.RecordBatch]:
    """For each text its shingle count, a hash of its shingle set (null if empty), its signature and band keys."""
    factors, offsets = multipliers(n)
    for part in W.text_slices(batches):
        words = W.split_words(part.column("text"))
        found, owner = W.shingles(words.hashes()[words.codes], words.starts, width)
        sets, starts = W.distinct_by_text(found, owner, len(part))
        counts = np.diff(starts)
        full = np.flatnonzero(counts)
        values = (sets >> np.uint64(24)).astype(np.uint64)
        keys = np.zeros(len(part), np.uint64)
        signature = np.zeros((len(full), n), np.uint32)
        if len(full):
            first = starts[full]
            keys[full] = W.mix(np.add.reduceat(W.mix(values), first) + counts[full].astype(np.uint64))
            short = (values >> np.uint64(8)).astype(np.uint32)
            for i in range(n):
                signature[:, i] = np.minimum.reduceat(short * factors[i] ^ offsets[i], first)
        bands = np.zeros((len(full), n // BAND_ROWS), np.uint64)
        for j in range(BAND_ROWS):
            bands = W.mix(bands * W.MIX + signature[:, j::BAND_ROWS])
        bands = W.mix(bands + np.arange(n // BAND_ROWS, dtype=np.uint64))
        at = np.full(len(part), -1)
        at[full] = np.arange(len(full))
        none = at < 0
        rows = pa.array(np.where(none, 0, at), mask=none)
        yield pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                part.column("text_key"),
                pa.array(counts),
                pa.array(keys.view(np.int64), mask=none),
                pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * n), len(full), [None, pa.py_buffer(signature)]).cast(pa.binary()).take(rows),
                pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * (n // BAND_ROWS), bands.view(np.int64).ravel()).take(rows),
            ],
            ["doc_id", "text_key", "n_shingles", "node", "signature", "bands"],
        )


def set_slices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """(node, sorted distinct shingles as 8-byte integers) for (node, text)."""
    for part in W.text_slices(batches):
        words = W.split_words(part.column("text"))
        found, owner = W.shingles(words.hashes()[words.codes], words.starts, width)
        order = np.argsort(owner, kind="stable")
        starts = np.searchsorted(owner[order], np.arange(len(part) + 1))
        found = found[order]
        blobs = [np.unique(found[a:b]).tobytes() for a, b in zip(starts, starts[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(blobs, pa.binary())], ["node", "shingles"])


def prune_slices(batches: Iterator[pa.RecordBatch], needed: list[int]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose signatures could still belong to similar sets after each step."""
    for batch in batches:
        n = len(batch)
        if not n:
            continue
        left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint32).reshape(n, -1) for c in ("signature_a", "signature_b"))
        alive, matches = np.arange(n), np.zeros(n, np.int64)
        for i, least in enumerate(needed):
            step = slice(i * STEP, (i + 1) * STEP)
            matches = matches + (left[alive, step] == right[alive, step]).sum(1)
            keep = matches >= least
            alive, matches = alive[keep], matches[keep]
        yield batch.select(["a", "b"]).take(pa.array(alive))


def confirm_slices(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets reach the similarity."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            both = np.sort(np.concatenate([x, y]))
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= percent * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def with_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Add a column of both nodes of each pair."""
    for side in ("a", "b"):
        pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def near_duplicates(
    spark: SparkSession, documents: DataFrame, width: int = 5, percent: int = 80, miss: float = 1e-6
) -> DataFrame:
    """Group documents whose sets of `width`-word shingles overlap by `percent` of their union or more.

    documents: doc_id and text; other columns are ignored. Returns a row for
    each document: doc_id, text_key (hash of id and text), n_shingles, group,
    component_id (smallest doc_id of the group) and kept (doc_id equals
    component_id). A text without words has no shingles and is a group of its
    own. Rows without a doc_id take part; their group is named by the ids it
    has, and they are kept only if it has none.
    """
    scratch = Scratch(spark, "near-duplicates")
    n = BAND_ROWS * band_count(percent / 100, miss)
    keyed = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    signed = scratch.save(
        keyed.mapInArrow(
            partial(sign_slices, width=width, n=n),
            f"doc_id {id_type}, text_key long, n_shingles long, node long, signature binary, bands array<long>",
        )
    )
    groups = similar_groups(scratch, keyed, signed, width, percent, miss, n)
    result = signed.select("doc_id", "text_key", "n_shingles", "node").join(groups, "node", "left")
    result = result.withColumn("component", F.coalesce("component", "node"))
    named = result.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    result = result.join(named, "component", "left").select(
        "doc_id", "text_key", "n_shingles", F.col("component").alias("group"), F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def mixed_bands(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The members of the bands that still hold several components, with their component."""
    labelled = members.select("band", "node", "size").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = labelled.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y"))
    return labelled.join(mixed.where("x <> y").select("band"), "band")


def stars(members: DataFrame, percent: int, shift: float, central: bool = False) -> DataFrame:
    """Pairs of each node with one lead among the nodes of its band that have about as many shingles.

    Sets that differ more in size can't be similar. `shift` moves the limits
    between sizes, so that a group cut by one limit is joined with another.
    Leads are any nodes, or the most `central` ones: those whose bands hold
    most nodes are nearest to the text that a group of copies started from.
    """
    span = F.floor(F.log("size") / math.log(100 / min(percent, 99)) + shift)
    place = F.xxhash64("node", F.lit(shift))
    members = members.select("band", "node", span.alias("span"))
    if central:
        crowd = members.join(members.groupBy("band").count(), "band").groupBy("node").agg(F.sum("count").alias("crowd"))
        members, place = members.join(crowd, "node"), F.struct(-F.col("crowd"), place)
    leads = members.groupBy("band", "span").agg(F.min_by("node", place).alias("lead"))
    pairs = members.join(leads, ["band", "span"]).where("lead <> node")
    return pairs.select(F.least("lead", "node").alias("a"), F.greatest("lead", "node").alias("b")).distinct()


def set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, component, size, shingle) for each shingle of (node, component, shingles)."""
    for batch in batches:
        for start in range(0, len(batch), 64):
            part = batch.slice(start, 64)
            values = [np.frombuffer(v.as_buffer(), np.int64) for v in part.column("shingles")]
            sizes = np.fromiter(map(len, values), np.int32, len(values))
            columns = [part.column(c).to_numpy() for c in ("node", "component")] + [sizes]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(np.repeat(c, sizes)) for c in columns), pa.array(np.concatenate(values))], ["node", "component", "size", "shingle"]
            )


def across(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose keys occur in several components."""
    mixed = rows.groupBy(*keys).agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y")
    return rows.join(mixed.select(*keys), keys)


def rare_pairs(scratch: Scratch, rows: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) of nodes in different components that can be similar, by their rarest shingles.

    rows: node, component, size and shingle. If the shingles of all sets are
    put in one order, two similar sets share one of the first of each: the
    smaller set can only miss 2 p / (100 + p) of its size among them, the
    larger one what a partner of the given size leaves. The order starts with
    shingles that only one component has, as they can't be shared here, and
    then goes from rare to frequent. So passages that many texts share make no
    pairs, unless they fill nearly the whole of both texts.
    """
    counts = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("component").alias("x"), F.max("component").alias("y"))
    shared = rows.join(counts.where("x <> y").select("shingle", "n"), "shingle")
    ordered = shared.groupBy("node", "component", "size").agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("found"))
    # Ranks count from 1; those before the first shared shingle are taken by the others.
    longest = f"size - cast(ceil({percent} * size / 100) as int) + 1 - (size - size(found))"
    ordered = ordered.selectExpr("node", "component", "size", "size - size(found) as others", f"slice(found, 1, greatest(0, {longest})) as found")
    first = ordered.selectExpr("node", "component", "size", "others", "posexplode(found) as (at, x)").selectExpr(
        "node", "component", "size", "at + others + 1 as rank", "x.shingle"
    )
    first = scratch.save(first, narrow=True)
    # Sizes in steps of 2 percent are part of the key, so that a rank only meets sizes that it matters for.
    step = lambda size: f"cast(floor(ln({size}) * 50) as int)"
    smaller = first.where(f"rank <= size - cast(ceil({2 * percent} * size / {100 + percent}) as int) + 1").selectExpr("*", f"{step('size')} as step")
    most = f"least(size, cast(floor((size - rank + 1) * {100 + percent} / {percent}) as int) - size)"
    least = f"cast(ceil({percent} * size / 100) as int)"
    larger = first.where(f"{most} >= {least}").selectExpr("*", f"explode(sequence({step(least)}, {step(most)})) as step")
    keys = ["shingle", "step"]
    sides = across(smaller.withColumn("smaller", F.lit(True)).unionByName(larger.withColumn("smaller", F.lit(False))), keys)
    x, y = (sides.where(c).alias(n) for c, n in (("smaller", "x"), ("not smaller", "y")))
    fits = f"""x.component <> y.component and (x.size < y.size or x.size = y.size and x.node < y.node)
        and {100 + percent} * (1 + least(x.size - x.rank, y.size - y.rank)) >= {percent} * (x.size + y.size)"""
    pairs = x.join(y, keys).where(fits)
    return pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def similar_groups(
    scratch: Scratch, keyed: DataFrame, signed: DataFrame, width: int, percent: int, miss: float, n: int
) -> DataFrame:
    """(node, component) for all nodes that have a confirmed link."""
    shared = (
        signed.where("node is not null")
        .groupBy("node")
        .agg(F.min("text_key").alias("text_key"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    )
    shared = scratch.save(shared)
    bands = shared.select("node", "size", F.explode("bands").alias("band"))
    members = scratch.save(bands.join(bands.groupBy("band").count().where("count > 1").select("band"), "band"), narrow=True)
    candidates = members.select("node").distinct()
    chosen = shared.join(candidates, "node", "left_semi").select("node", "text_key")
    texts = keyed.select("text_key", "text").join(chosen, "text_key").dropDuplicates(["node"]).select("node", "text")
    sets = scratch.save(texts.mapInArrow(partial(set_slices, width=width), "node long, shingles binary"))
    signatures = scratch.save(
        signed.join(chosen, ["node", "text_key"], "left_semi").groupBy("node").agg(F.first("signature").alias("signature"))
    )
    needed = least_matches(n, percent / 100, miss)

    def confirmed(pairs: DataFrame) -> DataFrame:
        kept = with_both(pairs, signatures, "signature").mapInArrow(partial(prune_slices, needed=needed), "a long, b long")
        return scratch.save(with_both(kept, sets, "shingles").mapInArrow(partial(confirm_slices, percent=percent), "a long, b long"), narrow=True)

    links = confirmed(stars(members, percent, 0.0))
    groups = components(links, scratch)

    members = scratch.save(mixed_bands(members, groups), narrow=True)
    links = links.union(confirmed(stars(members, percent, 0.5, central=True)))
    groups = components(links, scratch)

    left = mixed_bands(members.drop("component"), groups).select("node", "component").distinct()
    rows = sets.join(left, "node").select("node", "component", "shingles").mapInArrow(set_rows, "node long, component long, size int, shingle long")
    links = links.union(confirmed(rare_pairs(scratch, scratch.save(rows), percent)))
    return components(links, scratch)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest doc_id, with all its columns.

    Of rows equal in doc_id and text one is kept. Texts without words are no
    copies of each other unless their doc_id is equal too.
    """
    groups = near_duplicates(spark, documents, width, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).getField("text_key")
    kept = groups.where("group is not null").groupBy("group").agg(first.alias("key")).select("key")
    kept = kept.union(groups.where("group is null").select("text_key")).distinct()
    keyed = documents.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("document.*")
