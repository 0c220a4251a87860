"""Padded training batches of documents of similar length.

The lengths of all documents form one histogram. Dynamic programming over it
finds the bucket lengths that pad least; each bucket is then cut into batches
that fill a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premium_recon.llm.scratch import Scratch

#: Lengths are exact up to this many tokens; above, they are rounded up by 1/64 of their power of two at most,
#: which bounds the histogram by 64 rows for each doubling of the longest text.
EXACT = 128


def rounded_up(length: F.Column) -> F.Column:
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(EXACT)))) - 6)
    return F.when(length <= EXACT, length).otherwise(F.ceil(length / step) * step).cast("long")


def bucket_lengths(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """At most `buckets` of the ascending lengths, to which padding all up costs least.

    cost[j] is the least padded size of the first j lengths; each further
    bucket takes the lengths i to j - 1 and pads them to the last of them.
    """
    total = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    n = len(lengths)
    cost, cuts = np.full(n + 1, np.inf), []
    cost[0] = 0
    for _ in range(min(buckets, n)):
        after, cut = cost.copy(), np.full(n + 1, -1)
        for j in range(1, n + 1):
            sizes = cost[:j] + (total[j] - total[:j]) * lengths[j - 1]
            i = int(sizes.argmin())
            if sizes[i] < after[j]:
                after[j], cut[j] = sizes[i], i
        cost = after
        cuts.append(cut)
    chosen, j = [], n
    for cut in reversed(cuts):
        if j and cut[j] >= 0:
            chosen.append(int(lengths[j - 1]))
            j = int(cut[j])
    return chosen[::-1]


def word_count(text: F.Column) -> F.Column:
    """Words of a text plus one for its end; a null text has only the end."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long") + 1


def pack(spark: SparkSession, lengths: DataFrame, buckets: int = 16, budget: int = 65536) -> DataFrame:
    """Assign every document to a batch of its length bucket.

    lengths: doc_id and n_tokens (null or below 1: an empty text, which pads
    to the shortest bucket). Returns doc_id, n_tokens, bucket_length (what the
    text is padded to), batch (number within the bucket, from 0) and
    batch_size (places in a full batch of the bucket: as many as the budget
    holds, at least one). Only a bucket's last batch can have free places.
    Nothing is cut or dropped: the longest bucket holds the longest text.
    """
    scratch = Scratch(spark, "packing")
    rows = lengths.select("doc_id", F.greatest(F.coalesce("n_tokens", F.lit(0)), F.lit(0)).cast("long").alias("n_tokens"))
    rows = scratch.save(rows.withColumn("rounded", rounded_up(F.col("n_tokens"))))
    histogram = rows.groupBy("rounded").count().orderBy("rounded").collect()
    bounds = bucket_lengths(np.array([r[0] for r in histogram]), np.array([r[1] for r in histogram]), buckets)
    bucket = F.element_at(F.filter(F.array(*map(F.lit, bounds)), lambda b: b >= F.col("rounded")), 1) if bounds else F.lit(0)
    # The written rows keep their order, so a row's place in its file part is fixed: no group is larger than a part.
    placed = rows.withColumns({"bucket_length": bucket.cast("long"), "row": F.monotonically_increasing_id()})
    placed = placed.withColumn("part", F.shiftright("row", 33))
    within = Window.partitionBy("part", "bucket_length").orderBy("row")
    before = Window.partitionBy("bucket_length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("part", "bucket_length").count()
    offsets = sizes.select("part", "bucket_length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    size = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest("bucket_length", F.lit(1)))).cast("long")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["part", "bucket_length"])
        .withColumn("batch_size", size)
        .select("doc_id", "n_tokens", "bucket_length", F.floor((F.col("offset") + F.col("place")) / F.col("batch_size")).alias("batch"), "batch_size")
    )
