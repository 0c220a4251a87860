"""Block and allow rules for URLs: a blocked Bloom filter, then an exact join.

A rule names a host and the start of a path. Every rule that could fit a URL
has one of a few keys: an ending of its host with a start of its path. The
filter passes the keys that may be listed, and a join with the rules removes
its false positives, so the list can have any size and results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Blocks of 8 words of 64 bits; 2**20 of them are 64 MB, the most that is sent to the tasks. A longer list only
#: makes the filter pass more keys on to the join.
MOST_BLOCKS = 1 << 20
WORDS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z in lower case, and from there up to `?` or `#`."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, pattern, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def bit(word: int) -> Column:
    """The bit that a key sets in one word of its block."""
    return F.expr(f"shiftleft(1L, cast(pmod(shiftright(hash, {6 * word + 4}), 64) as int))")


def build_filter(keys: DataFrame) -> np.ndarray:
    """The filter's blocks, made by Spark: keys of a block are combined before they are sent anywhere."""
    n = keys.count()
    blocks = 1 << max(4, min(MOST_BLOCKS.bit_length() - 1, (n // 32).bit_length()))
    rows = keys.select(F.xxhash64("key").alias("hash")).withColumn("block", F.pmod(F.xxhash64("hash"), F.lit(blocks)))
    rows = rows.groupBy("block").agg(*[F.bit_or(bit(i)).alias(f"w{i}") for i in range(WORDS)]).toPandas()
    table = np.zeros((blocks, WORDS), np.int64)
    table[rows["block"]] = rows[[f"w{i}" for i in range(WORDS)]]
    return table


def pass_likely(batches: Iterator[pa.RecordBatch], table) -> Iterator[pa.RecordBatch]:
    """(url, key) for the keys of each URL that the filter may hold."""
    table = table.value
    for batch in batches:
        keys, hashes, blocks = (batch.column(c).flatten() for c in ("keys", "hashes", "mixed"))
        hashes = hashes.to_numpy(zero_copy_only=False)
        block = blocks.to_numpy(zero_copy_only=False) % len(table)
        likely = np.ones(len(hashes), bool)
        for i in range(WORDS):
            likely &= (table[block, i] >> ((hashes >> (6 * i + 4)) % 64)) & 1 == 1
        rows = pa.array(likely)
        owner = pc.list_parent_indices(batch.column("keys"))
        yield pa.RecordBatch.from_arrays([batch.column("url").take(owner.filter(rows)), keys.filter(rows)], ["url", "key"])


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Judge each page's URL by the longest rule that fits it.

    pages: url and any other columns but host, path, rule and verdict. rules:
    host, path and verdict; a rule fits its host and all subdomains if the
    URL's path starts with the rule's. Equal rules with different verdicts
    count as the alphabetically last verdict. Returns the page's columns with
    host, path, rule (host and path joined; null if none fits) and verdict
    (the rule's, else `default`). A null URL, or one without `://`, has an
    empty host and path.
    """
    rules = rules.select(F.concat("host", "path").alias("key"), F.length("path").alias("length"), "verdict")
    lengths = sorted(r[0] for r in rules.select("length").distinct().collect())
    rules = rules.groupBy("key").agg(F.max("verdict").alias("verdict"))
    table = spark.sparkContext.broadcast(build_filter(rules))
    host, path = host_and_path(F.col("url"))
    urls = pages.select("url").distinct().withColumns({"host": host, "path": path}).where("host <> ''")
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*map(F.lit, lengths or [0])), lambda n: n <= F.length("path"))
    keys = F.flatten(F.transform(ends, lambda e: F.transform(starts, lambda n: F.concat(e, F.substring(F.col("path"), F.lit(1), n)))))
    urls = urls.select("url", keys.alias("keys")).withColumn("hashes", F.transform("keys", lambda k: F.xxhash64(k)))
    urls = urls.withColumn("mixed", F.transform("hashes", lambda h: F.xxhash64(h)))
    likely = urls.mapInArrow(partial(pass_likely, table=table), "url string, key string")
    found = likely.join(rules, "key").groupBy("url").agg(F.max_by(F.struct(F.col("key").alias("rule"), "verdict"), F.length("key")).alias("found"))
    return pages.join(found, "url", "left").withColumns(
        {"host": host, "path": path, "rule": F.col("found.rule"), "verdict": F.coalesce("found.verdict", F.lit(default))}
    ).drop("found")
