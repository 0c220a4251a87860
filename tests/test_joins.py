"""Null-safe, skew-safe joins against brute-force pairing in Python."""

from __future__ import annotations

from collections import Counter

from premium_recon.operators.joins import _salted_keys, keep_unmatched, lookup, outer_pair

LEFT = [("1", "a", 1), ("1", "a", 2), ("1", None, 3), ("2", "b", 4), (None, None, 5), ("3", "z", 6)]
RIGHT = [("1", "a", "x"), ("1", "a", "y"), ("1", None, "n"), ("2", "b", "w"), ("4", "q", "r")]


def _frames(spark):
    left = spark.createDataFrame(LEFT, "k1 string, k2 string, lv int")
    right = spark.createDataFrame(RIGHT, "k1 string, k2 string, rv string")
    return left, right


def _match(l, r):
    return l[0] is not None and l[1] is not None and l[0] == r[0] and l[1] == r[1]


def test_lookup_pairs_every_match_and_keeps_the_rest(spark):
    left, right = _frames(spark)
    got = Counter(tuple(r) for r in lookup(left, right, ["k1", "k2"]).select("k1", "k2", "lv", "rv").collect())
    want = Counter()
    for l in LEFT:
        partners = [r for r in RIGHT if _match(l, r)]
        for r in partners or [None]:
            want[(l[0], l[1], l[2], r[2] if r else None)] += 1
    assert got == want


def test_lookup_condition_skips_rows(spark):
    from pyspark.sql import functions as F

    left, right = _frames(spark)
    out = lookup(left, right, ["k1", "k2"], when=F.col("lv") != 1).select("lv", "rv").collect()
    assert sorted((r.lv, r.rv) for r in out if r.lv in (1, 2)) == [(1, None), (2, "x"), (2, "y")]


def test_outer_pair_keeps_both_sides_once(spark):
    left, right = _frames(spark)
    got = Counter(tuple(r) for r in outer_pair(left, right, ["k1", "k2"]).select("k1", "k2", "lv", "rv").collect())
    want = Counter()
    for l in LEFT:
        partners = [r for r in RIGHT if _match(l, r)]
        for r in partners or [None]:
            want[(l[0], l[1], l[2], r[2] if r else None)] += 1
    for r in RIGHT:
        if not any(_match(l, r) for l in LEFT):
            want[(r[0], r[1], None, r[2])] += 1
    assert got == want


def test_keep_unmatched_keeps_null_keys(spark):
    left, right = _frames(spark)
    got = sorted(r.lv for r in keep_unmatched(left, right, ["k1", "k2"]).collect())
    assert got == [3, 5, 6]


def test_null_keys_spread_over_reduce_tasks(spark):
    """A third of the rows lacking a key must not land in one task of a shuffled join."""
    from pyspark.sql import functions as F

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
    }
    saved = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        left = spark.range(3000).select(
            F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.col("id").cast("string")).alias("k"),
            F.col("id").alias("lv"),
        )
        right = spark.range(0, 3000, 2).select(F.col("id").cast("string").alias("k"), F.lit("x").alias("rv"))
        joined = lookup(left, right, ["k"])
        per_task = joined.where(F.col("k").isNull()).groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert len(per_task) == 8
        assert max(r["count"] for r in per_task) < 1000 / 2
        assert joined.count() == 3000
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_salts_do_not_depend_on_the_order_of_rows(spark):
    """A task that runs again may read its rows in another order; they must go to the same places."""
    rows = [(None, i) for i in range(50)]
    salts = [
        {r["lv"]: r["_lk__k__k"] for r in _salted_keys(spark.createDataFrame(x, "k string, lv int"), ["k"], "L", "_lk__k__").collect()}
        for x in (rows, rows[::-1])
    ]
    assert salts[0] == salts[1]
    assert len(set(salts[0].values())) == 50
