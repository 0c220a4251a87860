"""The extract merge against a brute-force product of per-file counts, on random files."""

from __future__ import annotations

from collections import Counter
from math import prod

from hypothesis import given, settings
from hypothesis import strategies as st

from premium_recon.operators.merge import merge_extracts

ROWS = st.lists(
    st.tuples(st.sampled_from(["f1", "f2", "f3"]), st.sampled_from(["a", "b", None]), st.sampled_from([1, 2, None])),
    max_size=14,
)


@settings(max_examples=12, deadline=None)
@given(rows=ROWS)
def test_merge_is_the_product_of_per_file_counts(spark, rows):
    df = spark.createDataFrame(rows, "source_file string, k string, v int")
    got = Counter(tuple(r) for r in merge_extracts(df).collect())
    per_file = Counter(rows)
    want = Counter()
    for data in {(k, v) for _, k, v in rows}:
        counts = [per_file[(f, *data)] for f in ("f1", "f2", "f3") if per_file[(f, *data)] > 0]
        want[data] = prod(counts)
    assert got == want


def test_more_copies_than_an_array_holds_are_counted_exactly(spark):
    from premium_recon.operators.merge import CHUNK, repeat_rows

    rows = spark.createDataFrame([("a", 3 * CHUNK + 7), ("b", CHUNK), ("c", 1), ("d", 0)], "k string, n bigint")
    got = {r.k: r["count"] for r in repeat_rows(rows, "n").groupBy("k").count().collect()}
    assert got == {"a": 3 * CHUNK + 7, "b": CHUNK, "c": 1}
    many = spark.createDataFrame([("a", 3_375_000_000)], "k string, n bigint")
    assert repeat_rows(many, "n").limit(5).count() == 5
