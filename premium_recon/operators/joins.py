"""Equi-joins whose null keys never match and never pile into one task.

Matching bill lines to payroll, census and master rows is always a join on
identifiers that may be missing. A missing identifier must not match anything
(two unknown people are not the same person), and in a hash-partitioned join
every null key lands in the same reduce task. If a third of a table lacks an
SSN that one task would do a third of the work. The helpers below replace a
null key on the preserved side with a value that cannot occur on the other
side, which spreads those rows, and guard the match with an explicit "all keys
present" condition so the answer stays exact. The value is a hash of the whole
row, so a task that runs again after a lost executor sends its rows to the same
places.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SALT_PREFIX = "\u0000"


def _all_present(df: DataFrame, keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & df[k].isNotNull()
    return cond


def _salted_keys(df: DataFrame, keys: Sequence[str], tag: str, prefix: str) -> DataFrame:
    """Add ``{prefix}{key}`` join columns; rows missing a key get a hash of the row as salt."""
    present = _all_present(df, keys)
    salt = F.concat(F.lit(_SALT_PREFIX + tag), F.xxhash64(*[df[c] for c in df.columns]).cast("string"))
    salted_one = False
    cols = []
    for k in keys:
        dtype = df.schema[k].dataType
        if not salted_one and isinstance(dtype, T.StringType):
            cols.append(F.when(present, F.col(k)).otherwise(salt).alias(prefix + k))
            salted_one = True
        else:
            cols.append(F.col(k).alias(prefix + k))
    out = df.select("*", *cols)
    return out.withColumn(prefix + "ok", present)


def _key_prefix(on: Sequence[str]) -> str:
    return "_lk__" + "__".join(on) + "__"


def lookup(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    when: Column | None = None,
) -> DataFrame:
    """Left outer join of ``left`` with ``right`` on equal, non-null ``on`` keys.

    Every left row pairs with each matching right row, or is kept once with
    nulls. ``when`` is an extra condition on the left row: rows for which it
    is false skip the join and get nulls. The result has the left columns
    followed by the right's non-key columns, which must not clash.

    The salted key columns stay on the result, so a following lookup on the
    same keys reuses them and Spark keeps the existing partitioning instead
    of shuffling the left side again. Select the wanted columns at the end.
    """
    payload = [c for c in right.columns if c not in on]
    clash = set(payload) & set(left.columns)
    if clash:
        raise ValueError(f"columns on both sides of the lookup: {sorted(clash)}")
    prefix = _key_prefix(on)
    if prefix + "ok" not in left.columns:
        left = _salted_keys(left, on, "L", prefix)
    ok = F.col(prefix + "ok")
    if when is not None:
        ok = ok & F.coalesce(when, F.lit(False))
    rk = right.where(_all_present(right, on)).select(
        *[F.col(k).alias("_rk_" + k) for k in on], *payload
    )
    cond = ok
    for k in on:
        cond = cond & (F.col(prefix + k) == F.col("_rk_" + k))
    joined = left.join(rk, cond, "left")
    return joined.select(*left.columns, *payload)



def outer_pair(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full outer join on equal, non-null ``on`` keys.

    Each left row pairs with every matching right row; unpaired rows of either
    side appear once with nulls for the other side. Key columns come from
    whichever side is present. Non-key columns must not clash.
    """
    lpay = [c for c in left.columns if c not in on]
    rpay = [c for c in right.columns if c not in on]
    clash = set(lpay) & set(rpay)
    if clash:
        raise ValueError(f"columns on both sides of the pairing: {sorted(clash)}")
    lk = _salted_keys(left, on, "L", "_lk_")
    rk = _salted_keys(right, on, "R", "_rk_")
    rk = rk.select(*[F.col(k).alias("_rv_" + k) for k in on], *rpay, *[
        F.col("_rk_" + k) for k in on
    ], "_rk_ok")
    cond = F.col("_lk_ok") & F.col("_rk_ok")
    for k in on:
        cond = cond & (F.col("_lk_" + k) == F.col("_rk_" + k))
    joined = lk.join(rk, cond, "full")
    keys = [F.coalesce(F.col(k), F.col("_rv_" + k)).alias(k) for k in on]
    return joined.select(*keys, *lpay, *rpay)


def keep_unmatched(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no ``right`` row of equal, non-null keys.

    A left row with a missing key is always kept.
    """
    lk = _salted_keys(left, on, "L", "_lk_")
    rk = right.where(_all_present(right, on)).select(
        *[F.col(k).alias("_rk_" + k) for k in on]
    )
    cond = F.col("_lk_ok")
    for k in on:
        cond = cond & (F.col("_lk_" + k) == F.col("_rk_" + k))
    return lk.join(rk, cond, "left_anti").select(*left.columns)


#: Tasks that the rows of one key can be dealt to.
SPREAD = 32


def spread_join(rows: DataFrame, few: DataFrame, on: str) -> DataFrame:
    """Inner join of ``rows`` with ``few`` rows per key, where one key may hold a large part of ``rows``.

    The rows of a key are dealt to ``SPREAD`` groups by their hash, and the
    other side is repeated for each, so no key is left to a single task.
    """
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD)).cast("int")
    repeated = few.select("*", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    return rows.withColumn("_part", part).join(repeated, [on, "_part"]).drop("_part")
