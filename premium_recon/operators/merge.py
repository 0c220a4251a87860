"""Combining extract files the way the spreadsheet workflow does.

Monthly extracts arrive as several files per table. They are combined by a
natural full outer join of the files on every data column, nulls matching.
For one distinct data row found ``c(f)`` times in file ``f`` the join yields
the product of ``c(f)`` over the files that hold it: a row present once in
two files appears once, a row repeated inside one file stays repeated.

On Spark this is two aggregations and a generator instead of a chain of joins:
count each row per file, multiply the counts per distinct row, and emit the row
that many times. Equal rows are brought together once, which serves both
aggregations, so a table is shuffled a single time however many files it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def merge_extracts(
    df: DataFrame,
    file_col: str | None = "source_file",
    drop: Sequence[str] = (),
) -> DataFrame:
    """Merge the files of ``df`` (grouped by ``file_col``) into one table.

    ``drop`` names metadata columns left out of the comparison and the output
    (load timestamps and the like). ``file_col`` is always dropped. With
    ``file_col=None`` the table is a single file and every row is kept as is.
    """
    drop = {*drop, file_col}
    if file_col is None:
        return df.select(*[c for c in df.columns if c not in drop])
    return repeat_rows(count_copies(df, {"_copies": F.lit(True)}, file_col, drop), "_copies")


def count_copies(df: DataFrame, states: dict[str, Column], file_col: str = "source_file", drop: Sequence[str] = ()) -> DataFrame:
    """Each distinct data row once, with the number of times that the merged table holds it.

    ``states`` names conditions on the landed rows: for each there is a count,
    as if only the rows that meet it had landed.
    """
    data_cols = [c for c in df.columns if c != file_col and c not in drop]
    counts = [F.count(F.when(landed, F.lit(1))).alias(name) for name, landed in states.items()]
    # Grouping normalises floating-point numbers, so they can't tell Spark where rows are.
    exact = [c for c, kind in df.dtypes if c in data_cols and kind not in ("float", "double")]
    together = df.repartition(*exact) if exact else df
    per_file = together.groupBy(*data_cols, file_col).agg(*counts)
    # A file without such rows takes no part in the product.
    products = [
        F.coalesce(F.product(F.when(F.col(name) > 0, F.col(name))), F.lit(0)).cast("long").alias(name) for name in states
    ]
    return per_file.groupBy(*data_cols).agg(*products)


#: Copies that one array stands for, so that no count of copies needs a long one.
CHUNK = 100_000


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Each row as many times as ``count_col`` says, without that column.

    Copies are made in two steps, first chunks and then the rows of a chunk,
    and stream out of the task one by one.
    """
    rest = [F.col(c) for c in df.columns if c != count_col]
    last = f"cast(({count_col} - 1) div {CHUNK} as bigint)"
    chunks = df.where(F.col(count_col) > 0).select("*", F.expr(f"explode(sequence(0L, {last}))").alias("_chunk"))
    size = f"cast(least({CHUNK}, {count_col} - _chunk * {CHUNK}) as int)"
    return chunks.select(*rest, F.expr(f"explode(sequence(1, {size}))").alias("_copy")).drop("_copy")
