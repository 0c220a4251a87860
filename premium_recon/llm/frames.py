"""Results computed from a text column, added to a DataFrame's rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from premium_recon.llm.words import SLICE_BYTES, text_slices


def add_columns(
    rows: DataFrame,
    results: str,
    compute: Callable[[pa.Array], list[pa.Array]],
    column: str = "text",
    keep: bool = False,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the results (as `name type, ...`) that `compute` gives for slices of a text column.

    They replace columns of the same names. The text column itself is only
    returned if `keep` is set.
    """
    added = StructType.fromDDL(results)
    carried = rows.select([f"`{f.name}`" for f in rows.schema if f.name == column or f.name not in added.names])
    schema = StructType([f for f in carried.schema if keep or f.name != column] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, column, limit):
            base = part if keep else part.drop_columns(column)
            yield pa.RecordBatch.from_arrays([*base.columns, *compute(part.column(column))], schema.names)

    return carried.mapInArrow(run, schema)
