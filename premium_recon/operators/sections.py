"""Cutting decoded statement sheets into sections.

A life and disability statement is one sheet: a title, a ``Current Premium``
marker in column A, a header row, member rows (with page-break blanks and
repeated headers), a ``Total`` row, then an ``Adjustments`` marker with its
own rows. Sheets arrive as ``(source_file, sheet, row_no, cells)`` rows.

Row positions are resolved per sheet with aggregations over the few marker
rows only; the bounds (one row per sheet) are joined back to the sheet rows.
No window spans a sheet, so a very large statement never has to be sorted or
held by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premium_recon.functions.text import NULL_TOKENS, parse_money, strip_text

SHEET = ("source_file", "sheet")
CURRENT_MARKER = "Current Premium"
ADJUSTMENT_MARKER = "Adjustments"
TOTAL_MARKER = "Total"


def null_token_cells(cells: Column) -> Column:
    """Missing-value tokens inside a cell array become null."""
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])
    return F.transform(cells, lambda x: F.when(~F.array_contains(tokens, x), x))


def strip_cells(cells: Column) -> Column:
    return F.transform(cells, strip_text)


def amount_cell(c: Column) -> Column:
    """A premium cell such as ``4.5`` or ``1,204.50`` as cents."""
    return parse_money(c, ",")


def column_value(cells: Column, header: Column, label: str) -> Column:
    """The cell under the header ``label``; null when the sheet lacks it."""
    pos = F.array_position(header, F.lit(label))
    return F.when(pos > 0, F.get(cells, (pos - 1).cast("int")))


def sheet_bounds(rows: DataFrame) -> DataFrame:
    """Per sheet: the markers' row numbers, the header cells and the Total row.

    ``current_at`` is the first ``Current Premium`` row; ``adjustments_at`` the
    first ``Adjustments`` row after it (null when absent); ``total_at`` the
    first ``Total`` row after the header. Sheets without a ``Current Premium``
    marker have no sections and are left out.
    """
    first = F.get(F.col("cells"), 0)
    markers = rows.where(first.isin(CURRENT_MARKER, ADJUSTMENT_MARKER, TOTAL_MARKER)).select(
        *SHEET, "employer_id", "period", "row_no", first.alias("marker")
    )
    current = markers.groupBy(*SHEET).agg(
        F.min(F.when(F.col("marker") == CURRENT_MARKER, F.col("row_no"))).alias("current_at"),
        F.first("employer_id").alias("employer_id"),
        F.first("period").alias("period"),
    ).where(F.col("current_at").isNotNull())
    later = markers.drop("employer_id", "period").join(current, list(SHEET)).groupBy(
        *SHEET, "employer_id", "period", "current_at"
    ).agg(
        F.min(
            F.when((F.col("marker") == ADJUSTMENT_MARKER) & (F.col("row_no") > F.col("current_at")), F.col("row_no"))
        ).alias("adjustments_at"),
        F.min(
            F.when((F.col("marker") == TOTAL_MARKER) & (F.col("row_no") > F.col("current_at") + 1), F.col("row_no"))
        ).alias("total_at"),
    )
    # The header and Total rows are found by joining the sheet rows with the
    # per-sheet bounds (small, so adaptive execution broadcasts it) and
    # keeping the two rows each sheet needs.
    picked = (
        rows.drop("employer_id", "period").join(later, list(SHEET))
        .where((F.col("row_no") == F.col("current_at") + 1) | (F.col("row_no") == F.col("total_at")))
        .groupBy(*SHEET)
        .agg(
            F.first(
                F.when(F.col("row_no") == F.col("current_at") + 1, strip_cells(F.col("cells"))), ignorenulls=True
            ).alias("header"),
            F.first(F.when(F.col("row_no") == F.col("total_at"), F.col("cells")), ignorenulls=True).alias(
                "total_cells"
            ),
        )
    )
    return later.join(picked, list(SHEET), "left")


def tokenised(sheets: DataFrame) -> DataFrame:
    return sheets.withColumn("cells", null_token_cells(F.col("cells")))


def member_rows(sheets: DataFrame) -> DataFrame:
    """Member rows of every sheet as they are, with their section and the sheet's header.

    Only rows whose first cell is all ASCII digits are kept. The header after
    the first marker names the columns of both sections.
    """
    rows = tokenised(sheets)
    bounds = sheet_bounds(rows).select(*SHEET, "current_at", "adjustments_at", "header")
    first = F.get(F.col("cells"), 0)
    df = rows.where(first.rlike(r"^[0-9]+\z")).join(bounds, list(SHEET))
    r, c, j = F.col("row_no"), F.col("current_at"), F.col("adjustments_at")
    section = (
        F.when((r >= c + 2) & (j.isNull() | (r <= j + 1)), F.lit("current"))
        .when(j.isNotNull() & (r >= j + 2), F.lit("adjustment"))
    )
    df = df.select("employer_id", "period", *SHEET, "row_no", section.alias("section"), "header", "cells")
    return df.where(F.col("section").isNotNull())


def section_rows(sheets: DataFrame, coverages: dict[str, str]) -> DataFrame:
    """Member rows of every sheet, typed, with their section.

    ``coverages`` maps output column names to header labels.
    """
    cells, header = F.col("cells"), F.col("header")
    return member_rows(sheets).select(
        "employer_id",
        "period",
        *SHEET,
        "row_no",
        "section",
        F.get(cells, 0).alias("cert_no"),
        column_value(cells, header, "NAME").alias("name"),
        *[amount_cell(column_value(cells, header, label)).alias(name) for name, label in coverages.items()],
    )


def unmarked_sheets(sheets: DataFrame) -> DataFrame:
    """Sheets without a ``Current Premium`` marker, which have no sections: employer, period, file and sheet."""
    marked = F.coalesce(F.get(F.col("cells"), 0) == F.lit(CURRENT_MARKER), F.lit(False))
    per_sheet = sheets.groupBy(*SHEET).agg(
        F.max(marked).alias("marked"), F.min("employer_id").alias("employer_id"), F.min("period").alias("period")
    )
    return per_sheet.where(~F.col("marked")).select("employer_id", "period", *SHEET)
