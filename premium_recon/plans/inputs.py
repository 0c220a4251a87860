"""Faults in landed bills that would silently change a month's totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_recon.functions.text import is_amount, null_tokens
from premium_recon.operators.sections import column_value, member_rows, unmarked_sheets
from premium_recon.profiles import COVERAGES, LIFE, VISION
from premium_recon.sources.tables import Tables, tables_for

ERROR_COLUMNS = ("carrier", "employer_id", "period", "source_file", "sheet", "row_no", "error", "field", "value")


def _errors(rows: DataFrame, carrier: str, error: str, **columns: Column) -> DataFrame:
    """Rows in the error layout; columns that neither the rows nor `columns` have are null."""
    types = {"row_no": "bigint"}
    columns = {"carrier": F.lit(carrier), "error": F.lit(error)} | columns
    return rows.select(*[
        columns.get(c, F.col(c) if c in rows.columns else F.lit(None).cast(types.get(c, "string"))).alias(c) for c in ERROR_COLUMNS
    ])


def unreadable_cells(bills: DataFrame, column: str) -> DataFrame:
    """Vision invoice rows of a product whose amount in `column` is text but no number."""
    rows = null_tokens(bills).where(F.col("product_type").isNotNull() & ~is_amount(F.col(column)))
    return _errors(rows, VISION.carrier, "amount", field=F.lit(column), value=F.col(column))


def unreadable_coverages(sheets: DataFrame) -> DataFrame:
    """Premium cells of statement member rows, of either section, that are text but no number."""
    cells = F.array(*[
        F.struct(F.lit(label).alias("field"), column_value(F.col("cells"), F.col("header"), label).alias("value")) for label in COVERAGES
    ])
    rows = member_rows(sheets).select("employer_id", "period", "source_file", "sheet", "row_no", F.inline(cells))
    return _errors(rows.where(~is_amount(F.col("value"), ",")), LIFE.carrier, "amount")


def bill_input_errors(spark: SparkSession, root: str | Tables) -> DataFrame:
    """Bill amounts that can't be read, and statements without their first section marker.

    An unreadable amount becomes null and so leaves every total; an unmarked
    statement gives no lines at all. Each is one row here, for every time it
    landed. Missing amounts are no errors.
    """
    tables = tables_for(spark, root)
    return (
        unreadable_cells(tables.member_bills, "premium_amount")
        .union(unreadable_cells(tables.member_adjustments, "prem_adj"))
        .union(unreadable_coverages(tables.coverage_sheets))
        .union(_errors(unmarked_sheets(tables.coverage_sheets), LIFE.carrier, "section"))
    )
