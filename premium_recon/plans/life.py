"""The life and disability carrier: wide statements with a column per coverage.

Statements are cut into current and adjustment sections, member rows are
matched to the employee master by SSN (the certificate number) and unpivoted
to one row per coverage, then paired two-sided with payroll deductions on
employee number, coverage and SSN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_recon.functions.rules import map_labels, variance_verdict
from premium_recon.functions.text import MONEY, money_sum
from premium_recon.operators.joins import keep_unmatched, outer_pair
from premium_recon.operators.sections import SHEET, section_rows, sheet_bounds, tokenised, amount_cell, column_value
from premium_recon.plans.cleaning import added_columns, clean_deductions_from, clean_employees_from, with_codes
from premium_recon.profiles import COVERAGE_CODES, COVERAGE_COLUMNS, COVERAGES, LIFE
from premium_recon.sources.tables import Tables, tables_for

COVERAGE_HEADERS = dict(zip(COVERAGE_COLUMNS, COVERAGES))

SECTION_COLUMNS = (
    "employer_id",
    "period",
    "source_file",
    "sheet",
    "row_no",
    "section",
    "cert_no",
    "name",
    *COVERAGE_COLUMNS,
)

LINE_COLUMNS = (
    "employer_id",
    "period",
    "source_file",
    "sheet",
    "row_no",
    "employee_number",
    "ssn",
    "name",
    "coverage",
    "invoice_sum",
)

AUDIT_COLUMNS = (
    "employer_id",
    "period",
    "name",
    "employee_number",
    "ssn",
    "benefit_code",
    "coverage",
    "employee_amount",
    "employer_amount",
    "payroll_total",
    "invoice_sum",
    "audit",
)


def sections_from(coverage_sheets: DataFrame) -> DataFrame:
    return section_rows(coverage_sheets, COVERAGE_HEADERS)


def unpivot_coverages(rows: DataFrame, keep: list[str]) -> DataFrame:
    """One row per coverage whose amount is present; zeros stay."""
    pairs = F.array(
        *[F.struct(F.lit(label).alias("coverage"), F.col(col).alias("invoice_sum")) for col, label in COVERAGE_HEADERS.items()]
    )
    return rows.select(*keep, F.inline(pairs)).where(F.col("invoice_sum").isNotNull())


def member_lines(sections: DataFrame, employees: DataFrame, section: str) -> DataFrame:
    """Rows of one section of known members, unpivoted to coverages.

    Each row pairs with every master row of its employer whose SSN is the
    certificate; rows with no name give nothing.
    """
    rows = sections.where((F.col("section") == section) & F.col("name").isNotNull())
    master = employees.where(F.col("ssn").isNotNull()).select(
        "employer_id", F.col("ssn").alias("cert_no"), "employee_number"
    )
    known = rows.join(master, ["employer_id", "cert_no"])
    known = known.withColumn("ssn", F.col("cert_no"))
    return unpivot_coverages(
        known, ["employer_id", "period", "source_file", "sheet", "row_no", "employee_number", "ssn", "name"]
    )


def coverage_payroll(deductions: DataFrame) -> DataFrame:
    """Payroll rows of the life and disability codes, each with its coverage."""
    codes = list(COVERAGE_CODES)
    return deductions.where(F.col("benefit_code").isin(codes)).select(
        "employer_id",
        "period",
        "employee_number",
        "ssn",
        "benefit_code",
        map_labels(F.col("benefit_code"), COVERAGE_CODES).alias("coverage"),
        "employee_amount",
        "employer_amount",
        "payroll_total",
        *added_columns(deductions),
    )


def audit_from(lines: DataFrame, payroll: DataFrame) -> DataFrame:
    """Two-sided pairing of billed coverages and deductions, judged."""
    keys = ["employer_id", "period", "employee_number", "coverage", "ssn"]
    billed = lines.select(*keys, "name", "invoice_sum")
    paired = outer_pair(payroll, billed, keys)
    x = (F.col("invoice_sum") - F.col("payroll_total")).cast(MONEY)
    added = [c for c in payroll.columns if c not in AUDIT_COLUMNS]
    return paired.select(*AUDIT_COLUMNS[:-1], variance_verdict(x, LIFE.tolerance).alias("audit"), *added)


class LifeRun:
    """The inputs of a life and disability reconciliation, built lazily."""

    def __init__(self, spark: SparkSession, root: str | Tables):
        self.tables = tables_for(spark, root)

    def sections(self) -> DataFrame:
        return sections_from(self.tables.coverage_sheets)

    def employees(self) -> DataFrame:
        return clean_employees_from(self.tables.hr_employees)

    def lines(self) -> DataFrame:
        return member_lines(self.sections(), self.employees(), "current")

    def adjustments(self) -> DataFrame:
        return member_lines(self.sections(), self.employees(), "adjustment")

    def payroll(self) -> DataFrame:
        return coverage_payroll(clean_deductions_from(with_codes(self.tables.deductions, LIFE.benefit_codes)))

    def audit(self) -> DataFrame:
        return audit_from(self.lines(), self.payroll())


# Reports over a folder of landing tables.


def coverage_sections(spark: SparkSession, root: str) -> DataFrame:
    """Typed member rows of every statement, marked current or adjustment."""
    return LifeRun(spark, root).sections().select(*SECTION_COLUMNS)


def coverage_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current statement rows of known members, one row per coverage billed."""
    return LifeRun(spark, root).lines().select(*LINE_COLUMNS)


def coverage_adjustments(spark: SparkSession, root: str) -> DataFrame:
    """Adjustment statement rows of known members, one row per coverage; never audited."""
    return LifeRun(spark, root).adjustments().select(*LINE_COLUMNS)


def coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Billed coverages against payroll per member and coverage, both sides kept."""
    return LifeRun(spark, root).audit().select(*AUDIT_COLUMNS)


def unknown_certificates(spark: SparkSession, root: str) -> DataFrame:
    """Current statement rows whose certificate matches no employee SSN."""
    run = LifeRun(spark, root)
    current = run.sections().where(F.col("section") == "current")
    known = run.employees().select("employer_id", F.col("ssn").alias("cert_no"))
    unknown = keep_unmatched(current, known, ["employer_id", "cert_no"])
    billed = sum(F.coalesce(F.col(c), F.lit(0).cast(MONEY)) for c in COVERAGE_COLUMNS)
    return unknown.select(
        "employer_id", "period", "source_file", "sheet", "row_no", "cert_no", "name", billed.cast(MONEY).alias("billed")
    )


def coverage_statement_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each statement's printed Total row against the sum of its member rows."""
    sheets = LifeRun(spark, root).tables.coverage_sheets
    rows = tokenised(sheets)
    bounds = sheet_bounds(rows)
    printed = bounds.select(
        *SHEET,
        "employer_id",
        "period",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(label).alias("coverage"),
                        amount_cell(column_value(F.col("total_cells"), F.col("header"), label)).alias("printed_total"),
                    )
                    for label in COVERAGES
                ]
            )
        ),
    )
    members = unpivot_coverages(
        sections_from(sheets).where(F.col("section") == "current"), list(SHEET)
    ).groupBy(*SHEET, "coverage").agg(F.sum("invoice_sum").alias("member_total"))
    df = printed.join(members, [*SHEET, "coverage"], "left")
    member_total = F.coalesce(F.col("member_total"), F.lit(0)).cast(MONEY)
    return df.select(
        "employer_id",
        "period",
        "source_file",
        "sheet",
        "coverage",
        "printed_total",
        member_total.alias("member_total"),
        (F.col("printed_total") - member_total).cast(MONEY).alias("difference"),
    )


def present_coverages(spark: SparkSession, root: str) -> DataFrame:
    """Coverage columns each statement actually uses, with their row counts."""
    current = LifeRun(spark, root).sections().where(F.col("section") == "current")
    return (
        unpivot_coverages(current, ["employer_id", "period", *SHEET])
        .groupBy("employer_id", "period", *SHEET, "coverage")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def coverage_totals_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Billed against deducted life and disability premium per employer, month and coverage."""
    run = LifeRun(spark, root)
    keys = ["employer_id", "period", "coverage"]
    billed = run.lines().groupBy(*keys).agg(F.sum("invoice_sum").alias("billed"))
    deducted = run.payroll().groupBy(*keys).agg(F.sum("payroll_total").alias("deducted"))
    df = billed.join(deducted, keys, "full")
    b = F.coalesce(F.col("billed"), F.lit(0)).cast(MONEY)
    d = F.coalesce(F.col("deducted"), F.lit(0)).cast(MONEY)
    return df.select(*keys, b.alias("billed"), d.alias("deducted"), (b - d).cast(MONEY).alias("gap"))
