"""Cleaned inputs: merged extracts with null tokens and identifiers fixed.

Every reconciliation starts from these tables. Each merges its extract files
(``operators.merge``), reads the missing-value tokens as null, strips outer
white space from identifiers, removes spaces from SSNs and rounds money to
cents. Nothing is deduplicated or summed: a key held by several rows repeats
every line matched to it, exactly as the spreadsheet workflow does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_recon.functions.text import clean_id, null_tokens, round_money, strip_text
from premium_recon.operators.merge import merge_extracts
from premium_recon.sources.tables import read_table

EMPLOYEE_COLUMNS = (
    "employer_id",
    "employee_number",
    "ssn",
    "employee_name",
    "employment_status",
    "employee_type",
    "salary_or_hourly",
    "full_part_time",
    "benefit_group",
    "scheduled_work_hours",
    "job_code",
    "job_title",
    "pay_group",
    "hourly_pay_rate",
    "org_level_1_code",
    "org_level_1",
    "org_level_2_code",
    "org_level_2",
    "last_hire_date",
    "termination_date",
)

ENROLLMENT_COLUMNS = (
    "employer_id",
    "employee_number",
    "ssn",
    "benefit_code",
    "benefit_long",
    "benefit_option",
)

DEDUCTION_COLUMNS = (
    "employer_id",
    "period",
    "check_date",
    "employee_number",
    "ssn",
    "benefit_code",
    "employee_amount",
    "employer_amount",
    "payroll_total",
)


def with_codes(rows: DataFrame, codes: Sequence[str] | None) -> DataFrame:
    """Landed rows of some benefit codes, or all of them.

    The condition is on the raw code, so Parquet skips row groups without it.
    Filtering before the merge is exact, as the code is part of each row.
    """
    return rows if codes is None else rows.where(F.col("benefit_code").isin(list(codes)))


def merged_employees(hr_employees: DataFrame) -> DataFrame:
    """Employee master extracts combined file by file, values untouched."""
    return merge_extracts(hr_employees, "source_file", drop=("extracted_at",)).select(
        *EMPLOYEE_COLUMNS
    )


def clean_employees_from(hr_employees: DataFrame) -> DataFrame:
    df = null_tokens(merged_employees(hr_employees))
    return df.select(
        "employer_id",
        strip_text(F.col("employee_number")).alias("employee_number"),
        clean_id(F.col("ssn"), " ").alias("ssn"),
        *EMPLOYEE_COLUMNS[3:13],
        round_money(F.col("hourly_pay_rate")).alias("hourly_pay_rate"),
        strip_text(F.col("org_level_1_code")).alias("org_level_1_code"),
        "org_level_1",
        strip_text(F.col("org_level_2_code")).alias("org_level_2_code"),
        "org_level_2",
        "last_hire_date",
        "termination_date",
    )


def clean_enrollments_from(enrollments: DataFrame) -> DataFrame:
    df = merge_extracts(enrollments, "source_file", drop=("extracted_at",))
    df = null_tokens(df.select(*ENROLLMENT_COLUMNS))
    return df.select(
        "employer_id",
        strip_text(F.col("employee_number")).alias("employee_number"),
        clean_id(F.col("ssn"), " ").alias("ssn"),
        "benefit_code",
        "benefit_long",
        "benefit_option",
    )


def clean_deduction_rows(df: DataFrame) -> DataFrame:
    """Row-wise cleaning of payroll rows; keeps any extra columns in place."""
    df = null_tokens(df)
    fixes = {
        "employee_number": strip_text(F.col("employee_number")),
        "ssn": clean_id(F.col("ssn"), " "),
        "employee_amount": round_money(F.col("employee_amount")),
        "employer_amount": round_money(F.col("employer_amount")),
        "payroll_total": round_money(F.col("payroll_total")),
    }
    return df.select(*[fixes[c].alias(c) if c in fixes else F.col(c) for c in df.columns])


def added_columns(deductions: DataFrame) -> list[str]:
    """Columns that a caller added to cleaned payroll rows; matching carries them along."""
    return [c for c in deductions.columns if c not in DEDUCTION_COLUMNS]


def clean_deductions_from(deductions: DataFrame) -> DataFrame:
    df = merge_extracts(deductions, "source_file", drop=("loaded_at",))
    return clean_deduction_rows(df.select(*DEDUCTION_COLUMNS))


def clean_crosswalk_from(name_crosswalk: DataFrame) -> DataFrame:
    """The name crosswalk (one file, so repeats stay) with names stripped."""
    df = null_tokens(merge_extracts(name_crosswalk, None, drop=("updated_at",)))
    return df.select(
        "employer_id",
        strip_text(F.col("subscriber_name")).alias("subscriber_name"),
        strip_text(F.col("employee_number")).alias("employee_number"),
    )


# Reports over a folder of landing tables.


def merge_extracts_report(spark: SparkSession, root: str) -> DataFrame:
    """Employee master extract files combined by the natural full outer join."""
    return merged_employees(read_table(spark, root, "hr_employees"))


def clean_employees(spark: SparkSession, root: str) -> DataFrame:
    """Employee master ready for matching on employee number or SSN."""
    return clean_employees_from(read_table(spark, root, "hr_employees"))


def clean_enrollments(spark: SparkSession, root: str) -> DataFrame:
    """Benefits census ready for matching; it applies to every period."""
    return clean_enrollments_from(read_table(spark, root, "enrollments"))


def clean_deductions(spark: SparkSession, root: str) -> DataFrame:
    """Payroll deductions ready for matching, repeats and late rows kept."""
    return clean_deductions_from(read_table(spark, root, "deductions"))
