"""Builders of small landing tables for tests, with the landing schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "employers": "employer_id bigint, employer_name string, cobra_account_name string, state_code string, "
    "onboarded_on date",
    "hr_employees": "source_file string, employer_id bigint, employee_number string, ssn string, "
    "employee_name string, employment_status string, employee_type string, salary_or_hourly string, "
    "full_part_time string, benefit_group string, scheduled_work_hours double, job_code string, "
    "job_title string, pay_group string, hourly_pay_rate double, org_level_1_code string, org_level_1 string, "
    "org_level_2_code string, org_level_2 string, last_hire_date date, termination_date date, "
    "extracted_at timestamp",
    "enrollments": "source_file string, employer_id bigint, employee_number string, ssn string, "
    "benefit_code string, benefit_long string, benefit_option string, extracted_at timestamp",
    "deductions": "source_file string, employer_id bigint, period date, check_date date, employee_number string, "
    "ssn string, benefit_code string, employee_amount double, employer_amount double, payroll_total double, "
    "loaded_at timestamp",
    "paychecks": "source_file string, employer_id bigint, employee_number string, pay_frequency string, "
    "check_date date, gross_pay double, loaded_at timestamp",
    "member_bills": "source_file string, employer_id bigint, period date, member_id string, subscriber_name string, "
    "bill_employee_number string, product_type string, group_suffix string, plan_code string, volume double, "
    "contract_type string, number_covered int, premium_amount string, cobra_end_date date",
    "member_adjustments": "source_file string, employer_id bigint, period date, member_id_number string, "
    "subscriber_name string, product_type string, prem_adj string, reason_code string, effective_date date",
    "name_crosswalk": "employer_id bigint, subscriber_name string, employee_number string, updated_at timestamp",
    "account_bills": "source_file string, employer_id bigint, period date, bill_number string, bill_date date, "
    "account_hcc_id string, account_name string, account_hcc_id_detail string, plan_hcc_id string, "
    "plan_name string, member_hcc_id string, member_dob date, subscription_hcc_id string, "
    "account_name_detail string, member_ssn string, subscriber_full_name string, coverage_month string, "
    "contract_type string, contract_size int, activity string, total_premium double",
    "coverage_sheets": "source_file string, employer_id bigint, period date, sheet string, row_no bigint, "
    "cells array<string>",
}

LOADED = dt.datetime(2023, 7, 2, 12, 0, 0)


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A landing table from dicts; absent columns are null."""
    ddl = SCHEMAS[name]
    names = [part.split()[0] for part in ddl.split(", ")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ddl)


def write_tables(spark: SparkSession, root: str, tables: dict[str, list[dict]]) -> None:
    """Write landing tables as ``{root}/{name}.parquet``; missing tables are written empty."""
    for name in SCHEMAS:
        table(spark, name, tables.get(name, [])).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
