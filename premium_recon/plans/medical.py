"""The SSN-keyed medical carrier.

Medical invoice lines carry the member's SSN, so they match payroll, census and
master directly. GL routing and the cost split depend on the account name on
the line: the employer's own name books to the EE and ER accounts, anything
else to COBRA, and the employer's COBRA account name is billed wholly to the
member.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_recon.functions.rules import (
    card_shares,
    enrollment_verdict,
    line_verdict,
    map_labels,
    money,
    review_comment,
)
from premium_recon.functions.text import MONEY, clean_id, month_index, null_tokens, round_money
from premium_recon.operators.joins import lookup, spread_join
from premium_recon.operators.ledger import audit_footers, balance_check, journal, journal_legs, order_journal
from premium_recon.operators.merge import merge_extracts
from premium_recon.plans.cleaning import added_columns, clean_deductions_from, clean_employees_from, clean_enrollments_from, with_codes
from premium_recon.plans.vision import MASTER_COLUMNS, issues_first
from premium_recon.profiles import MEDICAL, Profile
from premium_recon.sources.tables import Tables, tables_for

RETRO = "Retroactivity"

LINE_COLUMNS = (
    "employer_id",
    "period",
    "ssn",
    "subscriber_full_name",
    "account_name_detail",
    "coverage_month",
    "contract_type",
    "contract_size",
    "activity",
    "cost",
    "retro",
    "ee_gl",
    "er_gl",
)

AUDIT_COLUMNS = (
    "employer_id",
    "period",
    "coverage_month",
    "employee_number",
    "ssn",
    "subscriber_full_name",
    "account_name_detail",
    "contract_type",
    "contract_size",
    "cost",
    "activity",
    "benefit_long",
    "employee_amount",
    "employer_amount",
    "payroll_total",
    *MASTER_COLUMNS,
    "ee_cost",
    "er_cost",
    "audit",
    "comments",
)

ENROLLMENT_AUDIT_COLUMNS = (
    "employer_id",
    "period",
    "employee_number",
    "employee_name",
    "benefit_long",
    "benefit_option",
    "contract_type",
    "contract_size",
    "coverage_month",
    "audit",
    "comments",
)


def employer_names(employers: DataFrame) -> DataFrame:
    """Employer and COBRA account names, broadcast after a size check."""
    return employers.select("employer_id", "employer_name", "cobra_account_name")


def typed_bill_rows(rows: DataFrame, names: DataFrame, profile: Profile = MEDICAL) -> DataFrame:
    """Row-wise typing of merged invoice rows: SSN, tier, cost, retro flag, GL codes.

    Keeps ``cobra_account_name`` for the cost split. Works on batches and
    streams alike, since nothing here aggregates.
    """
    rows = rows.where(F.col("bill_number").isNotNull())
    df = rows.join(names, "employer_id", "left")
    own = F.col("account_name_detail") == F.col("employer_name")
    own = F.coalesce(own, F.lit(False))
    return df.select(
        "employer_id",
        "period",
        clean_id(F.col("member_ssn"), "-").alias("ssn"),
        "subscriber_full_name",
        "account_name_detail",
        "coverage_month",
        map_labels(F.col("contract_type"), profile.tier_labels).alias("contract_type"),
        "contract_size",
        "activity",
        round_money(F.col("total_premium")).alias("cost"),
        F.coalesce(F.col("activity") == F.lit(RETRO), F.lit(False)).alias("retro"),
        F.when(own, F.lit(profile.ee_gl)).otherwise(F.lit(profile.cobra_gl)).alias("ee_gl"),
        F.when(own, F.lit(profile.er_gl)).otherwise(F.lit(profile.cobra_gl)).alias("er_gl"),
        "cobra_account_name",
    )


def medical_payroll(deductions: DataFrame, profile: Profile = MEDICAL) -> DataFrame:
    """Medical payroll rows keyed by SSN, with the profile's cent corrections."""
    df = deductions.where(F.col("benefit_code").isin(list(profile.benefit_codes)))
    fixed = {}
    for col, mapping in profile.payroll_overrides.items():
        expr = F.col(col)
        for old, new in mapping.items():
            expr = F.when(F.col(col) == money(old), money(new)).otherwise(expr)
        fixed[col] = expr.cast(MONEY)
    return df.select(
        "employer_id",
        "period",
        "ssn",
        *[fixed.get(c, F.col(c)).alias(c) for c in ("employee_amount", "employer_amount", "payroll_total")],
        *added_columns(deductions),
    )


def is_cobra_split(lines_col_account: Column, cobra_name: Column) -> Column:
    return F.coalesce(lines_col_account == cobra_name, F.lit(False))


def audit_lines(
    lines: DataFrame,
    payroll: DataFrame,
    census: DataFrame,
    employees: DataFrame,
    profile: Profile = MEDICAL,
) -> DataFrame:
    """Typed medical lines matched by SSN to payroll, census and master, and judged.

    ``payroll`` is :func:`medical_payroll`. Current lines pair with every
    payroll row of their month and every census election; retro lines skip
    both. All lines pair with every master row.
    """
    is_current = ~F.col("retro")
    elections = census.where(F.col("benefit_code").isin(list(profile.benefit_codes))).select(
        "employer_id", "ssn", "benefit_long"
    )
    master = employees.select("employer_id", "ssn", "employee_number", *MASTER_COLUMNS)
    df = lookup(lines, payroll, ["employer_id", "period", "ssn"], when=is_current)
    df = lookup(df, elections, ["employer_id", "ssn"], when=is_current)
    df = lookup(df, master, ["employer_id", "ssn"])
    split = is_cobra_split(F.col("account_name_detail"), F.col("cobra_account_name"))
    _, card_ee, card_er = card_shares(F.col("cost"), profile.card)
    ee_cost = F.when(split, F.col("cost")).otherwise(card_ee)
    er_cost = F.when(split, money(0)).otherwise(card_er)
    audit = line_verdict(
        F.col("retro"),
        F.coalesce(F.col("account_name_detail").contains("COBRA"), F.lit(False)),
        F.col("employment_status"),
        F.col("termination_date"),
        (F.col("cost") - F.col("payroll_total")).cast(MONEY),
        profile.tolerance,
    )
    df = df.select(
        *[c for c in df.columns if not c.startswith("_lk__")],
        ee_cost.cast(MONEY).alias("ee_cost"),
        er_cost.cast(MONEY).alias("er_cost"),
        audit.alias("audit"),
    )
    return df.withColumn("comments", review_comment(F.col("audit")))


def enrollment_audit_from(lines: DataFrame, census: DataFrame, employees: DataFrame, profile: Profile = MEDICAL) -> DataFrame:
    """Each census election of every billed period against the tier billed."""
    current = lines.where(~F.col("retro"))
    periods = current.select("employer_id", "period").distinct()
    elections = census.where(F.col("benefit_code").isin(list(profile.benefit_codes))).select(
        "employer_id", "employee_number", "ssn", "benefit_long", "benefit_option"
    )
    df = spread_join(elections, periods, "employer_id")
    billed = current.select("employer_id", "period", "ssn", "contract_type", "contract_size", "coverage_month")
    df = lookup(df, billed, ["employer_id", "period", "ssn"])
    df = lookup(df, employees.select("employer_id", "ssn", "employee_name"), ["employer_id", "ssn"])
    audit = enrollment_verdict(F.col("benefit_option"), F.col("contract_type"))
    return df.select(
        "employer_id",
        "period",
        "employee_number",
        "employee_name",
        "benefit_long",
        "benefit_option",
        "contract_type",
        "contract_size",
        "coverage_month",
        audit.alias("audit"),
        review_comment(audit).alias("comments"),
    )


def bill_audit_report(lines: DataFrame) -> DataFrame:
    body = lines.select(*AUDIT_COLUMNS)
    return body.unionByName(audit_footers(lines, AUDIT_COLUMNS))


def _accounts(profile: Profile) -> tuple[Column, Column]:
    ee_account = F.concat_ws("-", F.lit("01"), F.col("ee_gl"), F.lit("01"), F.lit("01"))
    er_account = F.concat_ws(
        "-", F.lit("01"), F.col("er_gl"),
        F.coalesce(F.col("org_level_1_code"), F.lit("0")),
        F.coalesce(F.col("org_level_2_code"), F.lit("0")),
    )
    return ee_account, er_account


def journal_from(lines: DataFrame, profile: Profile = MEDICAL, posting_date: dt.date | None = None) -> DataFrame:
    ee_account, er_account = _accounts(profile)
    return journal(
        lines,
        ee_account,
        er_account,
        f"01-{profile.offset_gl}-01-01",
        profile.reference_label,
        keep_zero_rows=profile.keep_zero_journal_rows,
        posting_date=posting_date,
    )


def legs_from(lines: DataFrame, profile: Profile = MEDICAL) -> DataFrame:
    ee_account, er_account = _accounts(profile)
    return journal_legs(lines, ee_account, er_account, keep=("employee_number",))


class MedicalRun:
    """The inputs of a medical reconciliation, built lazily from landing tables."""

    def __init__(self, spark: SparkSession, root: str | Tables):
        self.tables = tables_for(spark, root)
        self._names = None

    def names(self) -> DataFrame:
        """Employer names, size-checked for broadcast once per run."""
        if self._names is None:
            self._names = employer_names(self.tables.employers)
        return self._names

    def lines(self) -> DataFrame:
        merged = null_tokens(merge_extracts(self.tables.account_bills, "source_file"))
        return typed_bill_rows(merged, self.names())

    def deductions(self, codes: Sequence[str] | None = None) -> DataFrame:
        return clean_deductions_from(with_codes(self.tables.deductions, codes))

    def census(self, codes: Sequence[str] | None = None) -> DataFrame:
        return clean_enrollments_from(with_codes(self.tables.enrollments, codes))

    def employees(self) -> DataFrame:
        return clean_employees_from(self.tables.hr_employees)

    def audited(self, lines: DataFrame | None = None) -> DataFrame:
        """The audited lines; ``lines`` are :meth:`lines` if they are stored already."""
        codes = MEDICAL.benefit_codes
        lines = self.lines() if lines is None else lines
        return audit_lines(lines, medical_payroll(self.deductions(codes)), self.census(codes), self.employees())

    def enrollment_audit(self, lines: DataFrame | None = None) -> DataFrame:
        lines = self.lines() if lines is None else lines
        return enrollment_audit_from(lines, self.census(MEDICAL.benefit_codes), self.employees())


# Reports over a folder of landing tables.


def account_bill_lines(spark: SparkSession, root: str) -> DataFrame:
    """Medical invoice rows as typed lines with SSN, tier, retro flag and GL routing."""
    return MedicalRun(spark, root).lines().select(*LINE_COLUMNS)


def id_keyed_bill_audit(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and cost split of every medical line, plus a footer per invoice."""
    return bill_audit_report(MedicalRun(spark, root).audited())


def id_keyed_enrollment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each enrolled medical member's tier against the tier billed, issues first."""
    audit = MedicalRun(spark, root).enrollment_audit()
    return issues_first(audit, "employer_id", "period", "employee_number").select(*ENROLLMENT_AUDIT_COLUMNS)


def id_keyed_journal(spark: SparkSession, root: str, posting_date: dt.date | None = None) -> DataFrame:
    """Balanced medical journal per employer and period, zero rows dropped."""
    return order_journal(journal_from(MedicalRun(spark, root).audited(), MEDICAL, posting_date))


def id_keyed_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Billed total against booked shares per medical invoice."""
    return balance_check(MedicalRun(spark, root).audited())


def cobra_test_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Medical lines on which the routing, split and verdict COBRA tests disagree."""
    lines = MedicalRun(spark, root).lines()
    routed = F.col("ee_gl") == F.lit(MEDICAL.cobra_gl)
    split = is_cobra_split(F.col("account_name_detail"), F.col("cobra_account_name"))
    verdict = F.coalesce(F.col("account_name_detail").contains("COBRA"), F.lit(False))
    df = lines.select(
        "employer_id", "period", "ssn", "account_name_detail", "activity", "cost",
        routed.alias("routed"), split.alias("split"), verdict.alias("verdict"),
    )
    return df.where(~((F.col("routed") == F.col("split")) & (F.col("split") == F.col("verdict"))))


def unmatched_retro_lines(spark: SparkSession, root: str) -> DataFrame:
    """Medical retro credits reversing a month no matching current charge was billed for."""
    from premium_recon.operators.joins import keep_unmatched

    lines = MedicalRun(spark, root).lines()
    credits = lines.where(F.col("retro") & (F.col("cost") < 0)).select(
        "employer_id", "period", "ssn", "coverage_month", "cost",
        (-F.col("cost")).cast(MONEY).alias("reversed"),
    )
    charges = lines.where(~F.col("retro")).select(
        "employer_id", "ssn", "coverage_month", F.col("cost").alias("reversed")
    )
    out = keep_unmatched(credits, charges, ["employer_id", "ssn", "coverage_month", "reversed"])
    return out.select("employer_id", "period", "ssn", "coverage_month", "cost")


def medical_retro_lag(spark: SparkSession, root: str) -> DataFrame:
    """Months between a medical retro line's coverage month and its invoice."""
    lines = MedicalRun(spark, root).lines().where(F.col("retro"))
    valid = F.col("coverage_month").rlike(r"^(0[1-9]|1[0-2])/[0-9]{4}\z")
    covered = F.substring("coverage_month", 4, 4).cast("int") * 12 + F.substring("coverage_month", 1, 2).cast("int")
    lag = F.when(valid, month_index(F.col("period")) - covered).cast("int")
    from premium_recon.functions.text import money_sum

    return lines.groupBy("employer_id", lag.alias("lag")).agg(
        F.count(F.lit(1)).alias("lines"),
        money_sum(F.when(F.col("cost") < 0, F.col("cost"))).alias("credits"),
        money_sum(F.when(F.col("cost") > 0, F.col("cost"))).alias("charges"),
    )


def unknown_bill_ssns(spark: SparkSession, root: str) -> DataFrame:
    """SSNs on medical invoices matching no employee in the master."""
    from premium_recon.functions.text import money_sum
    from premium_recon.operators.joins import keep_unmatched

    run = MedicalRun(spark, root)
    known = run.employees().select("employer_id", "ssn")
    out = keep_unmatched(run.lines().select("employer_id", "period", "ssn", "cost"), known, ["employer_id", "ssn"])
    return out.groupBy("employer_id", "period", "ssn").agg(
        F.count(F.lit(1)).alias("lines"), money_sum(F.col("cost")).alias("cost_sum")
    )


def medical_payroll_variance(spark: SparkSession, root: str) -> DataFrame:
    """Current medical lines against payroll (after the cent corrections), with variance and verdict."""
    from premium_recon.functions.rules import variance_verdict

    run = MedicalRun(spark, root)
    current = run.lines().where(~F.col("retro"))
    payroll = medical_payroll(run.deductions(MEDICAL.benefit_codes)).select("employer_id", "period", "ssn", "payroll_total")
    df = lookup(current, payroll, ["employer_id", "period", "ssn"])
    x = (F.col("cost") - F.col("payroll_total")).cast(MONEY)
    return df.select(
        "employer_id",
        "period",
        "ssn",
        "subscriber_full_name",
        "account_name_detail",
        "cost",
        "payroll_total",
        x.alias("variance"),
        variance_verdict(x, MEDICAL.tolerance).alias("verdict"),
    )
