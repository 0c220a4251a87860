"""The name-keyed vision carrier.

The vision invoice identifies people only by subscriber name, so lines are
resolved to employee numbers through a name crosswalk, then matched to payroll
and the census on employee number. Every report here runs over all employers
and periods at once; the invoice is (``employer_id``, ``period``).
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
    review_comment,
    variance_verdict,
)
from premium_recon.functions.text import MONEY, null_tokens, parse_money, strip_text
from premium_recon.operators.joins import lookup, spread_join
from premium_recon.operators.ledger import audit_footers, balance_check, journal, journal_legs
from premium_recon.operators.merge import merge_extracts, repeat_rows
from premium_recon.plans.cleaning import (
    added_columns,
    clean_crosswalk_from,
    clean_deductions_from,
    clean_employees_from,
    clean_enrollments_from,
    with_codes,
)
from premium_recon.profiles import VISION, Profile
from premium_recon.sources.tables import Tables, tables_for

CURRENT = "Activity"
RETRO = "Retroactivity"

LINE_COLUMNS = (
    "employer_id",
    "period",
    "member_id",
    "subscriber_name",
    "contract_type",
    "cost",
    "cobra_end_date",
    "reason_code",
    "activity",
)

MASTER_COLUMNS = (
    "employment_status",
    "employee_type",
    "salary_or_hourly",
    "full_part_time",
    "benefit_group",
    "scheduled_work_hours",
    "job_code",
    "job_title",
    "pay_group",
    "org_level_1_code",
    "org_level_1",
    "org_level_2_code",
    "org_level_2",
    "last_hire_date",
    "termination_date",
)

AUDIT_COLUMNS = (
    "employer_id",
    "period",
    "employee_number",
    "ssn",
    "subscriber_name",
    "contract_type",
    "cost",
    "activity",
    "benefit_option",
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
    "audit",
    "comments",
)


def member_bill_lines_from(
    member_bills: DataFrame, member_adjustments: DataFrame, profile: Profile = VISION
) -> DataFrame:
    """Invoice rows and eligibility changes as one set of typed bill lines; ``covered`` is the month each is for."""
    bills = null_tokens(merge_extracts(member_bills, "source_file"))
    current = bills.where(F.col("product_type").isNotNull()).select(
        "employer_id",
        "period",
        "member_id",
        strip_text(F.col("subscriber_name")).alias("subscriber_name"),
        map_labels(F.col("contract_type"), profile.tier_labels).alias("contract_type"),
        parse_money(F.col("premium_amount")).alias("cost"),
        "cobra_end_date",
        F.lit(None).cast("string").alias("reason_code"),
        F.lit(CURRENT).alias("activity"),
        F.col("period").alias("covered"),
    )
    adjustments = null_tokens(merge_extracts(member_adjustments, "source_file"))
    cost = parse_money(F.col("prem_adj"))
    retro = (
        adjustments.where(F.col("product_type").isNotNull())
        .withColumn("cost", cost)
        .where(~F.col("cost").eqNullSafe(F.lit(0)))
        .select(
            "employer_id",
            "period",
            F.col("member_id_number").alias("member_id"),
            strip_text(F.col("subscriber_name")).alias("subscriber_name"),
            F.lit(None).cast("string").alias("contract_type"),
            "cost",
            F.lit(None).cast("date").alias("cobra_end_date"),
            "reason_code",
            F.when(F.col("reason_code").isNotNull(), F.lit(RETRO)).otherwise(F.lit(CURRENT)).alias("activity"),
            F.trunc("effective_date", "month").alias("covered"),
        )
    )
    return current.unionByName(retro)


def resolve_identity_from(lines: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Each line with the employee number its subscriber name maps to."""
    names = crosswalk.select("employer_id", "subscriber_name", "employee_number")
    return lookup(lines, names, ["employer_id", "subscriber_name"])


def _payroll(deductions: DataFrame, profile: Profile) -> DataFrame:
    return deductions.where(F.col("benefit_code").isin(list(profile.benefit_codes))).select(
        "employer_id", "period", "employee_number", "employee_amount", "employer_amount", "payroll_total",
        *added_columns(deductions),
    )


def counted_lines(lines: DataFrame) -> DataFrame:
    """Each kind of line of an invoice and name once, with its number of ``copies``.

    Lines that differ only in member number, reason or month of cover are one kind.
    """
    kind = [c for c in lines.columns if c not in ("member_id", "reason_code", "covered")]
    return lines.groupBy(*kind).agg(F.count(F.lit(1)).alias("copies"))


def audited_lines_from(
    lines: DataFrame,
    crosswalk: DataFrame,
    deductions: DataFrame,
    census: DataFrame,
    employees: DataFrame,
    profile: Profile = VISION,
) -> DataFrame:
    """Every line resolved by name, matched to payroll, census and master, and judged.

    Current lines pair with every payroll row of their month and every census
    election; retro lines skip both. All lines then pair with every master
    row. Keeps ``cobra_end_date`` for GL routing.

    A name that many people share pairs each of its lines with each of them.
    So lines are counted (``copies``), people are matched once for each billed
    name and month, and the lines join them last: no pair is ever shuffled.
    """
    name = ["employer_id", "period", "subscriber_name", "is_current"]
    lines = counted_lines(lines).withColumn("is_current", F.col("activity") == F.lit(CURRENT))
    names = lines.where(F.col("subscriber_name").isNotNull()).select(*name).distinct()
    resolved = resolve_identity_from(names, crosswalk)
    is_current = F.col("is_current")
    payroll = _payroll(deductions, profile)
    elections = census.where(F.col("benefit_code").isin(list(profile.benefit_codes))).select(
        "employer_id", "employee_number", "benefit_option"
    )
    master = employees.select("employer_id", "employee_number", "ssn", *MASTER_COLUMNS)
    df = lookup(resolved, payroll, ["employer_id", "period", "employee_number"], when=is_current)
    df = lookup(df, elections, ["employer_id", "employee_number"], when=is_current)
    df = lookup(df, master, ["employer_id", "employee_number"])
    people = df.select(*[c for c in df.columns if not c.startswith("_lk__")])
    df = lookup(lines, people, name).drop("is_current")
    _, ee_cost, er_cost = card_shares(F.col("cost"), profile.card)
    audit = line_verdict(
        F.col("activity") == F.lit(RETRO),
        F.col("cobra_end_date").isNotNull(),
        F.col("employment_status"),
        F.col("termination_date"),
        (F.col("cost") - F.col("payroll_total")).cast(MONEY),
        profile.tolerance,
    )
    df = df.select(
        *[c for c in df.columns if not c.startswith("_lk__")],
        ee_cost.alias("ee_cost"),
        er_cost.alias("er_cost"),
        audit.alias("audit"),
    )
    return df.withColumn("comments", review_comment(F.col("audit")))


def enrollment_audit_from(
    lines: DataFrame, crosswalk: DataFrame, census: DataFrame, employees: DataFrame, profile: Profile = VISION
) -> DataFrame:
    """Each census election of every billed period against the tier billed; equal rows are counted in ``copies``."""
    current = lines.where(F.col("activity") == F.lit(CURRENT))
    tiers = current.groupBy("employer_id", "period", "subscriber_name", "contract_type").agg(F.count(F.lit(1)).alias("copies"))
    billed = resolve_identity_from(tiers, crosswalk).where(F.col("employee_number").isNotNull())
    billed = billed.groupBy("employer_id", "period", "employee_number", "contract_type").agg(F.sum("copies").alias("copies"))
    periods = current.select("employer_id", "period").distinct()
    elections = census.where(F.col("benefit_code").isin(list(profile.benefit_codes))).select(
        "employer_id", "employee_number", "benefit_long", "benefit_option"
    )
    df = spread_join(elections, periods, "employer_id")
    df = lookup(df, billed, ["employer_id", "period", "employee_number"])
    df = lookup(df, employees.select("employer_id", "employee_number", "employee_name"),
                ["employer_id", "employee_number"])
    audit = enrollment_verdict(F.col("benefit_option"), F.col("contract_type"))
    return df.select(
        "employer_id",
        "period",
        "employee_number",
        "employee_name",
        "benefit_long",
        "benefit_option",
        "contract_type",
        audit.alias("audit"),
        review_comment(audit).alias("comments"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def issues_first(audit: DataFrame, *keys: str) -> DataFrame:
    """Issues above ``Good``: verdict descending, nulls first."""
    return audit.orderBy(F.desc_nulls_first("audit"), *keys)


def bill_audit_report(lines: DataFrame) -> DataFrame:
    """Audited lines in report layout, counted in ``copies``, with one control-total footer per invoice."""
    body = lines.select(*AUDIT_COLUMNS, "copies")
    return body.unionByName(audit_footers(lines, AUDIT_COLUMNS).withColumn("copies", F.lit(1)))


def _accounts(profile: Profile) -> tuple[Column, Column]:
    """EE and ER account of a line; ER goes to COBRA when a COBRA end date is set."""
    er_gl = F.when(F.col("cobra_end_date").isNotNull(), F.lit(profile.cobra_gl)).otherwise(F.lit(profile.er_gl))
    er_account = F.concat_ws(
        "-", F.lit("01"), er_gl,
        F.coalesce(F.col("org_level_1_code"), F.lit("0")),
        F.coalesce(F.col("org_level_2_code"), F.lit("0")),
    )
    return F.lit(f"01-{profile.ee_gl}-01-01"), er_account


def journal_from(lines: DataFrame, profile: Profile = VISION, posting_date: dt.date | None = None) -> DataFrame:
    """Balanced journal per invoice."""
    return journal(
        lines,
        *_accounts(profile),
        f"01-{profile.offset_gl}-01-01",
        profile.reference_label,
        keep_zero_rows=profile.keep_zero_journal_rows,
        posting_date=posting_date,
    )


def legs_from(lines: DataFrame, profile: Profile = VISION) -> DataFrame:
    return journal_legs(lines, *_accounts(profile), keep=("employee_number", "copies"))


class VisionRun:
    """The inputs of a vision reconciliation, built lazily from landing tables."""

    def __init__(self, spark: SparkSession, root: str | Tables):
        self.tables = tables_for(spark, root)

    def lines(self) -> DataFrame:
        return member_bill_lines_from(self.tables.member_bills, self.tables.member_adjustments)

    def crosswalk(self) -> DataFrame:
        return clean_crosswalk_from(self.tables.name_crosswalk)

    def resolved(self) -> DataFrame:
        return resolve_identity_from(self.lines(), self.crosswalk())

    def deductions(self, codes: Sequence[str] | None = None) -> DataFrame:
        return clean_deductions_from(with_codes(self.tables.deductions, codes))

    def census(self, codes: Sequence[str] | None = None) -> DataFrame:
        return clean_enrollments_from(with_codes(self.tables.enrollments, codes))

    def employees(self) -> DataFrame:
        return clean_employees_from(self.tables.hr_employees)

    def audited(self, lines: DataFrame | None = None) -> DataFrame:
        """The audited lines; ``lines`` are :meth:`lines` if they are stored already."""
        codes = VISION.benefit_codes
        lines = self.lines() if lines is None else lines
        return audited_lines_from(lines, self.crosswalk(), self.deductions(codes), self.census(codes), self.employees())

    def enrollment_audit(self, lines: DataFrame | None = None) -> DataFrame:
        lines = self.lines() if lines is None else lines
        return enrollment_audit_from(lines, self.crosswalk(), self.census(VISION.benefit_codes), self.employees())


# Reports over a folder of landing tables.


def member_bill_lines(spark: SparkSession, root: str) -> DataFrame:
    """Vision invoice lines and eligibility changes, each current or retro."""
    return VisionRun(spark, root).lines().select(*LINE_COLUMNS)


def resolve_identity(spark: SparkSession, root: str) -> DataFrame:
    """Every vision line with the employee number its subscriber name resolves to."""
    return VisionRun(spark, root).resolved().select(*LINE_COLUMNS, "employee_number")


def unmatched_names(spark: SparkSession, root: str) -> DataFrame:
    """Billed subscriber names resolving to no employee number, per invoice."""
    df = VisionRun(spark, root).resolved().where(F.col("employee_number").isNull())
    return df.groupBy("employer_id", "period", "subscriber_name").agg(F.count(F.lit(1)).alias("lines"))


def identity_check_from(resolved: DataFrame) -> DataFrame:
    per_name = resolved.groupBy("employer_id", "period", "subscriber_name").agg(
        F.max(F.col("employee_number").isNull().cast("int")).alias("unresolved")
    )
    return per_name.groupBy("employer_id", "period").agg(
        F.sum("unresolved").cast("long").alias("unmatched")
    ).withColumn("passed", F.col("unmatched") == 0)


def identity_check(spark: SparkSession, root: str) -> DataFrame:
    """Pass or fail each vision invoice on whether every billed name resolved."""
    return identity_check_from(VisionRun(spark, root).resolved())


def rate_lookup(spark: SparkSession, root: str) -> DataFrame:
    """EE and ER shares of each vision line from the card premium equal to its cost."""
    lines = VisionRun(spark, root).lines()
    tier, ee_cost, er_cost = card_shares(F.col("cost"), VISION.card)
    return lines.select(
        "employer_id",
        "period",
        "member_id",
        "subscriber_name",
        "activity",
        "cost",
        tier.alias("card_option"),
        ee_cost.alias("ee_cost"),
        er_cost.alias("er_cost"),
    )


def payroll_variance(spark: SparkSession, root: str) -> DataFrame:
    """Current vision lines against payroll, with the variance and its verdict."""
    run = VisionRun(spark, root)
    current = run.resolved().where(F.col("activity") == F.lit(CURRENT))
    payroll = _payroll(run.deductions(VISION.benefit_codes), VISION).select("employer_id", "period", "employee_number", "payroll_total")
    df = lookup(current, payroll, ["employer_id", "period", "employee_number"])
    x = (F.col("cost") - F.col("payroll_total")).cast(MONEY)
    return df.select(
        "employer_id",
        "period",
        "member_id",
        "subscriber_name",
        "employee_number",
        "cost",
        "payroll_total",
        x.alias("variance"),
        variance_verdict(x, VISION.tolerance).alias("verdict"),
    )


def name_keyed_bill_audit(spark: SparkSession, root: str) -> DataFrame:
    """Verdict and cost split of every vision line, plus a footer per invoice."""
    return repeat_rows(bill_audit_report(VisionRun(spark, root).audited()), "copies")


def name_keyed_enrollment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each enrolled vision member's tier against the tier billed, issues first."""
    audit = VisionRun(spark, root).enrollment_audit()
    ordered = issues_first(audit, "employer_id", "period", "employee_number")
    return repeat_rows(ordered.select(*ENROLLMENT_AUDIT_COLUMNS, "copies"), "copies")


def name_keyed_journal(spark: SparkSession, root: str, posting_date: dt.date | None = None) -> DataFrame:
    """Balanced vision journal per employer and period."""
    from premium_recon.operators.ledger import order_journal

    return order_journal(journal_from(VisionRun(spark, root).audited(), VISION, posting_date))


def name_keyed_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Billed total against booked shares per vision invoice."""
    return balance_check(VisionRun(spark, root).audited())
