"""Closing a month: reconciling and booking it alone, and seeing what late payroll changes afterwards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_recon.functions.text import MONEY
from premium_recon.operators.merge import count_copies
from premium_recon.plans import life as lif
from premium_recon.plans import medical as med
from premium_recon.plans import vision as vis
from premium_recon.plans.checks import days_late, verdict_class, with_carrier
from premium_recon.plans.cleaning import DEDUCTION_COLUMNS, clean_deduction_rows
from premium_recon.plans.inputs import bill_input_errors
from premium_recon.plans.monthly import coverage_run, id_keyed_reconciliation, materialise, name_keyed_reconciliation
from premium_recon.profiles import LIFE, MEDICAL, VISION
from premium_recon.session import checkpoint_root, work_dir
from premium_recon.sources.tables import Tables, tables_for

SUMMARY = "lines bigint, issue_lines bigint, bill_total decimal(18,2), balance string, enrollment_issues bigint, journal_rows bigint"


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def month_close(
    spark: SparkSession,
    root: str | Tables,
    month: dt.date = dt.date(2023, 8, 1),
    out_dir: str | None = None,
    posting_date: dt.date | None = None,
) -> DataFrame:
    """Reconcile and book one month for all carriers, and leave all other months' files as they are.

    Only that month's rows are read, so its results are those of a run over
    all months. An invoice with input errors (:func:`bill_input_errors`) is
    withheld: nothing is written for it, and its row here has only the number
    of errors. Report tables and journals go to ``out_dir``, by carrier in
    ``vision``, ``medical`` and ``life``.
    """
    out = out_dir or work_dir(spark, "month-close")
    tables = tables_for(spark, root).for_period(month)
    held = _checkpoint(bill_input_errors(spark, tables).groupBy("carrier", "employer_id").agg(F.count(F.lit(1)).alias("input_errors")))

    def without_held(carrier: str, *names: str) -> Tables:
        withheld = held.where(F.col("carrier") == carrier).select("employer_id")
        return tables.replaced(**{n: getattr(tables, n).join(withheld, "employer_id", "left_anti") for n in names})

    vision = name_keyed_reconciliation(
        spark, without_held(VISION.carrier, "member_bills", "member_adjustments"), f"{out}/vision", posting_date
    )
    medical = id_keyed_reconciliation(spark, tables, f"{out}/medical", posting_date)
    life = coverage_run(spark, without_held(LIFE.carrier, "coverage_sheets", "deductions"), f"{out}/life").withColumn(
        "issue_lines", F.col("audit_rows") - F.col("good")
    )

    def closed(summary: DataFrame, carrier: str) -> DataFrame:
        figures = [f.split() for f in SUMMARY.split(", ")]
        columns = [(F.col(name) if name in summary.columns else F.lit(None)).cast(kind).alias(name) for name, kind in figures]
        errors = F.col("input_errors") if "input_errors" in summary.columns else F.lit(0)
        period = F.lit(month).alias("period")
        return with_carrier(summary.select("employer_id", period, errors.cast("long").alias("input_errors"), *columns), carrier)

    parts = [closed(vision, VISION.carrier), closed(medical, MEDICAL.carrier), closed(life, LIFE.carrier)]
    parts += [closed(held.where(F.col("carrier") == c).drop("carrier"), c) for c in (VISION.carrier, LIFE.carrier)]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def payroll_states(deductions: DataFrame, codes: list[str], grace_days: int) -> DataFrame:
    """Cleaned payroll rows of some codes, once each, with their copies now and at close.

    At close, rows that landed more than ``grace_days`` after their month are
    not there yet.
    """
    in_time = F.coalesce(days_late() <= grace_days, F.lit(True))
    rows = count_copies(
        deductions.where(F.col("benefit_code").isin(codes)), {"now": F.lit(True), "closed": in_time}, drop=("loaded_at",)
    )
    return clean_deduction_rows(rows.select(*DEDUCTION_COLUMNS, "now", "closed"))


def with_gaps(payroll: DataFrame, keys: list[str]) -> DataFrame:
    """Payroll rows plus an empty one, there only at close, for each key whose rows all came late.

    A bill line of such a key pairs with its late rows now and with nothing at
    close, so one join gives both states.
    """
    late = payroll.groupBy(*keys).agg(F.sum("closed").alias("closed")).where(F.col("closed") == 0)
    gaps = late.select(*keys, F.lit(0).cast("long").alias("now"), F.lit(1).cast("long").alias("closed"))
    return payroll.unionByName(gaps, allowMissingColumns=True)


def restated_verdicts(spark: SparkSession, root: str | Tables, grace_days: int = 10) -> DataFrame:
    """Each month's audit verdicts at its close, without late payroll, and now.

    Payroll is read once and both states are audited in one run: every audited
    row carries how often it occurs in each.
    """
    tables = tables_for(spark, root)
    codes = [*VISION.benefit_codes, *MEDICAL.benefit_codes, *LIFE.benefit_codes]
    payroll = materialise(payroll_states(tables.deductions, codes, grace_days))
    of = lambda profile: payroll.where(F.col("benefit_code").isin(list(profile.benefit_codes)))
    invoice = ["employer_id", "period"]

    run = vis.VisionRun(spark, tables)
    rows = with_gaps(of(VISION), [*invoice, "employee_number", "benefit_code"])
    vision = vis.audited_lines_from(run.lines(), run.crosswalk(), rows, run.census(VISION.benefit_codes), run.employees())
    vision = vision.withColumns({c: F.coalesce(c, F.lit(1)) * F.col("copies") for c in ("now", "closed")})
    run = med.MedicalRun(spark, tables)
    rows = with_gaps(of(MEDICAL), [*invoice, "ssn", "benefit_code"])
    medical = med.audit_lines(run.lines(), med.medical_payroll(rows), run.census(MEDICAL.benefit_codes), run.employees())
    rows = with_gaps(lif.coverage_payroll(of(LIFE)), [*invoice, "employee_number", "coverage", "ssn"])
    life = lif.audit_from(lif.LifeRun(spark, tables).lines(), rows).withColumnRenamed("invoice_sum", "cost")
    life = life.where(F.col("cost").isNotNull() | (F.col("now") > 0))

    columns = [*invoice, "audit", "cost", "payroll_total", "now", "closed"]
    audited = with_carrier(vision.select(*columns), VISION.carrier)
    audited = audited.unionByName(with_carrier(medical.select(*columns), MEDICAL.carrier))
    audited = audited.unionByName(with_carrier(life.select(*columns), LIFE.carrier))
    once = F.lit(1).cast("long")
    audited = audited.select(
        "carrier",
        *invoice,
        verdict_class(F.col("audit")).alias("verdict_class"),
        (F.col("cost") - F.col("payroll_total")).alias("variance"),
        F.coalesce("now", once).alias("now"),
        F.coalesce("closed", once).alias("closed"),
    )
    total = lambda c: F.coalesce(F.sum(F.col("variance") * F.col(c)), F.lit(0)).cast(MONEY)
    result = audited.groupBy("carrier", *invoice, "verdict_class").agg(
        F.sum("closed").alias("closed_rows"),
        total("closed").alias("closed_variance"),
        F.sum("now").alias("current_rows"),
        total("now").alias("current_variance"),
    )
    return result.where((F.col("closed_rows") > 0) | (F.col("current_rows") > 0)).withColumn(
        "row_change", F.col("current_rows") - F.col("closed_rows")
    )
