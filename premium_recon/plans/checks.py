"""Cross-carrier checks and summaries built on the audited lines.

These reports answer the follow-up questions of a monthly close: where money
is billed but not deducted (or the reverse), who is billed after leaving,
which inputs repeat rows and so double matched lines, and what each employer,
organisation unit and ledger account carries over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from premium_recon.functions.text import MONEY, money_sum, month_index, round_money, strip_text, utc_date
from premium_recon.operators.joins import keep_unmatched, spread_join
from premium_recon.operators.merge import repeat_rows
from premium_recon.plans import medical as med
from premium_recon.plans import vision as vis
from premium_recon.plans.life import LifeRun
from premium_recon.profiles import MEDICAL, VISION
from premium_recon.sources.tables import Tables, tables_for

COMMON_LINE_COLUMNS = (
    "employer_id",
    "period",
    "employee_number",
    "activity",
    "cost",
    "payroll_total",
    "employment_status",
    "termination_date",
    "org_level_1_code",
    "org_level_2_code",
    "ee_cost",
    "er_cost",
    "audit",
)


def with_carrier(df: DataFrame, carrier: str) -> DataFrame:
    """``df`` with a leading constant ``carrier`` column."""
    return df.select(F.lit(carrier).alias("carrier"), *df.columns)


def audited_lines(spark: SparkSession, root: str) -> DataFrame:
    """Audited vision and medical lines (no footers) in one layout with a carrier; equal lines are counted in ``copies``."""
    root = tables_for(spark, root)
    v = vis.VisionRun(spark, root).audited().select(*COMMON_LINE_COLUMNS, "copies")
    m = med.MedicalRun(spark, root).audited().select(*COMMON_LINE_COLUMNS, F.lit(1).alias("copies"))
    return with_carrier(v, VISION.carrier).unionByName(with_carrier(m, MEDICAL.carrier))


def journals(spark: SparkSession, root: str) -> DataFrame:
    """Both carriers' journals with a carrier column."""
    root = tables_for(spark, root)
    v = vis.journal_from(vis.VisionRun(spark, root).audited())
    m = med.journal_from(med.MedicalRun(spark, root).audited())
    return with_carrier(v, VISION.carrier).unionByName(with_carrier(m, MEDICAL.carrier))


def _current_vision(spark: SparkSession, root: str) -> DataFrame:
    return vis.VisionRun(spark, root).resolved().where(F.col("activity") == F.lit(vis.CURRENT))


def _current_medical(spark: SparkSession, root: str) -> DataFrame:
    return med.MedicalRun(spark, root).lines().where(~F.col("retro"))


def _months_between(later: Column, earlier: Column) -> Column:
    return (month_index(later) - month_index(earlier)).cast("int")


def cobra_billing(spark: SparkSession, root: str) -> DataFrame:
    """COBRA continuation lines with months since termination and whether payroll deducts."""
    root = tables_for(spark, root)
    df = repeat_rows(audited_lines(spark, root).where(F.col("audit").startswith("COBRA")), "copies")
    return df.select(
        "carrier",
        "employer_id",
        "period",
        "employee_number",
        "termination_date",
        _months_between(F.col("period"), F.col("termination_date")).alias("months_since"),
        "cost",
        "ee_cost",
        "er_cost",
        F.col("payroll_total").isNotNull().alias("deducted"),
    )


def _nearest_premium(cost: Column, premiums: list) -> Column:
    """Card premium of cost's sign closest to cost; ties go to the smaller premium."""
    sign = F.when(cost < 0, F.lit(-1)).otherwise(F.lit(1))
    candidates = [
        F.struct(F.abs(cost - sign * F.lit(p)).alias("gap"), (sign * F.lit(p)).cast(MONEY).alias("premium"))
        for p in premiums
    ]
    return F.array_min(F.array(*candidates))["premium"]


def off_card_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bill lines whose amount matches no card premium, charged wholly to the employer."""
    root = tables_for(spark, root)
    from premium_recon.functions.rules import card_lookup

    v = vis.VisionRun(spark, root).lines()
    v_tier, _, _ = card_lookup(F.col("cost"), VISION.card)
    v = v.where(F.col("cost").isNotNull() & v_tier.isNull()).select(
        F.lit(VISION.carrier).alias("carrier"),
        "employer_id",
        "period",
        F.col("member_id").alias("member_key"),
        "activity",
        "cost",
        _nearest_premium(F.col("cost"), VISION.card.premiums()).alias("nearest_premium"),
    )
    m = med.MedicalRun(spark, root).lines()
    m_tier, _, _ = card_lookup(F.col("cost"), MEDICAL.card)
    not_cobra = ~med.is_cobra_split(F.col("account_name_detail"), F.col("cobra_account_name"))
    m = m.where(F.col("cost").isNotNull() & m_tier.isNull() & not_cobra).select(
        F.lit(MEDICAL.carrier).alias("carrier"),
        "employer_id",
        "period",
        F.col("ssn").alias("member_key"),
        "activity",
        "cost",
        _nearest_premium(F.col("cost"), MEDICAL.card.premiums()).alias("nearest_premium"),
    )
    out = v.unionByName(m)
    return out.withColumn("difference", (F.col("cost") - F.col("nearest_premium")).cast(MONEY))


def retro_net_by_member(spark: SparkSession, root: str) -> DataFrame:
    """Net retro charges and credits per member over all invoices, both carriers."""
    root = tables_for(spark, root)
    v = vis.VisionRun(spark, root).lines().where(F.col("activity") == F.lit(vis.RETRO)).select(
        F.lit(VISION.carrier).alias("carrier"), "employer_id", F.col("member_id").alias("member_key"), "period", "cost"
    )
    m = med.MedicalRun(spark, root).lines().where(F.col("retro")).select(
        F.lit(MEDICAL.carrier).alias("carrier"), "employer_id", F.col("ssn").alias("member_key"), "period", "cost"
    )
    credits = money_sum(F.when(F.col("cost") < 0, F.col("cost")))
    charges = money_sum(F.when(F.col("cost") > 0, F.col("cost")))
    return (
        v.unionByName(m)
        .groupBy("carrier", "employer_id", "member_key")
        .agg(
            F.count(F.lit(1)).alias("retro_lines"),
            credits.alias("credits"),
            charges.alias("charges"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
        .select(
            "carrier",
            "employer_id",
            "member_key",
            "retro_lines",
            "credits",
            "charges",
            (F.col("credits") + F.col("charges")).cast(MONEY).alias("net"),
            "first_period",
            "last_period",
        )
    )


def enrolled_not_billed(spark: SparkSession, root: str) -> DataFrame:
    """Census elections with no current bill line in a month the employer was billed."""
    root = tables_for(spark, root)
    census = vis.VisionRun(spark, root).census()
    out = []
    for carrier, code, key, current in (
        (VISION.carrier, "VIS01", "employee_number", _current_vision(spark, root)),
        (MEDICAL.carrier, "MED02", "ssn", _current_medical(spark, root)),
    ):
        periods = current.select("employer_id", "period").distinct()
        elections = census.where(F.col("benefit_code") == code).select(
            "employer_id", "employee_number", "ssn", "benefit_option"
        )
        expanded = spread_join(elections, periods, "employer_id")
        billed = current.select("employer_id", "period", key)
        missing = keep_unmatched(expanded, billed, ["employer_id", "period", key])
        out.append(
            missing.select(
                F.lit(carrier).alias("carrier"), "employer_id", "period", "employee_number", "ssn", "benefit_option"
            )
        )
    return out[0].unionByName(out[1])


def billed_not_enrolled(spark: SparkSession, root: str) -> DataFrame:
    """Current bill lines of people with no census election for that benefit."""
    root = tables_for(spark, root)
    census = vis.VisionRun(spark, root).census()
    v = _current_vision(spark, root)
    v_missing = keep_unmatched(
        v, census.where(F.col("benefit_code") == "VIS01").select("employer_id", "employee_number"),
        ["employer_id", "employee_number"],
    ).select(
        F.lit(VISION.carrier).alias("carrier"), "employer_id", "period",
        F.col("employee_number").alias("member_key"), F.col("subscriber_name").alias("name"), "contract_type", "cost",
    )
    m = _current_medical(spark, root)
    m_missing = keep_unmatched(
        m, census.where(F.col("benefit_code") == "MED02").select("employer_id", "ssn"), ["employer_id", "ssn"]
    ).select(
        F.lit(MEDICAL.carrier).alias("carrier"), "employer_id", "period",
        F.col("ssn").alias("member_key"), F.col("subscriber_full_name").alias("name"), "contract_type", "cost",
    )
    return v_missing.unionByName(m_missing)


def deducted_not_billed(spark: SparkSession, root: str) -> DataFrame:
    """Payroll deductions with no current bill line in the same month."""
    root = tables_for(spark, root)
    deductions = vis.VisionRun(spark, root).deductions()
    out = []
    for carrier, code, key, current in (
        (VISION.carrier, "VIS01", "employee_number", _current_vision(spark, root)),
        (MEDICAL.carrier, "MED02", "ssn", _current_medical(spark, root)),
    ):
        rows = deductions.where(F.col("benefit_code") == code).select(
            "employer_id", "period", "employee_number", "ssn", "payroll_total"
        )
        missing = keep_unmatched(rows, current.select("employer_id", "period", key), ["employer_id", "period", key])
        out.append(missing.select(F.lit(carrier).alias("carrier"), *rows.columns))
    return out[0].unionByName(out[1])


def annual_employer_cost(spark: SparkSession, root: str) -> DataFrame:
    """Employee and employer cost per employee and calendar year, per carrier."""
    root = tables_for(spark, root)
    df = audited_lines(spark, root)
    return df.groupBy("carrier", "employer_id", "employee_number", F.year("period").alias("year")).agg(
        F.sum("copies").alias("lines"),
        money_sum(F.col("ee_cost") * F.col("copies")).alias("ee_total"),
        money_sum(F.col("er_cost") * F.col("copies")).alias("er_total"),
    )


def gl_trial_balance(spark: SparkSession, root: str) -> DataFrame:
    """Debit and credit totals per ledger account over all periods, both carriers."""
    root = tables_for(spark, root)
    df = journals(spark, root)
    debits = money_sum(F.when(F.col("type") == "D", F.col("amount")))
    credits = money_sum(F.when(F.col("type") == "C", F.col("amount")))
    return df.groupBy("employer_id", "account").agg(
        debits.alias("debits"),
        credits.alias("credits"),
        F.countDistinct("period").alias("periods"),
    ).select(
        "employer_id", "account", "debits", "credits",
        (F.col("debits") - F.col("credits")).cast(MONEY).alias("net"), "periods",
    )


def journal_legs(spark: SparkSession, root: str) -> DataFrame:
    """The EE and ER ledger leg of every bill line, for drill-down."""
    root = tables_for(spark, root)
    v = repeat_rows(vis.legs_from(vis.VisionRun(spark, root).audited()), "copies")
    m = med.legs_from(med.MedicalRun(spark, root).audited())
    cols = ["employer_id", "period", "employee_number", "leg", "account", "type", "amount"]
    return with_carrier(v.select(*cols), VISION.carrier).unionByName(with_carrier(m.select(*cols), MEDICAL.carrier))


def org_cost_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Benefit cost per organisation unit, carrier and month."""
    root = tables_for(spark, root)
    df = audited_lines(spark, root)
    return df.groupBy("carrier", "employer_id", "period", "org_level_1_code", "org_level_2_code").agg(
        F.sum("copies").alias("lines"),
        money_sum(F.col("ee_cost") * F.col("copies")).alias("ee_total"),
        money_sum(F.col("er_cost") * F.col("copies")).alias("er_total"),
    )


def tier_changes(spark: SparkSession, root: str) -> DataFrame:
    """Members whose billed tier changed from one billed month to the next."""
    root = tables_for(spark, root)
    v = vis.VisionRun(spark, root).lines().where(F.col("activity") == F.lit(vis.CURRENT)).select(
        F.lit(VISION.carrier).alias("carrier"), "employer_id", F.col("member_id").alias("member_key"),
        "period", "contract_type",
    )
    m = med.MedicalRun(spark, root).lines().where(~F.col("retro")).select(
        F.lit(MEDICAL.carrier).alias("carrier"), "employer_id", F.col("ssn").alias("member_key"),
        "period", "contract_type",
    )
    member = ["carrier", "employer_id", "member_key"]
    tiers = (
        v.unionByName(m)
        .where(F.col("member_key").isNotNull() & F.col("contract_type").isNotNull())
        .groupBy(*member, "period")
        .agg(F.min("contract_type").alias("tier"))
    )
    w = Window.partitionBy(*member).orderBy("period")
    df = tiers.select(
        *member, "period", "tier",
        F.lag("period").over(w).alias("previous_period"),
        F.lag("tier").over(w).alias("previous_tier"),
    )
    return df.where(F.col("previous_tier").isNotNull() & (F.col("tier") != F.col("previous_tier")))


def master_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Employees with more than one differing master row."""
    root = tables_for(spark, root)
    versions = vis.VisionRun(spark, root).employees().distinct()
    return (
        versions.groupBy("employer_id", "employee_number")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.array_sort(F.collect_set("employment_status")).alias("statuses"),
            F.countDistinct("ssn").alias("ssns"),
        )
        .where(F.col("versions") >= 2)
    )


def payroll_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Employees with several payroll rows for one benefit code and month."""
    root = tables_for(spark, root)
    rows = vis.VisionRun(spark, root).deductions()
    key = ["employer_id", "period", "employee_number", "benefit_code"]
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct.groupBy(*key)
        .agg(
            F.sum("_n").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            money_sum(F.col("payroll_total") * F.col("_n")).alias("payroll_sum"),
        )
        .where(F.col("row_count") > 1)
    )


def duplicate_bill_lines(spark: SparkSession, root: str) -> DataFrame:
    """Members billed more than once as current in the same invoice month."""
    root = tables_for(spark, root)
    key = ["carrier", "employer_id", "period", "member_key"]
    out = []
    v = vis.VisionRun(spark, root).lines().where(F.col("activity") == F.lit(vis.CURRENT))
    v = v.select(F.lit(VISION.carrier).alias("carrier"), *vis.LINE_COLUMNS, F.col("member_id").alias("member_key"))
    m = med.MedicalRun(spark, root).lines().where(~F.col("retro"))
    m = m.select(F.lit(MEDICAL.carrier).alias("carrier"), *med.LINE_COLUMNS, F.col("ssn").alias("member_key"))
    for df in (v, m):
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        out.append(
            distinct.groupBy(*key)
            .agg(
                F.sum("_n").alias("lines"),
                F.count(F.lit(1)).alias("_distinct"),
                F.sum(F.col("cost") * F.col("_n")).cast(MONEY).alias("cost_sum"),
            )
            .where(F.col("lines") >= 2)
            .select(*key, "lines", (F.col("lines") - F.col("_distinct")).alias("identical"), "cost_sum")
        )
    return out[0].unionByName(out[1])


def days_late() -> Column:
    """Days from the end of a payroll row's month to its landing."""
    due = F.add_months(F.trunc(F.col("period"), "month"), 1)
    return F.datediff(utc_date(F.col("loaded_at")), due).cast("int")


def late_payroll_rows(spark: SparkSession, root: str, grace_days: int = 10) -> DataFrame:
    """Payroll deductions that landed more than ``grace_days`` after their month."""
    rows = tables_for(spark, root).deductions
    return rows.select(
        "employer_id",
        "period",
        strip_text(F.col("employee_number")).alias("employee_number"),
        "benefit_code",
        round_money(F.col("payroll_total")).alias("payroll_total"),
        "loaded_at",
        days_late().alias("days_late"),
    ).where(F.col("days_late") > grace_days)


def control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bill control totals per carrier, employer and month."""
    root = tables_for(spark, root)
    lines = audited_lines(spark, root)
    life = LifeRun(spark, root).lines().select(
        F.lit("life").alias("carrier"), "employer_id", "period",
        F.lit(None).cast("string").alias("activity"), F.col("invoice_sum").alias("cost"),
        F.lit(None).cast(MONEY).alias("ee_cost"), F.lit(None).cast(MONEY).alias("er_cost"),
        F.lit(1).alias("copies"),
    )
    cols = ["carrier", "employer_id", "period", "activity", "cost", "ee_cost", "er_cost", "copies"]
    df = lines.select(*cols).unionByName(life)
    is_life = F.col("carrier") == F.lit("life")
    total = lambda c: money_sum(F.col(c) * F.col("copies"))
    return df.groupBy("carrier", "employer_id", "period").agg(
        F.sum("copies").alias("lines"),
        F.sum(F.when(F.col("activity") == F.lit(vis.RETRO), F.col("copies")).otherwise(0)).alias("retro_lines"),
        total("cost").alias("bill_total"),
        F.when(F.max(is_life), F.lit(None)).otherwise(total("ee_cost")).cast(MONEY).alias("ee_total"),
        F.when(F.max(is_life), F.lit(None)).otherwise(total("er_cost")).cast(MONEY).alias("er_total"),
    )


def verdict_class(audit: Column) -> Column:
    return (
        F.when(audit == F.lit("Retro - Okay"), F.lit("retro"))
        .when(audit.startswith("COBRA"), F.lit("cobra"))
        .when(audit.startswith("Termed"), F.lit("termed"))
        .when(audit == F.lit("Good"), F.lit("good"))
        .when(audit.startswith("Issue - Billed"), F.lit("billed_more"))
        .when(audit.startswith("Issue - Bill $"), F.lit("billed_less"))
        .when(audit == F.lit("Issue - No Payroll Deduction"), F.lit("no_deduction"))
    )


def verdict_summary(spark: SparkSession, root: str) -> DataFrame:
    """Audit verdicts counted and totalled per carrier, employer, month and class."""
    root = tables_for(spark, root)
    lines = audited_lines(spark, root).select("carrier", "employer_id", "period", "audit", "cost", "payroll_total", "copies")
    life = LifeRun(spark, root).audit().select(
        F.lit("life").alias("carrier"), "employer_id", "period", "audit",
        F.col("invoice_sum").alias("cost"), "payroll_total", F.lit(1).alias("copies"),
    )
    df = lines.unionByName(life).withColumn("verdict_class", verdict_class(F.col("audit")))
    return df.groupBy("carrier", "employer_id", "period", "verdict_class").agg(
        F.sum("copies").alias("row_count"),
        money_sum(F.col("cost") * F.col("copies")).alias("billed"),
        money_sum((F.col("cost") - F.col("payroll_total")) * F.col("copies")).alias("variance"),
    )


def billed_vs_deducted(spark: SparkSession, root: str) -> DataFrame:
    """Total billed against total deducted per carrier, employer and month."""
    root = tables_for(spark, root)
    deductions = vis.VisionRun(spark, root).deductions()
    keys = ["carrier", "employer_id", "period"]
    billed = with_carrier(
        vis.VisionRun(spark, root).lines().where(F.col("activity") == F.lit(vis.CURRENT)).select("employer_id", "period", "cost"),
        VISION.carrier,
    ).unionByName(with_carrier(_current_medical(spark, root).select("employer_id", "period", "cost"), MEDICAL.carrier))
    carrier = F.when(F.col("benefit_code") == "VIS01", F.lit(VISION.carrier)).when(
        F.col("benefit_code") == "MED02", F.lit(MEDICAL.carrier)
    )
    deducted = deductions.where(F.col("benefit_code").isin("VIS01", "MED02")).select(
        carrier.alias("carrier"), "employer_id", "period", "payroll_total"
    )
    b = billed.groupBy(*keys).agg(F.sum("cost").alias("billed"))
    d = deducted.groupBy(*keys).agg(F.sum("payroll_total").alias("deducted"))
    df = b.join(d, keys, "full")
    bb = F.coalesce(F.col("billed"), F.lit(0)).cast(MONEY)
    dd = F.coalesce(F.col("deducted"), F.lit(0)).cast(MONEY)
    return df.select(*keys, bb.alias("billed"), dd.alias("deducted"), (bb - dd).cast(MONEY).alias("gap"))


def tier_mismatch_by_employer(spark: SparkSession, root: str) -> DataFrame:
    """Share of enrolled members billed at another tier, per carrier, employer and month."""
    root = tables_for(spark, root)
    cols = ["employer_id", "period", "contract_type", "audit"]
    v = with_carrier(vis.VisionRun(spark, root).enrollment_audit().select(*cols, "copies"), VISION.carrier)
    m = with_carrier(med.MedicalRun(spark, root).enrollment_audit().select(*cols, F.lit(1).alias("copies")), MEDICAL.carrier)
    rows = lambda which: F.sum(F.when(which, F.col("copies")).otherwise(0))
    return (
        v.unionByName(m)
        .groupBy("carrier", "employer_id", "period")
        .agg(
            F.sum("copies").alias("enrolled"),
            rows(F.col("audit") != F.lit("Good")).alias("mismatched"),
            rows(F.col("contract_type").isNull()).alias("unbilled"),
        )
        .withColumn("mismatch_share", (F.col("mismatched") / F.col("enrolled")).cast("double"))
    )


def terminated_still_billed(spark: SparkSession, root: str) -> DataFrame:
    """Current lines billed for months after termination that are not COBRA."""
    root = tables_for(spark, root)
    df = audited_lines(spark, root)
    term_month = F.trunc(F.col("termination_date"), "month")
    df = df.where(
        ~F.col("activity").eqNullSafe(F.lit(vis.RETRO))
        & (F.col("employment_status") == F.lit("Terminated"))
        & F.col("termination_date").isNotNull()
        & (F.col("period") > term_month)
        & ~F.coalesce(F.col("audit").startswith("COBRA"), F.lit(False))
    )
    return repeat_rows(df, "copies").select(
        "carrier", "employer_id", "period", "employee_number", "termination_date", "cost",
        _months_between(F.col("period"), F.col("termination_date")).alias("months_after"),
    )


def termed_still_deducted(spark: SparkSession, root: str) -> DataFrame:
    """Payroll deductions taken for months after an employee's termination."""
    root = tables_for(spark, root)
    run = vis.VisionRun(spark, root)
    leavers = run.employees().where(
        (F.col("employment_status") == F.lit("Terminated")) & F.col("termination_date").isNotNull()
    ).select("employer_id", "employee_number", "termination_date")
    rows = run.deductions().select("employer_id", "period", "employee_number", "benefit_code", "payroll_total")
    df = rows.join(leavers, ["employer_id", "employee_number"])
    df = df.where(F.col("period") > F.trunc(F.col("termination_date"), "month"))
    return df.select("employer_id", "period", "employee_number", "benefit_code", "payroll_total", "termination_date")


def period_readiness(spark: SparkSession, root: str) -> DataFrame:
    """Which inputs have landed per employer and month."""
    root = tables_for(spark, root)
    from premium_recon.functions.text import null_token

    t = tables_for(spark, root)
    keys = ["employer_id", "period"]
    payroll = t.deductions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("payroll_rows"), F.max("loaded_at").alias("last_payroll_load")
    )
    vision = t.member_bills.groupBy(*keys).agg(
        F.count(null_token(F.col("product_type"))).alias("vision_rows")
    )
    medical = t.account_bills.groupBy(*keys).agg(F.count(null_token(F.col("bill_number"))).alias("medical_rows"))
    life = t.coverage_sheets.select(*keys, "source_file", "sheet").distinct().groupBy(*keys).agg(
        F.count(F.lit(1)).alias("life_statements")
    )
    df = payroll.join(vision, keys, "full").join(medical, keys, "full").join(life, keys, "full")
    zero = F.lit(0).cast("long")
    return df.select(
        *keys,
        F.coalesce("payroll_rows", zero).alias("payroll_rows"),
        F.coalesce("vision_rows", zero).alias("vision_rows"),
        F.coalesce("medical_rows", zero).alias("medical_rows"),
        F.coalesce("life_statements", zero).alias("life_statements"),
        "last_payroll_load",
    )


def ambiguous_crosswalk_names(spark: SparkSession, root: str) -> DataFrame:
    """Crosswalk names mapping to more than one employee number."""
    root = tables_for(spark, root)
    from premium_recon.plans.cleaning import clean_crosswalk_from

    names = clean_crosswalk_from(tables_for(spark, root).name_crosswalk)
    pairs = names.where(F.col("employee_number").isNotNull()).select(
        "employer_id", "subscriber_name", "employee_number"
    ).distinct()
    return (
        pairs.groupBy("employer_id", "subscriber_name")
        .agg(
            F.count(F.lit(1)).alias("numbers"),
            F.array_sort(F.collect_list("employee_number")).alias("employee_numbers"),
        )
        .where(F.col("numbers") >= 2)
    )



def tier_cost_split(spark: SparkSession, root: str) -> DataFrame:
    """Billed premium and its EE and ER shares per carrier, employer, month and card tier.

    The tier is the rate-card row the billed amount matched (null when off the
    card), which is what the split actually used, not the label on the bill.
    Lines on the medical COBRA account are charged wholly to the member and
    not by the card: they have no tier and ``cobra`` set.
    """
    root = tables_for(spark, root)
    from premium_recon.functions.rules import card_lookup

    v = vis.VisionRun(spark, root).audited()
    m = med.MedicalRun(spark, root).audited()
    v_tier, _, _ = card_lookup(F.col("cost"), VISION.card)
    m_tier, _, _ = card_lookup(F.col("cost"), MEDICAL.card)
    cols = ["employer_id", "period", "cost", "ee_cost", "er_cost"]
    cobra = med.is_cobra_split(F.col("account_name_detail"), F.col("cobra_account_name"))
    lines = with_carrier(v.select(*cols, v_tier.alias("card_tier"), F.lit(False).alias("cobra"), "copies"), VISION.carrier).unionByName(
        with_carrier(m.select(*cols, F.when(~cobra, m_tier).alias("card_tier"), cobra.alias("cobra"), F.lit(1).alias("copies")), MEDICAL.carrier)
    )
    return lines.groupBy("carrier", "employer_id", "period", "card_tier", "cobra").agg(
        F.sum("copies").alias("lines"),
        money_sum(F.col("cost") * F.col("copies")).alias("billed"),
        money_sum(F.col("ee_cost") * F.col("copies")).alias("ee_total"),
        money_sum(F.col("er_cost") * F.col("copies")).alias("er_total"),
    )
