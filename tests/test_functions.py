"""Column helpers and business rules on hand-picked values, odd ones included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from premium_recon.functions import rules, text
from premium_recon.profiles import MEDICAL, VISION


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"v {ddl}").select(expr(F.col("v")).alias("r")).first().r


def test_null_tokens_are_exact(spark):
    for token in ["NA", "Missing", "", "#N/A", "nan", "NULL"]:
        assert _one(spark, text.null_token, token, "string") is None
    for kept in [" NA", "na", "Na", "MISSING", "0"]:
        assert _one(spark, text.null_token, kept, "string") == kept


def test_strip_removes_every_kind_of_outer_space(spark):
    assert _one(spark, text.strip_text, "\t 00123  ", "string") == "00123"
    assert _one(spark, text.strip_text, "LAST,  FIRST", "string") == "LAST,  FIRST"


def test_money_rounding_is_half_up_on_the_decimal_form(spark):
    assert _one(spark, text.round_money, 2.675, "double") == Decimal("2.68")
    assert _one(spark, text.round_money, 32.800000001, "double") == Decimal("32.80")
    assert _one(spark, text.round_money, -0.005, "double") == Decimal("-0.01")


def test_parse_money_text(spark):
    assert _one(spark, text.parse_money, "$1,471.04", "string") == Decimal("1471.04")
    assert _one(spark, text.parse_money, "-$5.92", "string") == Decimal("-5.92")
    assert _one(spark, text.parse_money, "$-5.92", "string") == Decimal("-5.92")
    assert _one(spark, text.parse_money, "abc", "string") is None


def test_short_money_text(spark):
    cases = {"0.01": "0.01", "1.50": "1.5", "3.00": "3.0", "-5.92": "-5.92", "10.10": "10.1", "1200.00": "1200.0"}
    for value, shown in cases.items():
        assert _one(spark, text.short_money_text, Decimal(value), "decimal(18,2)") == shown


def test_variance_verdicts(spark):
    def verdict(x, tolerance):
        return _one(spark, lambda c: rules.variance_verdict(c, Decimal(tolerance)), x, "decimal(18,2)")

    assert verdict(Decimal("0.00"), "0") == "Good"
    assert verdict(Decimal("0.01"), "0") == "Issue - Billed $0.01 MORE than Payroll"
    assert verdict(Decimal("0.01"), "0.01") == "Good"
    assert verdict(Decimal("-0.01"), "0.01") == "Good"
    assert verdict(Decimal("-5.92"), "0") == "Issue - Bill $-5.92 LESS than Payroll"
    assert verdict(None, "0") == "Issue - No Payroll Deduction"


def test_line_verdict_priority_and_missing_month(spark):
    df = spark.createDataFrame(
        [(True, True, "Terminated", dt.date(2023, 5, 1)), (False, True, "Terminated", None),
         (False, False, "Terminated", dt.date(2023, 7, 31)), (False, False, "Active", None)],
        "retro boolean, cobra boolean, status string, term date",
    )
    out = df.select(
        rules.line_verdict(F.col("retro"), F.col("cobra"), F.col("status"), F.col("term"),
                           F.lit(None).cast("decimal(18,2)"), Decimal("0")).alias("v")
    ).collect()
    assert [r.v for r in out] == [
        "Retro - Okay", "COBRA - Emp Termed in nan-nan", "Termed in 07-2023", "Issue - No Payroll Deduction",
    ]


def test_card_shares_add_up_and_ignore_the_tier(spark):
    costs = [Decimal(x) for x in ["5.92", "-10.66", "7.00", "0.00"]]
    df = spark.createDataFrame([(c,) for c in costs] + [(None,)], "cost decimal(18,2)")
    tier, ee, er = rules.card_shares(F.col("cost"), VISION.card)
    rows = df.select("cost", tier.alias("t"), ee.alias("ee"), er.alias("er")).collect()
    got = {r.cost: (r.t, r.ee, r.er) for r in rows}
    assert got[Decimal("5.92")] == ("Employee Only", Decimal("2.96"), Decimal("2.96"))
    assert got[Decimal("-10.66")] == ("Employee + Child(ren)", Decimal("-5.33"), Decimal("-5.33"))
    assert got[Decimal("7.00")] == (None, Decimal("0.00"), Decimal("7.00"))
    assert got[None] == (None, Decimal("0.00"), None)
    for r in rows:
        if r.cost is not None:
            assert r.ee + r.er == r.cost


def test_medical_card_entries_balance():
    for _, premium, ee, er in MEDICAL.card.entries():
        assert ee + er == premium


def test_debit_credit_treats_zero_as_credit(spark):
    assert _one(spark, rules.debit_credit, Decimal("0.00"), "decimal(18,2)") == "C"
    assert _one(spark, rules.debit_credit, Decimal("0.01"), "decimal(18,2)") == "D"


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2023, 7, 31, 23, 30)
    assert _one(spark, text.utc_date, ts, "timestamp") == dt.date(2023, 7, 31)
