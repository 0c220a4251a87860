"""The business rules of the audit, as Column expressions.

Each rule is a ``when`` chain over built-in functions, so verdicts, GL routing
and shares are computed inside the JVM with no Python UDF.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from premium_recon.functions.text import MONEY, month_label, short_money_text
from premium_recon.profiles import RateCard

GOOD = "Good"
NO_DEDUCTION = "Issue - No Payroll Deduction"
RETRO_OK = "Retro - Okay"
TIER_MISMATCH = "Issue - Bill Option does not match Core"
REVIEW_COMMENT = "Replace this text with Comments on issue"


def money(value: Decimal | str | int) -> Column:
    return F.lit(Decimal(str(value))).cast(MONEY)


def map_labels(c: Column, mapping: dict[str, str]) -> Column:
    """Translate labels through ``mapping``; unknown labels become null."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def variance_verdict(x: Column, tolerance: Decimal) -> Column:
    """Verdict on ``x = billed - payroll``; null when either side is missing."""
    text = short_money_text(x)
    return (
        F.when(x.isNull(), F.lit(NO_DEDUCTION))
        .when(F.abs(x) <= money(tolerance), F.lit(GOOD))
        .when(x > 0, F.concat(F.lit("Issue - Billed $"), text, F.lit(" MORE than Payroll")))
        .otherwise(F.concat(F.lit("Issue - Bill $"), text, F.lit(" LESS than Payroll")))
    )


def line_verdict(
    is_retro: Column,
    is_cobra: Column,
    status: Column,
    termination_date: Column,
    variance: Column,
    tolerance: Decimal,
) -> Column:
    """Retro, COBRA and terminated lines first, then the payroll variance."""
    termed = month_label(termination_date)
    return (
        F.when(is_retro, F.lit(RETRO_OK))
        .when(is_cobra, F.concat(F.lit("COBRA - Emp Termed in "), termed))
        .when(status == F.lit("Terminated"), F.concat(F.lit("Termed in "), termed))
        .otherwise(variance_verdict(variance, tolerance))
    )


def enrollment_verdict(enrolled: Column, billed: Column) -> Column:
    """``Good`` when both tiers are present and equal; a null is an issue."""
    return F.when(enrolled == billed, F.lit(GOOD)).otherwise(F.lit(TIER_MISMATCH))


def review_comment(verdict: Column) -> Column:
    """A placeholder comment on every issue, for the person who checks it to replace."""
    return F.when(verdict.contains("Issue"), F.lit(REVIEW_COMMENT)).otherwise(F.lit(""))


def debit_credit(amount: Column) -> Column:
    """``D`` above zero, else ``C``; zero is a credit."""
    return F.when(amount > 0, F.lit("D")).otherwise(F.lit("C"))


def card_lookup(cost: Column, card: RateCard) -> tuple[Column, Column, Column]:
    """Tier, EE and ER share of the card row whose premium equals ``cost``.

    The card and its negation form a map literal keyed by premium, so the
    lookup is one hash probe per row and needs no join. Off-card amounts give
    nulls.
    """
    pairs = []
    for tier, premium, ee, er in card.entries():
        pairs += [
            money(premium),
            F.struct(F.lit(tier).alias("tier"), money(ee).alias("ee"), money(er).alias("er")),
        ]
    hit = F.try_element_at(F.create_map(*pairs), cost.cast(MONEY))
    return hit["tier"], hit["ee"], hit["er"]


def card_shares(cost: Column, card: RateCard) -> tuple[Column, Column, Column]:
    """(card tier, EE share, ER share): off the card the employer pays it all."""
    tier, ee, er = card_lookup(cost, card)
    ee_cost = F.when(tier.isNotNull(), ee).otherwise(money(0))
    er_cost = F.when(tier.isNotNull(), er).otherwise(cost.cast(MONEY))
    return tier, ee_cost, er_cost
