"""Carrier profiles: everything that differs between the three carriers.

A profile is plain data. The plans read codes, keys, tier labels, rate cards,
GL codes and tolerances from it, so one set of operators serves every carrier.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Census tier names, in rate-card order.
TIERS = (
    "Employee Only",
    "Employee + Child(ren)",
    "Employee + Spouse/DP",
    "Employee + Family",
)

# Life and disability coverages in unpivot order, with the column names the
# typed statement rows use for them.
COVERAGES = ("LIFE", "AD+D", "LTD", "V LIFE", "V AD+D", "VS LIFE", "VS AD+D", "VC LIFE")
COVERAGE_COLUMNS = ("life", "ad_d", "ltd", "v_life", "v_ad_d", "vs_life", "vs_ad_d", "vc_life")

# Payroll benefit codes of the life and disability carrier and the coverage
# each one pays for (compared case-sensitively).
COVERAGE_CODES = {
    "LIFL1": "LIFE",
    "LIFL2": "LIFE",
    "LIFL3": "LIFE",
    "LIFL4": "LIFE",
    "ADDL1": "AD+D",
    "ADDL2": "AD+D",
    "ADDL3": "AD+D",
    "ADDL4": "AD+D",
    "LTDL": "LTD",
    "LIFLE": "V LIFE",
    "ADDLE": "V AD+D",
    "LIFLS": "VS LIFE",
    "ADDLS": "VS AD+D",
    "LIFLC": "VC LIFE",
}


@dataclass(frozen=True)
class RateCard:
    """Monthly premium per tier with its employee (EE) and employer (ER) share."""

    rows: tuple[tuple[str, Decimal, Decimal, Decimal], ...]

    def entries(self) -> list[tuple[str, Decimal, Decimal, Decimal]]:
        """The card followed by its negation, used to match reversals."""
        negated = [(t, -p, -ee, -er) for t, p, ee, er in self.rows]
        return list(self.rows) + negated

    def premiums(self) -> list[Decimal]:
        return [p for _, p, _, _ in self.rows]


def _card(*rows: tuple[str, str, str, str]) -> RateCard:
    return RateCard(tuple((t, Decimal(p), Decimal(ee), Decimal(er)) for t, p, ee, er in rows))


# Vision card: premium = EE + ER.
VISION_CARD = _card(
    ("Employee Only", "5.92", "2.96", "2.96"),
    ("Employee + Child(ren)", "10.66", "5.33", "5.33"),
    ("Employee + Spouse/DP", "10.08", "5.04", "5.04"),
    ("Employee + Family", "16.00", "8.00", "8.00"),
)

# Medical card: premium = EE + ER.
MEDICAL_CARD = _card(
    ("Employee Only", "794.64", "103.30", "691.34"),
    ("Employee + Child(ren)", "1430.35", "354.41", "1075.94"),
    ("Employee + Spouse/DP", "1748.21", "479.96", "1268.25"),
    ("Employee + Family", "2463.39", "762.46", "1700.93"),
)


@dataclass(frozen=True)
class Profile:
    """Settings of one carrier's monthly reconciliation."""

    carrier: str
    benefit_codes: tuple[str, ...]
    key: str
    tier_labels: dict[str, str] = field(default_factory=dict)
    card: RateCard | None = None
    ee_gl: str | None = None
    er_gl: str | None = None
    cobra_gl: str | None = None
    offset_gl: str | None = None
    tolerance: Decimal = Decimal("0")
    keep_zero_journal_rows: bool = True
    reference_label: str = ""
    payroll_overrides: dict[str, dict[Decimal, Decimal]] = field(default_factory=dict)


# Name-keyed vision carrier: bill tier labels, GL codes EE 2411, ER 7107,
# COBRA 1408 and offset 2003, no tolerance, zero journal rows kept.
VISION = Profile(
    carrier="vision",
    benefit_codes=("VIS01",),
    key="employee_number",
    tier_labels={
        "S": "Employee Only",
        "S+DEP": "Employee + Child(ren)",
        "2P": "Employee + Spouse/DP",
        "FAM": "Employee + Family",
    },
    card=VISION_CARD,
    ee_gl="2411",
    er_gl="7107",
    cobra_gl="1408",
    offset_gl="2003",
    tolerance=Decimal("0"),
    keep_zero_journal_rows=True,
    reference_label="Vision",
)

# SSN-keyed medical carrier: bill tier labels, GL codes EE 2404, ER 7101,
# COBRA 1405 and offset 2003, one-cent tolerance, zero journal rows dropped,
# and two payroll cent corrections applied before matching.
MEDICAL = Profile(
    carrier="medical",
    benefit_codes=("MED02",),
    key="ssn",
    tier_labels={
        "EE Only": "Employee Only",
        "EE Plus Child": "Employee + Child(ren)",
        "EE Plus Spouse": "Employee + Spouse/DP",
        "Family": "Employee + Family",
    },
    card=MEDICAL_CARD,
    ee_gl="2404",
    er_gl="7101",
    cobra_gl="1405",
    offset_gl="2003",
    tolerance=Decimal("0.01"),
    keep_zero_journal_rows=False,
    reference_label="Medical",
    payroll_overrides={
        "employer_amount": {Decimal("593.84"): Decimal("593.85")},
        "payroll_total": {Decimal("733.12"): Decimal("733.13")},
    },
)

# Life and disability carrier: statements with one column per coverage,
# matched on employee number, coverage and SSN, one-cent tolerance, no journal.
LIFE = Profile(
    carrier="life",
    benefit_codes=tuple(COVERAGE_CODES),
    key="ssn",
    tolerance=Decimal("0.01"),
)
