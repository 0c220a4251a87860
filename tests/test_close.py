"""Closing a month: bad input is reported and withheld, other months stay as they are. All bills are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from landing import LOADED, write_tables
from oracle import compare
from premium_recon.plans.checks import days_late, verdict_summary
from premium_recon.plans.close import month_close, restated_verdicts
from premium_recon.plans.inputs import bill_input_errors
from premium_recon.plans.settlement_sql import settlement_reference_sql
from premium_recon.session import checkpoint_root
from premium_recon.sources.tables import Tables

JULY, AUGUST = dt.date(2023, 7, 1), dt.date(2023, 8, 1)
HEADER = ["CERT NO.", "NAME", "LIFE", "AD+D", "LTD", "V LIFE", "V AD+D", "VS LIFE", "VS AD+D", "VC LIFE"]


def bill(employer: int, period: dt.date, amount: str | None, product: str | None = "VISION") -> dict:
    return {"source_file": "v", "employer_id": employer, "period": period, "member_id": f"M{amount}", "subscriber_name": "A, B",
            "product_type": product, "contract_type": "S", "premium_amount": amount}


def sheet(employer: int, period: dt.date, rows: list[list[str | None]], name: str = "s") -> list[dict]:
    return [{"source_file": f"l{employer}{period}", "employer_id": employer, "period": period, "sheet": name, "row_no": i, "cells": cells}
            for i, cells in enumerate(rows, 1)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("close"))
    odd = ["$5.92", " $1,000.5 ", "-$.5", "+5.", "1e2", "NA", None, "$5.92 CR", "5.9.2", "$", "five", "1e", "٣"]
    good = [["title"], ["Current Premium"], HEADER, ["111", "A", "4.50"], ["Total", None, "4.50"]]
    bad = [["title"], ["Current Premium"], HEADER, ["111", "A", "4.50", "x"], ["Adjustments"], HEADER, ["111", "A", "-1.00", "$3"], ["y", "B", "?"]]
    write_tables(spark, folder, {
        "member_bills": [bill(1, AUGUST, a) for a in odd] + [bill(1, AUGUST, "bad subtotal", None), bill(2, AUGUST, "$5.92"), bill(1, JULY, "$5.92"), bill(2, JULY, "?")],
        "member_adjustments": [{"source_file": "a", "employer_id": 3, "period": AUGUST, "subscriber_name": "A", "product_type": "V", "prem_adj": "minus 1"}] * 2,
        "coverage_sheets": sheet(1, AUGUST, good) + sheet(2, AUGUST, bad) + sheet(3, AUGUST, [["current premium"], HEADER, ["111", "A", "1"]]) + sheet(1, JULY, good),
        "hr_employees": [{"source_file": "h", "employer_id": e, "employee_number": "7", "ssn": "111", "extracted_at": LOADED} for e in (1, 2, 3)],
    })
    return folder


def test_every_unreadable_cell_is_listed(spark, root):
    found = Counter((r.carrier, r.employer_id, r.period, r.error, r.field, r.value, r.row_no) for r in bill_input_errors(spark, root).collect())
    amounts = {("vision", 1, AUGUST, "amount", "premium_amount", v, None): 1 for v in ("$5.92 CR", "5.9.2", "$", "five", "1e", "٣")}
    assert found == Counter(amounts | {
        ("vision", 2, JULY, "amount", "premium_amount", "?", None): 1,
        ("vision", 3, AUGUST, "amount", "prem_adj", "minus 1", None): 2,
        ("life", 2, AUGUST, "amount", "AD+D", "x", 4): 1,
        ("life", 2, AUGUST, "amount", "AD+D", "$3", 7): 1,
        ("life", 3, AUGUST, "section", None, None, None): 1,
    })
    ok, message = compare(bill_input_errors(spark, root), root, settlement_reference_sql()["bill_input_errors"])
    assert ok, message


def files(folder: Path) -> dict[str, int]:
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("*") if p.is_file() and p.name[0] not in "._"}


def test_invoices_with_errors_are_withheld_and_other_months_untouched(spark, root, tmp_path):
    out = str(tmp_path)
    month_close(spark, root, JULY, out).collect()
    before = files(tmp_path)
    found = {(r.carrier, r.employer_id): r for r in month_close(spark, root, AUGUST, out).collect()}
    after = files(tmp_path)
    assert {k: v for k, v in after.items() if "period=2023-08-01" not in k} == before
    assert {k: (r.input_errors, r.lines) for k, r in found.items()} == {
        ("vision", 1): (6, None), ("vision", 2): (0, 1), ("vision", 3): (2, None),
        ("life", 1): (0, 1), ("life", 2): (2, None), ("life", 3): (1, None),
    }
    assert found["vision", 2].balance == "In Balance, Bill = $5.92" and str(found["life", 1].bill_total) == "4.50"
    journals = [k for k in after if k.startswith("vision/journals") and "2023-08" in k]
    assert len(journals) == 1 and "employer_id=2" in journals[0]


@pytest.mark.parametrize("grace_days", [10, 10_000])
def test_both_states_equal_audits_of_what_had_landed(spark, data_dir, grace_days):
    tables = Tables(spark, str(data_dir / "odd"))
    early = tables.replaced(deductions=tables.deductions.where(F.coalesce(days_late() <= grace_days, F.lit(True))))
    closed, now = (
        {(r.carrier, r.employer_id, r.period, r.verdict_class): (r.row_count, r.variance) for r in verdict_summary(spark, state).collect()}
        for state in (early, tables)
    )
    want = Counter()
    for key in closed.keys() | now.keys():
        a, b = closed.get(key, (0, 0)), now.get(key, (0, 0))
        want[(*key, *a, *b, b[0] - a[0])] += 1
    assert Counter(tuple(r) for r in restated_verdicts(spark, tables, grace_days).collect()) == want
    assert (closed == now) == (grace_days > 10)


def test_payroll_of_both_states_is_stored_as_a_table(spark, root):
    """The audits read payroll from compressed files that hold only the columns they need."""
    stored = checkpoint_root(spark).split(":")[-1]
    assert [f for f in restated_verdicts(spark, root).inputFiles() if stored in f]
