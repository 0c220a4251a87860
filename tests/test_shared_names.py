"""Names that many people share: each of their lines pairs with each person, but no pair is made before it is needed."""

from __future__ import annotations

import datetime as dt

from landing import table, write_tables
from premium_recon.operators.merge import merge_extracts
from premium_recon.plans import vision

MONTH = dt.date(2023, 1, 1)


def test_lines_of_a_shared_name_are_counted_until_the_report(spark, tmp_path):
    people = [{"employer_id": 1, "subscriber_name": "LEE, SAM", "employee_number": f"{n:03}"} for n in range(20)]
    bill = {"source_file": "a", "employer_id": 1, "period": MONTH, "subscriber_name": "LEE, SAM", "product_type": "VISION",
            "contract_type": "S", "premium_amount": "$5.92"}
    bills = [bill | {"member_id": f"M{n}"} for n in range(30)]
    write_tables(spark, str(tmp_path), {"name_crosswalk": people, "member_bills": bills})
    audited = vision.VisionRun(spark, str(tmp_path)).audited().collect()
    assert len(audited) == 20 and {r.copies for r in audited} == {30}
    report = vision.name_keyed_bill_audit(spark, str(tmp_path)).collect()
    assert len(report) == 20 * 30 + 1
    footer = next(r for r in report if r.audit.startswith("Cost(Bill)"))
    assert footer.audit == "Cost(Bill) Total = $3552.00"


def test_merging_files_shuffles_a_table_once(spark):
    rows = [{"source_file": f, "employer_id": 1, "period": MONTH, "payroll_total": 1.5, "benefit_code": "VIS01"} for f in "aab"]
    merged = merge_extracts(table(spark, "deductions", rows), drop=("loaded_at",))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert merged.count() == 2
