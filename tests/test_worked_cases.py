"""Hand-worked reconciliations on tiny invented bills, checked line by line.

Every person, number and employer below is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from landing import LOADED, write_tables
from premium_recon.plans import life, medical, vision

D = Decimal
JUNE = dt.date(2023, 6, 1)
EMPLOYER = 1001


def _employee(number, ssn, org1, org2, status="Active", term=None, name=None):
    return {
        "source_file": "hr_a.xlsx", "employer_id": EMPLOYER, "employee_number": number, "ssn": ssn,
        "employee_name": name, "employment_status": status, "org_level_1_code": org1, "org_level_2_code": org2,
        "termination_date": term, "extracted_at": LOADED,
    }


def _deduction(number, ssn, code, total, employer_amount=None):
    return {
        "source_file": "payroll_a.xlsx", "employer_id": EMPLOYER, "period": JUNE, "check_date": JUNE,
        "employee_number": number, "ssn": ssn, "benefit_code": code, "employee_amount": 0.0,
        "employer_amount": employer_amount if employer_amount is not None else total, "payroll_total": total,
        "loaded_at": LOADED,
    }


@pytest.fixture(scope="module")
def vision_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("vision"))
    bills = [
        ("A", "S", "$5.92", None),
        ("B", "S+DEP", "$10.66", None),
        ("C", "2P", "$10.08", None),
        ("D", "FAM", "$16.00", None),
        ("E", "S", "$5.92", dt.date(2023, 5, 31)),
        ("F", "S", "$5.92", None),
        ("Z", "S", "$7.00", None),
    ]
    member_bills = [
        {"source_file": "vision_a.xlsx", "employer_id": EMPLOYER, "period": JUNE, "member_id": f"M{n}",
         "subscriber_name": f" MEMBER {n} ", "product_type": "VISION", "contract_type": tier,
         "premium_amount": amount, "cobra_end_date": cobra}
        for n, tier, amount, cobra in bills
    ]
    member_bills.append({"source_file": "vision_a.xlsx", "employer_id": EMPLOYER, "period": JUNE,
                         "product_type": None, "premium_amount": "$1,471.04"})
    adjustments = [
        {"source_file": "vision_a.xlsx", "employer_id": EMPLOYER, "period": JUNE, "member_id_number": "MA",
         "subscriber_name": "MEMBER A", "product_type": "VISION", "prem_adj": "-$5.92", "reason_code": "TRM"},
        {"source_file": "vision_a.xlsx", "employer_id": EMPLOYER, "period": JUNE, "member_id_number": "MA",
         "subscriber_name": "MEMBER A", "product_type": "VISION", "prem_adj": "$0.00", "reason_code": "CHG"},
    ]
    crosswalk = [
        {"employer_id": EMPLOYER, "subscriber_name": f"MEMBER {n}", "employee_number": f"000000{i}"}
        for i, n in enumerate("ABCDEF", start=1)
    ]
    employees = [
        _employee("000000" + str(i), f"90000000{i}", org1, org2, status, term)
        for i, (org1, org2, status, term) in enumerate(
            [
                ("10", "20", "Active", None),
                ("10", "20", "Active", None),
                ("10", "30", "Active", None),
                ("10", "30", "Active", None),
                ("10", "20", "Terminated", dt.date(2023, 5, 15)),
                ("10", "20", "Terminated", dt.date(2023, 7, 31)),
            ],
            start=1,
        )
    ]
    deductions = [
        _deduction("0000001", "900000001", "VIS01", 5.92),
        _deduction("0000002", "900000002", "VIS01", 10.65),
        _deduction("0000003", "900000003", "VIS01", 16.00),
        _deduction("0000006", "900000006", "VIS01", 5.92),
    ]
    enrollments = [
        {"source_file": "census_a.xlsx", "employer_id": EMPLOYER, "employee_number": "0000001",
         "benefit_code": "VIS01", "benefit_option": "Employee Only", "extracted_at": LOADED},
        {"source_file": "census_a.xlsx", "employer_id": EMPLOYER, "employee_number": "0000002",
         "benefit_code": "VIS01", "benefit_option": "Employee Only", "extracted_at": LOADED},
    ]
    write_tables(spark, root, {
        "member_bills": member_bills, "member_adjustments": adjustments, "name_crosswalk": crosswalk,
        "hr_employees": employees, "deductions": deductions, "enrollments": enrollments,
    })
    return root


def test_vision_audit_lines(spark, vision_root):
    rows = vision.name_keyed_bill_audit(spark, vision_root).collect()
    lines = {(r.subscriber_name, r.activity): r for r in rows if r.subscriber_name}
    expect = {
        ("MEMBER A", "Activity"): (D("2.96"), D("2.96"), "Good"),
        ("MEMBER B", "Activity"): (D("5.33"), D("5.33"), "Issue - Billed $0.01 MORE than Payroll"),
        ("MEMBER C", "Activity"): (D("5.04"), D("5.04"), "Issue - Bill $-5.92 LESS than Payroll"),
        ("MEMBER D", "Activity"): (D("8.00"), D("8.00"), "Issue - No Payroll Deduction"),
        ("MEMBER E", "Activity"): (D("2.96"), D("2.96"), "COBRA - Emp Termed in 05-2023"),
        ("MEMBER F", "Activity"): (D("2.96"), D("2.96"), "Termed in 07-2023"),
        ("MEMBER A", "Retroactivity"): (D("-2.96"), D("-2.96"), "Retro - Okay"),
        ("MEMBER Z", "Activity"): (D("0.00"), D("7.00"), "Issue - No Payroll Deduction"),
    }
    assert {k: (r.ee_cost, r.er_cost, r.audit) for k, r in lines.items()} == expect
    assert lines[("MEMBER D", "Activity")].comments == "Replace this text with Comments on issue"
    assert lines[("MEMBER A", "Activity")].comments == ""
    assert lines[("MEMBER Z", "Activity")].employee_number is None
    footer = [r for r in rows if r.subscriber_name is None]
    assert [(f.audit, f.comments) for f in footer] == [("Cost(Bill) Total = $55.58", "GL Total = $55.58")]


def test_vision_balance_and_journal(spark, vision_root):
    (balance,) = vision.name_keyed_balance_check(spark, vision_root).collect()
    assert balance.balance == "In Balance, Bill = $55.58"
    journal = [(r.account, r.type, r.amount) for r in vision.name_keyed_journal(spark, vision_root).collect()]
    assert journal == [
        ("01-1408-10-20", "D", D("2.96")),
        ("01-2411-01-01", "C", D("2.96")),
        ("01-2411-01-01", "D", D("27.25")),
        ("01-7107-0-0", "D", D("7.00")),
        ("01-7107-10-20", "C", D("2.96")),
        ("01-7107-10-20", "D", D("11.25")),
        ("01-7107-10-30", "D", D("13.04")),
        ("01-2003-01-01", "C", D("55.58")),
    ]
    row = vision.name_keyed_journal(spark, vision_root).first()
    assert (row.date, row.journal, row.reference) == ("6/30/2023", "JE", "Vision 06-2023")


def test_vision_enrollment_and_identity(spark, vision_root):
    audit = vision.name_keyed_enrollment_audit(spark, vision_root).collect()
    assert [(r.employee_number, r.contract_type, r.audit) for r in audit] == [
        ("0000002", "Employee + Child(ren)", "Issue - Bill Option does not match Core"),
        ("0000001", "Employee Only", "Good"),
    ]
    (check,) = vision.identity_check(spark, vision_root).collect()
    assert (check.unmatched, check.passed) == (1, False)
    (name,) = vision.unmatched_names(spark, vision_root).collect()
    assert (name.subscriber_name, name.lines) == ("MEMBER Z", 1)


@pytest.fixture(scope="module")
def medical_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("medical"))
    employers = [{"employer_id": EMPLOYER, "employer_name": "Example Employer",
                  "cobra_account_name": "Example Employer COBRA", "state_code": "XX", "onboarded_on": JUNE}]

    def line(ssn, tier, amount, activity="Current", account="Example Employer"):
        return {"source_file": "medical_a.xlsx", "employer_id": EMPLOYER, "period": JUNE, "bill_number": "B1",
                "account_name_detail": account, "member_ssn": ssn, "coverage_month": "06/2023",
                "contract_type": tier, "activity": activity, "total_premium": amount}

    bills = [
        line("900-00-0001", "EE Only", 794.64),
        line("900-00-0002", "EE Plus Child", 1430.35),
        line("900-00-0003", "EE Only", 810.53, account="Example Employer COBRA"),
        line("900-00-0004", "EE Plus Spouse", -1748.21, activity="Retroactivity"),
        line("900-00-0005", "EE Only", 733.13),
        {**line("900-00-0006", "EE Only", 794.64), "bill_number": None},
    ]
    employees = [
        _employee("000000" + str(i), f"90000000{i}", org1, org2, status, term)
        for i, (org1, org2, status, term) in enumerate(
            [
                ("10", "20", "Active", None),
                ("10", "20", "Active", None),
                ("10", "30", "Terminated", dt.date(2023, 4, 30)),
                ("10", "20", "Active", None),
                ("10", "20", "Active", None),
            ],
            start=1,
        )
    ]
    deductions = [
        _deduction("0000001", "900000001", "MED02", 794.63),
        _deduction("0000002", "900000002", "MED02", 1430.33),
        _deduction("0000005", "900 00 0005", "MED02", 733.12, employer_amount=593.84),
    ]
    write_tables(spark, root, {"employers": employers, "account_bills": bills, "hr_employees": employees,
                               "deductions": deductions})
    return root


def test_medical_audit_lines(spark, medical_root):
    rows = [r for r in medical.id_keyed_bill_audit(spark, medical_root).collect() if r.ssn]
    got = {r.ssn: (r.ee_cost, r.er_cost, r.audit) for r in rows}
    assert got == {
        "900000001": (D("103.30"), D("691.34"), "Good"),
        "900000002": (D("354.41"), D("1075.94"), "Issue - Billed $0.02 MORE than Payroll"),
        "900000003": (D("810.53"), D("0.00"), "COBRA - Emp Termed in 04-2023"),
        "900000004": (D("-479.96"), D("-1268.25"), "Retro - Okay"),
        "900000005": (D("0.00"), D("733.13"), "Good"),
    }
    overridden = [r for r in rows if r.ssn == "900000005"][0]
    assert (overridden.payroll_total, overridden.employer_amount) == (D("733.13"), D("593.85"))


def test_medical_journal_drops_zero_rows(spark, medical_root):
    journal = [(r.account, r.type, r.amount) for r in medical.id_keyed_journal(spark, medical_root).collect()]
    assert journal == [
        ("01-1405-01-01", "D", D("810.53")),
        ("01-2404-01-01", "C", D("479.96")),
        ("01-2404-01-01", "D", D("457.71")),
        ("01-7101-10-20", "C", D("1268.25")),
        ("01-7101-10-20", "D", D("2500.41")),
        ("01-2003-01-01", "C", D("2020.44")),
    ]
    (balance,) = medical.id_keyed_balance_check(spark, medical_root).collect()
    assert balance.balance == "In Balance, Bill = $2020.44"


@pytest.fixture(scope="module")
def life_root(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("life"))
    header = ["CERT NO.", "NAME", "LIFE", "AD+D", "LTD", "V LIFE", "V AD+D", "VS LIFE", "VS AD+D", "VC LIFE"]
    pad = [None] * 6
    cells = [
        [None, "Statement", None, None, *pad],
        ["Current Premium", None, None, None, *pad],
        header,
        ["900000001", "MEMBER A", "4.50", "1.00", *pad],
        ["900000002", "MEMBER B", "6.00", None, *pad],
        ["900000009", "MEMBER Z", "3.00", None, *pad],
        ["Total", None, "13.50", "1.00", *pad],
        ["Adjustments", None, None, None, *pad],
        header,
        ["900000001", "MEMBER A", "-4.50", None, *pad],
    ]
    sheets = [
        {"source_file": "life_a.xlsx", "employer_id": EMPLOYER, "period": JUNE, "sheet": "Sheet1",
         "row_no": i, "cells": c}
        for i, c in enumerate(cells, start=1)
    ]
    employees = [_employee("0000001", "900000001", "10", "20"), _employee("0000002", "900000002", "10", "20")]
    deductions = [
        _deduction("0000001", "900000001", "LIFL1", 4.49),
        _deduction("0000002", "900000002", "LIFL2", 4.50),
        _deduction("0000002", "900000002", "LTDL", 2.00),
    ]
    write_tables(spark, root, {"coverage_sheets": sheets, "hr_employees": employees, "deductions": deductions})
    return root


def test_coverage_lines_and_audit(spark, life_root):
    lines = sorted((r.name, r.coverage, r.invoice_sum) for r in life.coverage_lines(spark, life_root).collect())
    assert lines == [("MEMBER A", "AD+D", D("1.00")), ("MEMBER A", "LIFE", D("4.50")), ("MEMBER B", "LIFE", D("6.00"))]
    audit = sorted(
        (r.employee_number, r.coverage, r.audit, r.name) for r in life.coverage_audit(spark, life_root).collect()
    )
    assert audit == [
        ("0000001", "AD+D", "Issue - No Payroll Deduction", "MEMBER A"),
        ("0000001", "LIFE", "Good", "MEMBER A"),
        ("0000002", "LIFE", "Issue - Billed $1.5 MORE than Payroll", "MEMBER B"),
        ("0000002", "LTD", "Issue - No Payroll Deduction", None),
    ]
    adjustments = [(r.name, r.coverage, r.invoice_sum) for r in life.coverage_adjustments(spark, life_root).collect()]
    assert adjustments == [("MEMBER A", "LIFE", D("-4.50"))]
    unknown = [(r.cert_no, r.billed) for r in life.unknown_certificates(spark, life_root).collect()]
    assert unknown == [("900000009", D("3.00"))]
    totals = {r.coverage: (r.printed_total, r.member_total) for r in life.coverage_statement_totals(spark, life_root).collect()}
    assert totals["LIFE"] == (D("13.50"), D("13.50"))
    assert totals["AD+D"] == (D("1.00"), D("1.00"))
    assert totals["LTD"] == (None, D("0.00"))
    present = sorted((r.coverage, r.row_count) for r in life.present_coverages(spark, life_root).collect())
    assert present == [("AD+D", 1), ("LIFE", 3)]


def test_merge_counts_copies_per_file(spark):
    from premium_recon.operators.merge import merge_extracts

    rows = [("f1", "a", None), ("f1", "b", 1), ("f1", "b", 1), ("f1", "c", 2), ("f1", "c", 2),
            ("f2", "a", None), ("f2", "b", 1), ("f2", "b", 1), ("f2", "b", 1), ("f2", "d", 3)]
    df = spark.createDataFrame(rows, "source_file string, k string, v int")
    counts = {}
    for r in merge_extracts(df).collect():
        counts[r.k] = counts.get(r.k, 0) + 1
    assert counts == {"a": 1, "b": 6, "c": 2, "d": 1}
