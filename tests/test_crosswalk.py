"""Name proposals against a comparison of all names with all. Names are made up for the tests."""

from __future__ import annotations

import random

import pytest

from landing import LOADED, write_tables
from premium_recon.plans.crosswalk import close_names, crosswalk_proposals, fold_name


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def names(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    base = ["".join(rng.choices("ABC", k=rng.randint(0, 9))) for _ in range(n)]
    return sorted({*base, "", "A", "ANNA, LEE", "ANA, LE", "ANNA, LEEE", "X" * 300, "X" * 298 + "YY"})


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_close_names_equal_brute_force(spark, limit):
    left, right = names(1, 60), names(2, 60)
    frame = lambda rows: spark.createDataFrame([(g, n) for g in (1, 2) for n in rows[g - 1 :]], "g int, name string")
    found = sorted((r.g, r.left_name, r.right_name, r.distance) for r in close_names(frame(left), frame(right), "g", limit).collect())
    want = sorted((g, a, b, d) for g in (1, 2) for a in left[g - 1 :] for b in right[g - 1 :] if (d := edits(a, b)) <= limit)
    assert found == want


def test_case_accents_and_spacing_do_not_matter():
    assert fold_name("  Núñez,\t Zoë ") == fold_name("NUNEZ, ZOE") == "NUNEZ, ZOE"


def test_proposals(spark, tmp_path):
    employees = [("1", "Nuñez, Ana"), ("2", "NUNEZ,  ANA"), ("2", "Nunes, Ana"), ("3", "Nunez, Anja"), ("4", None), (None, "Nunez, Ana"), ("5", "Other, Person")]
    billed = ["NUNEZ, ANA", "NUNEZ, ANA", " nunez, ann ", "NOBODY", "KNOWN, NAME", None]
    write_tables(spark, str(tmp_path), {
        "hr_employees": [{"source_file": "h", "employer_id": 1, "employee_number": n, "employee_name": name, "extracted_at": LOADED} for n, name in employees]
        + [{"source_file": "h", "employer_id": 2, "employee_number": "9", "employee_name": "Nobody", "extracted_at": LOADED}],
        "member_bills": [
            {"source_file": "b", "employer_id": 1, "subscriber_name": n, "member_id": str(i), "product_type": "V", "premium_amount": "1"} for i, n in enumerate(billed)
        ],
        "name_crosswalk": [{"employer_id": 1, "subscriber_name": "KNOWN, NAME", "employee_number": "7"}],
    })
    found = sorted(tuple(r) for r in crosswalk_proposals(spark, str(tmp_path)).collect() if r.employee_number)
    assert found == [
        (1, "NUNEZ, ANA", "1", 0, 2, 2), (1, "NUNEZ, ANA", "2", 0, 2, 2),
        (1, "nunez, ann", "1", 1, 2, 1), (1, "nunez, ann", "2", 1, 2, 1),
    ]
    rest = [tuple(r) for r in crosswalk_proposals(spark, str(tmp_path)).collect() if not r.employee_number]
    assert rest == [(1, "NOBODY", None, None, 0, 1)]
