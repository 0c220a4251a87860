"""Reference SQL of the settlement reports and of the list of input errors, for checking them.

Each is one DuckDB query over the landing tables, written with plain joins and
correlated conditions where the Spark reports use grouped unions and windows.
"""

from __future__ import annotations

from premium_recon.plans.reference_sql import (
    _CLASS,
    _COVERAGES,
    _cell,
    _merge,
    _money_sum,
    _nt,
    _text_cents,
    ADJ_COLS,
    CTE_BOTH,
    CTE_CLEAN,
    CTE_LIFE,
    CTE_MEDICAL_JOURNAL,
    CTE_MEDICAL_LINES,
    CTE_SECTIONS,
    CTE_VISION_JOURNAL,
    CTE_VISION_LINES,
)

_M = "DECIMAL(18,2)"
_COVERED = "CASE WHEN regexp_full_match(coverage_month, '(0[1-9]|1[0-2])/[0-9]{4}') THEN make_date(CAST(coverage_month[4:7] AS INT), CAST(coverage_month[1:2] AS INT), 1) END"
_READABLE = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _unreadable(cell: str, signs: str) -> str:
    return f"NOT regexp_full_match(trim(translate({cell}, '{signs}', '')), '{_READABLE}')"


_SHEET_CELLS = " UNION ALL ".join(
    f"SELECT cs.employer_id, cs.period, cs.source_file, cs.sheet, cs.row_no, '{label}' AS field, {_cell(label).replace('cells[', 'cs.cells[')} AS value "
    "FROM cs JOIN bd ON bd.source_file = cs.source_file AND bd.sheet = cs.sheet WHERE regexp_full_match(cs.cells[1], '[0-9]+') AND cs.row_no >= bd.c + 2"
    for _, label in _COVERAGES
)

BILL_INPUT_ERRORS = f"""
WITH {CTE_SECTIONS}, cells AS ({_SHEET_CELLS})
SELECT 'vision' AS carrier, employer_id, period, source_file, NULL AS sheet, NULL AS row_no, 'amount' AS error,
  'premium_amount' AS field, premium_amount AS value FROM member_bills
  WHERE {_nt('product_type')} IS NOT NULL AND {_unreadable(_nt('premium_amount'), '$,')}
UNION ALL SELECT 'vision', employer_id, period, source_file, NULL, NULL, 'amount', 'prem_adj', prem_adj FROM member_adjustments
  WHERE {_nt('product_type')} IS NOT NULL AND {_unreadable(_nt('prem_adj'), '$,')}
UNION ALL SELECT 'life', employer_id, period, source_file, sheet, row_no, 'amount', field, value FROM cells WHERE {_unreadable('value', ',')}
UNION ALL SELECT 'life', min(employer_id), min(period), source_file, sheet, NULL, 'section', NULL, NULL FROM coverage_sheets
  GROUP BY source_file, sheet HAVING count(*) FILTER (WHERE cells[1] = 'Current Premium') = 0
"""

COVERAGE_MONTH_TRUE_UP = f"""
WITH {CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_MEDICAL_LINES},
one AS (SELECT employer_id, subscriber_name, min(employee_number) AS k FROM cw GROUP BY ALL HAVING count(DISTINCT employee_number) = 1),
adj AS (SELECT employer_id, {_nt('subscriber_name')} AS subscriber_name, {_nt('reason_code')} AS reason_code,
  {_text_cents(_nt('prem_adj'), '$,')} AS cost, date_trunc('month', effective_date) AS cm
  FROM {_merge('member_adjustments', ADJ_COLS)} WHERE {_nt('product_type')} IS NOT NULL),
v AS (SELECT employer_id, trim(subscriber_name, ' \t') AS subscriber_name, period AS cm, {_text_cents('premium_amount', '$,')} AS cost, false AS retro FROM mb WHERE product_type IS NOT NULL
  UNION ALL SELECT employer_id, trim(subscriber_name, ' \t'), cm, cost, reason_code IS NOT NULL FROM adj WHERE cost IS DISTINCT FROM 0),
a AS (SELECT 'vision' AS carrier, v.employer_id, one.k, v.cm, v.retro, v.cost, NULL AS deducted FROM v
    LEFT JOIN one ON one.employer_id = v.employer_id AND one.subscriber_name = v.subscriber_name
  UNION ALL SELECT 'medical', employer_id, ssn, {_COVERED}, retro, cost, NULL FROM ml
  UNION ALL SELECT 'vision', employer_id, employee_number, period, NULL, NULL, payroll_total FROM cd WHERE benefit_code = 'VIS01'
  UNION ALL SELECT 'medical', employer_id, ssn, period, NULL, NULL, payroll_total FROM cd WHERE benefit_code = 'MED02')
SELECT carrier, employer_id, k AS member_key, CAST(cm AS DATE) AS coverage_month,
  CAST(coalesce(sum(cost) FILTER (WHERE NOT retro), 0) AS {_M}) AS charged, CAST(coalesce(sum(cost) FILTER (WHERE retro), 0) AS {_M}) AS corrected,
  {_money_sum('cost')} AS net, {_money_sum('deducted')} AS deducted, CAST(coalesce(sum(cost), 0) - coalesce(sum(deducted), 0) AS {_M}) AS gap
FROM a GROUP BY ALL
"""

RATE_CARD_FROM_BILLS = f"""
WITH {CTE_VISION_LINES}, {CTE_MEDICAL_LINES},
l AS (SELECT 'vision' AS carrier, period, contract_type, cost FROM vl WHERE activity = 'Activity'
  UNION ALL SELECT 'medical', period, contract_type, cost FROM ml WHERE NOT retro),
n AS (SELECT carrier, period, contract_type, cost, count(*) AS n FROM l WHERE contract_type IS NOT NULL AND cost IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY carrier, period, contract_type ORDER BY n DESC, cost) AS place,
  sum(n) OVER (PARTITION BY carrier, period, contract_type) AS lines FROM n),
card (carrier, contract_type, premium) AS (VALUES ('vision', 'Employee Only', 5.92), ('vision', 'Employee + Child(ren)', 10.66),
  ('vision', 'Employee + Spouse/DP', 10.08), ('vision', 'Employee + Family', 16.00), ('medical', 'Employee Only', 794.64),
  ('medical', 'Employee + Child(ren)', 1430.35), ('medical', 'Employee + Spouse/DP', 1748.21), ('medical', 'Employee + Family', 2463.39))
SELECT carrier, period, contract_type, CAST(lines AS BIGINT) AS lines, cost AS billed_premium, n / lines AS share,
  CAST(premium AS {_M}) AS card_premium, cost <> premium AS outdated FROM r JOIN card USING (carrier, contract_type) WHERE place = 1
"""

JOURNAL_REVERSALS = f"""
WITH {CTE_BOTH}, {CTE_VISION_JOURNAL}, {CTE_MEDICAL_JOURNAL},
j AS (SELECT 'vision' AS carrier, employer_id, period, account, type, amount FROM jv
  UNION ALL SELECT 'medical', employer_id, period, account, type, amount FROM jm),
n AS (SELECT carrier, employer_id, account, period, CAST(sum(CASE type WHEN 'D' THEN amount ELSE -amount END) AS {_M}) AS net FROM j GROUP BY ALL)
SELECT n.*, b.period AS previous_period, b.net AS previous_net FROM n JOIN n b
  ON b.carrier = n.carrier AND b.employer_id = n.employer_id AND b.account = n.account AND b.net <> 0 AND b.period < n.period
WHERE sign(n.net) = -sign(b.net) AND NOT EXISTS (SELECT 1 FROM n x WHERE x.carrier = n.carrier AND x.employer_id = n.employer_id
  AND x.account = n.account AND x.net <> 0 AND x.period < n.period AND x.period > b.period)
"""

CARRIER_CHANGES = f"""
WITH {CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_MEDICAL_LINES},
l AS (SELECT 'vision' AS carrier, employer_id, period, employee_number AS k, contract_type AS tier, cobra_end_date IS NOT NULL AS cobra
    FROM vr WHERE activity = 'Activity'
  UNION ALL SELECT 'medical', employer_id, period, ssn, contract_type, coalesce(account_name_detail LIKE '%COBRA%', false) FROM ml WHERE NOT retro),
p AS (SELECT carrier, employer_id, max(period) AS p FROM l GROUP BY ALL),
b AS (SELECT l.carrier, l.employer_id, k, min(tier) AS tier FROM l JOIN p ON p.carrier = l.carrier AND p.employer_id = l.employer_id AND p.p = l.period
  WHERE NOT cobra AND k IS NOT NULL GROUP BY ALL),
e AS (SELECT 'vision' AS carrier, employer_id, employee_number AS k, min(benefit_option) AS tier FROM cen c WHERE benefit_code = 'VIS01'
    AND employee_number NOT IN (SELECT employee_number FROM ce WHERE employer_id = c.employer_id AND employment_status = 'Terminated' AND employee_number IS NOT NULL) GROUP BY ALL
  UNION ALL SELECT 'medical', employer_id, ssn, min(benefit_option) FROM cen c WHERE benefit_code = 'MED02'
    AND ssn NOT IN (SELECT ssn FROM ce WHERE employer_id = c.employer_id AND employment_status = 'Terminated' AND ssn IS NOT NULL) GROUP BY ALL),
f AS (SELECT coalesce(b.carrier, e.carrier) AS carrier, coalesce(b.employer_id, e.employer_id) AS employer_id, coalesce(b.k, e.k) AS member_key,
  CASE WHEN b.k IS NULL THEN 'ADD' WHEN e.k IS NULL THEN 'TRM' WHEN e.tier IS NOT NULL AND e.tier IS DISTINCT FROM b.tier THEN 'CHG' END AS action,
  b.tier AS billed_tier, e.tier AS elected_tier
  FROM b FULL JOIN (SELECT * FROM e WHERE k IS NOT NULL) e ON e.carrier = b.carrier AND e.employer_id = b.employer_id AND e.k = b.k)
SELECT f.carrier, f.employer_id, member_key, p.p AS invoice_period, action, billed_tier, elected_tier
FROM f JOIN p ON p.carrier = f.carrier AND p.employer_id = f.employer_id WHERE action IS NOT NULL
"""

_SAME = "employer_id = g.employer_id AND period = g.period AND employee_number IS NOT DISTINCT FROM g.employee_number AND coverage = g.coverage"

COVERAGE_PAYROLL_DUPLICATES = f"""
WITH {CTE_CLEAN}, {CTE_LIFE},
g AS (SELECT employer_id, period, employee_number, coverage, count(*) AS payroll_rows, list_sort(list(DISTINCT benefit_code)) AS benefit_codes,
  {_money_sum('payroll_total')} AS payroll_sum FROM lp GROUP BY ALL HAVING count(*) > 1)
SELECT g.*, (SELECT {_money_sum('invoice_sum')} FROM cl WHERE {_SAME}) AS billed,
  (SELECT count(*) FROM ca WHERE benefit_code IS NOT NULL AND {_SAME}) AS audit_rows,
  (SELECT {_money_sum('invoice_sum')} FROM ca WHERE benefit_code IS NOT NULL AND {_SAME}) AS audit_billed
FROM g
"""

_EIGHT = " + ".join(f"coalesce({c}, 0)" for c, _ in _COVERAGES)

PREMIUM_BRIDGE = f"""
WITH {CTE_VISION_LINES}, {CTE_MEDICAL_LINES}, {CTE_SECTIONS},
l AS (SELECT 'vision' AS carrier, employer_id, period, member_id AS k, contract_type AS tier, cost, activity <> 'Activity' AS retro FROM vl
  UNION ALL SELECT 'medical', employer_id, period, ssn, contract_type, cost, retro FROM ml
  UNION ALL SELECT 'life', employer_id, period, cert_no, NULL, {_EIGHT}, section = 'adjustment' FROM sec),
i AS (SELECT carrier, employer_id, period, coalesce(sum(cost), 0) AS total, coalesce(sum(cost) FILTER (WHERE retro), 0) AS retro FROM l GROUP BY ALL),
q AS (SELECT i.*, (SELECT max(period) FROM i b WHERE b.carrier = i.carrier AND b.employer_id = i.employer_id AND b.period < i.period) AS pp FROM i),
k AS (SELECT carrier, employer_id, period, coalesce(k, '-null-') AS k, coalesce(min(tier), '-') AS tier, coalesce(sum(cost), 0) AS cost FROM l WHERE NOT retro GROUP BY ALL),
d AS (SELECT q.carrier, q.employer_id, q.period, coalesce(sum(n.cost) FILTER (WHERE o.k IS NULL), 0) AS joined,
    coalesce(sum(n.cost - o.cost) FILTER (WHERE n.tier <> o.tier), 0) AS tier_change, coalesce(sum(n.cost - o.cost) FILTER (WHERE n.tier = o.tier), 0) AS price_change
  FROM q JOIN k n ON n.carrier = q.carrier AND n.employer_id = q.employer_id AND n.period = q.period
  LEFT JOIN k o ON o.carrier = q.carrier AND o.employer_id = q.employer_id AND o.period = q.pp AND o.k = n.k GROUP BY ALL),
g AS (SELECT q.carrier, q.employer_id, q.period, -sum(o.cost) AS departed FROM q JOIN k o ON o.carrier = q.carrier AND o.employer_id = q.employer_id AND o.period = q.pp
  WHERE NOT EXISTS (SELECT 1 FROM k n WHERE n.carrier = q.carrier AND n.employer_id = q.employer_id AND n.period = q.period AND n.k = o.k) GROUP BY ALL)
SELECT q.carrier, q.employer_id, q.period, q.pp AS previous_period, CAST(coalesce(b.total, 0) AS {_M}) AS previous_total,
  CAST(coalesce(joined, 0) AS {_M}) AS joined, CAST(coalesce(departed, 0) AS {_M}) AS departed, CAST(coalesce(tier_change, 0) AS {_M}) AS tier_change,
  CAST(coalesce(price_change, 0) AS {_M}) AS price_change, CAST(q.retro - coalesce(b.retro, 0) AS {_M}) AS retro_change, CAST(q.total AS {_M}) AS total
FROM q LEFT JOIN i b ON b.carrier = q.carrier AND b.employer_id = q.employer_id AND b.period = q.pp
LEFT JOIN d ON d.carrier = q.carrier AND d.employer_id = q.employer_id AND d.period = q.period
LEFT JOIN g ON g.carrier = q.carrier AND g.employer_id = q.employer_id AND g.period = q.period
"""

ISSUE_HISTORY = f"""
WITH {CTE_BOTH}, {CTE_LIFE},
r AS (SELECT 'vision' AS carrier, employer_id, period, coalesce(employee_number, subscriber_name) AS k, NULL AS coverage, audit, cost - payroll_total AS x FROM vj
  UNION ALL SELECT 'medical', employer_id, period, coalesce(ssn, subscriber_full_name), NULL, audit, cost - payroll_total FROM mj
  UNION ALL SELECT 'life', employer_id, period, coalesce(employee_number, name), coverage, audit, invoice_sum - payroll_total FROM ca),
c AS (SELECT DISTINCT carrier, employer_id, period FROM r),
m AS (SELECT carrier, employer_id, k, coverage, {_CLASS} AS issue, period, sum(x) AS x FROM r WHERE audit LIKE '%Issue%' GROUP BY ALL),
s AS (SELECT m.*, (SELECT count(*) FROM c WHERE c.carrier = m.carrier AND c.employer_id = m.employer_id AND c.period <= m.period)
  - count(*) OVER (PARTITION BY carrier, employer_id, k, coverage, issue ORDER BY period) AS run,
  (SELECT max(period) FROM c WHERE c.carrier = m.carrier AND c.employer_id = m.employer_id) AS latest FROM m)
SELECT carrier, employer_id, k AS member_key, coverage, issue, min(period) AS first_period, max(period) AS last_period, CAST(count(*) AS INT) AS periods,
  {_money_sum('x')} AS variance, max(period) = max(latest) AS still_open FROM s GROUP BY carrier, employer_id, k, coverage, issue, run
"""

def _share(c: str) -> str:
    cents = f"CAST(abs({c}) * 100 AS BIGINT)"
    return (
        f"CASE WHEN n = 0 THEN {c} ELSE CAST(sign({c}) * ({cents} // greatest(n, 1) + CAST(place <= {cents} % greatest(n, 1) AS INT)) / 100 AS {_M}) END"
    )


DEDUCTIONS_PER_CHECK = f"""
WITH {CTE_CLEAN},
a AS (SELECT employer_id, period, employee_number, benefit_code, {_money_sum('employee_amount')} AS ee, {_money_sum('employer_amount')} AS er FROM cd GROUP BY ALL),
d AS (SELECT DISTINCT employer_id, trim({_nt('employee_number')}, ' \t') AS employee_number, check_date FROM paychecks WHERE pay_frequency IS DISTINCT FROM 'Off-cycle'),
j AS (SELECT a.*, d.check_date, count(d.check_date) OVER w AS n, row_number() OVER (w ORDER BY d.check_date) AS place
  FROM a LEFT JOIN d ON d.employer_id = a.employer_id AND d.employee_number = a.employee_number AND date_trunc('month', d.check_date) = date_trunc('month', a.period)
  WINDOW w AS (PARTITION BY a.employer_id, a.period, a.employee_number, a.benefit_code))
SELECT employer_id, period, employee_number, benefit_code, check_date, CAST(n AS INT) AS checks,
  {_share('ee')} AS employee_amount, {_share('er')} AS employer_amount FROM j
"""

_EMPLOYED = """last_hire_date <= last_day({m}) AND CASE WHEN termination_date IS NULL THEN employment_status IS DISTINCT FROM 'Terminated'
  ELSE termination_date >= {m} OR termination_date < last_hire_date END"""

ANNUAL_COVERAGE_STATEMENT = f"""
WITH {CTE_CLEAN}, {CTE_MEDICAL_LINES},
y AS (SELECT DISTINCT employer_id, year(period) AS y FROM ml),
m AS (SELECT employer_id, y, make_date(y, CAST(m AS INT), 1) AS m FROM y, range(1, 13) t(m)),
c AS (SELECT employer_id, ssn, {_COVERED} AS m, sum(cost) AS net FROM ml WHERE ssn IS NOT NULL GROUP BY ALL HAVING sum(cost) > 0),
w AS (SELECT DISTINCT m.employer_id, e.ssn, m.m FROM m JOIN ce e ON e.employer_id = m.employer_id WHERE e.ssn IS NOT NULL AND {_EMPLOYED.format(m='m.m')}),
p AS (SELECT DISTINCT m.employer_id, k.ssn, m.y FROM m JOIN (SELECT employer_id, ssn, m FROM c UNION SELECT * FROM w) k ON k.employer_id = m.employer_id AND k.m = m.m)
SELECT p.employer_id, p.ssn, CAST(p.y AS INT) AS year,
  string_agg(CASE WHEN c.m IS NOT NULL AND w.m IS NOT NULL THEN 'E' WHEN c.m IS NOT NULL THEN 'C' WHEN w.m IS NOT NULL THEN 'N' ELSE '-' END, '' ORDER BY m.m) AS months,
  CAST(count(c.m) AS INT) AS covered_months, {_money_sum('net')} AS premium
FROM p JOIN m ON m.employer_id = p.employer_id AND m.y = p.y LEFT JOIN c ON c.employer_id = p.employer_id AND c.ssn = p.ssn AND c.m = m.m
LEFT JOIN w ON w.employer_id = p.employer_id AND w.ssn = p.ssn AND w.m = m.m GROUP BY ALL
"""


def _accrual(carrier: str, label: str, code: str, key: str, lines: str, accounts: tuple[str, str], card: str) -> str:
    return f"""
SELECT '{carrier}' AS carrier, employer_id, p AS period, account, strftime(last_day(p), '%-m/%-d/%Y') AS date, type, CAST(sum(amount) AS {_M}) AS amount,
  'JE' AS journal, 'Accrual {label} ' || strftime(p, '%m-%Y') AS reference
FROM (SELECT employer_id, p, unnest([{{'account': '01-{accounts[0]}-01-01', 'type': 'D', 'amount': ee}},
    {{'account': '01-{accounts[1]}-' || o1 || '-' || o2, 'type': 'D', 'amount': er}}, {{'account': '01-2003-01-01', 'type': 'C', 'amount': ee + er}}], recursive := true)
  FROM (SELECT i.employer_id, i.p, e.{key}, coalesce(min(e.org_level_1_code), '0') AS o1, coalesce(min(e.org_level_2_code), '0') AS o2
      FROM (SELECT employer_id, CAST(date_trunc('month', max(period)) + INTERVAL 1 MONTH AS DATE) AS p FROM {lines} GROUP BY ALL) i
      JOIN ce e ON e.employer_id = i.employer_id WHERE {_EMPLOYED.format(m='i.p')} GROUP BY ALL) s
  JOIN (SELECT c.employer_id, c.{key}, min(c.benefit_option) AS tier FROM cen c JOIN (VALUES {card}) k(tier, ee, er) ON k.tier = c.benefit_option
      WHERE benefit_code = '{code}' GROUP BY ALL) t USING (employer_id, {key})
  JOIN (VALUES {card}) k(tier, ee, er) ON k.tier = t.tier)
GROUP BY ALL"""


ACCRUAL_JOURNAL = f"WITH {CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_MEDICAL_LINES}" + _accrual(
    "vision", "Vision", "VIS01", "employee_number", "(SELECT * FROM vl WHERE activity = 'Activity')", ("2411", "7107"),
    "('Employee Only', 2.96, 2.96), ('Employee + Child(ren)', 5.33, 5.33), ('Employee + Spouse/DP', 5.04, 5.04), ('Employee + Family', 8.00, 8.00)",
) + " UNION ALL " + _accrual(
    "medical", "Medical", "MED02", "ssn", "(SELECT * FROM ml WHERE NOT retro)", ("2404", "7101"),
    "('Employee Only', 103.30, 691.34), ('Employee + Child(ren)', 354.41, 1075.94), ('Employee + Spouse/DP', 479.96, 1268.25), ('Employee + Family', 762.46, 1700.93)",
)


def settlement_reference_sql() -> dict[str, str]:
    """Reference SQL of this module by report name."""
    return {
        "bill_input_errors": BILL_INPUT_ERRORS,
        "coverage_month_true_up": COVERAGE_MONTH_TRUE_UP,
        "rate_card_from_bills": RATE_CARD_FROM_BILLS,
        "journal_reversals": JOURNAL_REVERSALS,
        "carrier_changes": CARRIER_CHANGES,
        "coverage_payroll_duplicates": COVERAGE_PAYROLL_DUPLICATES,
        "premium_bridge": PREMIUM_BRIDGE,
        "issue_history": ISSUE_HISTORY,
        "deductions_per_check": DEDUCTIONS_PER_CHECK,
        "annual_coverage_statement": ANNUAL_COVERAGE_STATEMENT,
        "accrual_journal": ACCRUAL_JOURNAL,
    }
