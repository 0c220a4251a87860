"""Reference SQL stating what the reports return, for checking them.

Each constant below is one DuckDB query over the landing tables (registered as
views under their table names) computing the same rows as the Spark report of
that name, written independently of the Spark plans: plain joins, GROUP BY and
CASE. The tests run both on small tables and compare them as multisets.
Shared steps (the extract merge, cleaning, bill lines) are common table
expressions built once here and reused by the report queries.
"""

from __future__ import annotations

from premium_recon.functions.text import NULL_TOKENS

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"


def _nt(col: str) -> str:
    """Missing-value token to null."""
    return f"CASE WHEN {col} IN {_TOKENS} THEN NULL ELSE {col} END"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def _cents(expr: str) -> str:
    """Half-up rounding of a double or decimal to cents, on its shortest decimal form."""
    return f"CAST(round(TRY_CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))"


def _text_cents(expr: str, chars: str) -> str:
    """Money text with the given characters removed, as cents; non-numbers are null."""
    inner = expr
    for ch in chars:
        inner = f"replace({inner}, '{ch}', '')"
    return f"CAST(round(TRY_CAST({inner} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2))"


def _merge(table: str, cols: list[str], file_col: str = "source_file") -> str:
    """Natural full outer join of a table's files: product of per-file counts."""
    c = ", ".join(cols)
    return (
        f"(SELECT {c} FROM (SELECT {c}, unnest(range(n)) AS _copy FROM ("
        f"SELECT {c}, CAST(product(k) AS BIGINT) AS n FROM ("
        f"SELECT {c}, {file_col}, count(*) AS k FROM {table} GROUP BY ALL) GROUP BY ALL)))"
    )


def _short(expr: str) -> str:
    return f"regexp_replace(CAST(CAST({expr} AS DECIMAL(18,2)) AS VARCHAR), '0$', '')"


def _two(expr: str) -> str:
    return f"CAST(CAST({expr} AS DECIMAL(18,2)) AS VARCHAR)"


def _verdict(x: str, tolerance: str) -> str:
    return (
        f"CASE WHEN {x} IS NULL THEN 'Issue - No Payroll Deduction' "
        f"WHEN abs({x}) <= {tolerance} THEN 'Good' "
        f"WHEN {x} > 0 THEN 'Issue - Billed $' || {_short(x)} || ' MORE than Payroll' "
        f"ELSE 'Issue - Bill $' || {_short(x)} || ' LESS than Payroll' END"
    )


def _month(d: str) -> str:
    return f"coalesce(strftime({d}, '%m-%Y'), 'nan-nan')"


EMP_COLS = [
    "employer_id", "employee_number", "ssn", "employee_name", "employment_status", "employee_type",
    "salary_or_hourly", "full_part_time", "benefit_group", "scheduled_work_hours", "job_code", "job_title",
    "pay_group", "hourly_pay_rate", "org_level_1_code", "org_level_1", "org_level_2_code", "org_level_2",
    "last_hire_date", "termination_date",
]
_EMP_TEXT = {
    "employee_number", "ssn", "employee_name", "employment_status", "employee_type", "salary_or_hourly",
    "full_part_time", "benefit_group", "job_code", "job_title", "pay_group", "org_level_1_code", "org_level_1",
    "org_level_2_code", "org_level_2",
}


def _clean_emp_select() -> str:
    out = []
    for c in EMP_COLS:
        v = _nt(c) if c in _EMP_TEXT else c
        if c in ("employee_number", "org_level_1_code", "org_level_2_code"):
            v = _strip(v)
        elif c == "ssn":
            v = f"replace({v}, ' ', '')"
        elif c == "hourly_pay_rate":
            v = _cents(c)
        out.append(f"{v} AS {c}")
    return ", ".join(out)


DED_COLS = [
    "employer_id", "period", "check_date", "employee_number", "ssn", "benefit_code",
    "employee_amount", "employer_amount", "payroll_total",
]
ENR_COLS = ["employer_id", "employee_number", "ssn", "benefit_code", "benefit_long", "benefit_option"]

CTE_CLEAN = f"""
ce AS (SELECT {_clean_emp_select()} FROM {_merge('hr_employees', EMP_COLS)}),
cd AS (SELECT employer_id, period, check_date, {_strip(_nt('employee_number'))} AS employee_number,
  replace({_nt('ssn')}, ' ', '') AS ssn, {_nt('benefit_code')} AS benefit_code,
  {_cents('employee_amount')} AS employee_amount, {_cents('employer_amount')} AS employer_amount,
  {_cents('payroll_total')} AS payroll_total FROM {_merge('deductions', DED_COLS)}),
cen AS (SELECT employer_id, {_strip(_nt('employee_number'))} AS employee_number,
  replace({_nt('ssn')}, ' ', '') AS ssn, {_nt('benefit_code')} AS benefit_code,
  {_nt('benefit_long')} AS benefit_long, {_nt('benefit_option')} AS benefit_option
  FROM {_merge('enrollments', ENR_COLS)})"""

BILL_COLS = [
    "employer_id", "period", "member_id", "subscriber_name", "bill_employee_number", "product_type",
    "group_suffix", "plan_code", "volume", "contract_type", "number_covered", "premium_amount", "cobra_end_date",
]
ADJ_COLS = [
    "employer_id", "period", "member_id_number", "subscriber_name", "product_type", "prem_adj",
    "reason_code", "effective_date",
]

_VISION_TIER = (
    "CASE {c} WHEN 'S' THEN 'Employee Only' WHEN 'S+DEP' THEN 'Employee + Child(ren)' "
    "WHEN '2P' THEN 'Employee + Spouse/DP' WHEN 'FAM' THEN 'Employee + Family' END"
)
_MEDICAL_TIER = (
    "CASE {c} WHEN 'EE Only' THEN 'Employee Only' WHEN 'EE Plus Child' THEN 'Employee + Child(ren)' "
    "WHEN 'EE Plus Spouse' THEN 'Employee + Spouse/DP' WHEN 'Family' THEN 'Employee + Family' END"
)

CTE_VISION_LINES = f"""
mb AS (SELECT employer_id, period, {_nt('member_id')} AS member_id, {_nt('subscriber_name')} AS subscriber_name,
  {_nt('product_type')} AS product_type, {_nt('contract_type')} AS contract_type,
  {_nt('premium_amount')} AS premium_amount, cobra_end_date FROM {_merge('member_bills', BILL_COLS)}),
ma AS (SELECT employer_id, period, {_nt('member_id_number')} AS member_id_number,
  {_nt('subscriber_name')} AS subscriber_name, {_nt('product_type')} AS product_type,
  {_nt('prem_adj')} AS prem_adj, {_nt('reason_code')} AS reason_code FROM {_merge('member_adjustments', ADJ_COLS)}),
vl AS (
  SELECT employer_id, period, member_id, {_strip('subscriber_name')} AS subscriber_name,
    {_VISION_TIER.format(c='contract_type')} AS contract_type, {_text_cents('premium_amount', '$,')} AS cost,
    cobra_end_date, CAST(NULL AS VARCHAR) AS reason_code, 'Activity' AS activity
  FROM mb WHERE product_type IS NOT NULL
  UNION ALL
  SELECT employer_id, period, member_id_number, {_strip('subscriber_name')},
    CAST(NULL AS VARCHAR), {_text_cents('prem_adj', '$,')}, CAST(NULL AS DATE), reason_code,
    CASE WHEN reason_code IS NOT NULL THEN 'Retroactivity' ELSE 'Activity' END
  FROM ma WHERE product_type IS NOT NULL AND ({_text_cents('prem_adj', '$,')} IS NULL OR {_text_cents('prem_adj', '$,')} <> 0)),
cw AS (SELECT employer_id, {_strip(_nt('subscriber_name'))} AS subscriber_name,
  {_strip(_nt('employee_number'))} AS employee_number FROM name_crosswalk),
vr AS (SELECT l.*, c.employee_number FROM vl l LEFT JOIN cw c
  ON c.employer_id = l.employer_id AND c.subscriber_name = l.subscriber_name)"""

_MASTER_TAIL = [
    "employment_status", "employee_type", "salary_or_hourly", "full_part_time", "benefit_group",
    "scheduled_work_hours", "job_code", "job_title", "pay_group", "org_level_1_code", "org_level_1",
    "org_level_2_code", "org_level_2", "last_hire_date", "termination_date",
]


def _card_case(premiums: list[tuple[str, str, str]], share: int, default: str) -> str:
    whens = []
    for p, ee, er in premiums:
        v = (ee, er)[share]
        whens.append(f"WHEN {p} THEN {v} WHEN -{p} THEN -{v}")
    return f"CAST(CASE cost {' '.join(whens)} ELSE {default} END AS DECIMAL(18,2))"


_VISION_CARD = [("5.92", "2.96", "2.96"), ("10.66", "5.33", "5.33"), ("10.08", "5.04", "5.04"), ("16.00", "8.00", "8.00")]
_MEDICAL_CARD = [
    ("794.64", "103.30", "691.34"), ("1430.35", "354.41", "1075.94"),
    ("1748.21", "479.96", "1268.25"), ("2463.39", "762.46", "1700.93"),
]

CTE_VISION_AUDIT = f"""
va AS (
  SELECT r.employer_id, r.period, r.employee_number, e.ssn, r.subscriber_name, r.contract_type, r.cost, r.activity,
    c.benefit_option, p.employee_amount, p.employer_amount, p.payroll_total,
    {', '.join('e.' + c for c in _MASTER_TAIL)}, r.cobra_end_date
  FROM vr r
  LEFT JOIN (SELECT employer_id, period, employee_number, employee_amount, employer_amount, payroll_total
             FROM cd WHERE benefit_code = 'VIS01') p
    ON r.activity = 'Activity' AND p.employer_id = r.employer_id AND p.period = r.period
       AND p.employee_number = r.employee_number
  LEFT JOIN (SELECT employer_id, employee_number, benefit_option FROM cen WHERE benefit_code = 'VIS01') c
    ON r.activity = 'Activity' AND c.employer_id = r.employer_id AND c.employee_number = r.employee_number
  LEFT JOIN ce e ON e.employer_id = r.employer_id AND e.employee_number = r.employee_number),
vj AS (
  SELECT *, {_card_case(_VISION_CARD, 0, '0')} AS ee_cost, {_card_case(_VISION_CARD, 1, 'cost')} AS er_cost,
    CASE WHEN activity = 'Retroactivity' THEN 'Retro - Okay'
      WHEN cobra_end_date IS NOT NULL THEN 'COBRA - Emp Termed in ' || {_month('termination_date')}
      WHEN employment_status = 'Terminated' THEN 'Termed in ' || {_month('termination_date')}
      ELSE {_verdict('(cost - payroll_total)', '0')} END AS audit
  FROM va)"""

_AUDIT_TAIL = ", ".join(
    ["employee_amount", "employer_amount", "payroll_total", *_MASTER_TAIL, "ee_cost", "er_cost", "audit"]
)

NAME_KEYED_BILL_AUDIT = f"""
WITH {CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_VISION_AUDIT}
SELECT employer_id, period, employee_number, ssn, subscriber_name, contract_type, cost, activity, benefit_option,
  {_AUDIT_TAIL},
  CASE WHEN audit LIKE '%Issue%' THEN 'Replace this text with Comments on issue' ELSE '' END AS comments
FROM vj
UNION ALL
SELECT employer_id, period, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  'Cost(Bill) Total = $' || {_two('coalesce(sum(cost), 0)')},
  'GL Total = $' || {_two('coalesce(sum(ee_cost), 0) + coalesce(sum(er_cost), 0)')}
FROM vj GROUP BY employer_id, period
"""

NAME_KEYED_BALANCE_CHECK = f"""
WITH {CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_VISION_AUDIT},
t AS (SELECT employer_id, period, CAST(coalesce(sum(cost), 0) AS DECIMAL(18,2)) AS bill_total,
  CAST(coalesce(sum(ee_cost), 0) + coalesce(sum(er_cost), 0) AS DECIMAL(18,2)) AS share_total
  FROM vj GROUP BY employer_id, period)
SELECT employer_id, period, bill_total, share_total,
  CASE WHEN bill_total = share_total THEN 'In Balance, Bill = $' || {_two('bill_total')}
  ELSE 'Out of balance by $' || {_two('bill_total - share_total')} END AS balance
FROM t
"""


def _journal_cte(name: str, lines: str, ee_account: str, er_account: str, label: str, keep_zero: bool) -> str:
    """CTEs ``{name}_legs`` and ``{name}``: a carrier's journal rows from its audited lines."""
    having = "" if keep_zero else "WHERE amount <> 0"
    return f"""
{name}_legs AS (
  SELECT employer_id, period, 0 AS off, {ee_account} AS account,
    CASE WHEN coalesce(ee_cost, 0) > 0 THEN 'D' ELSE 'C' END AS type, abs(coalesce(ee_cost, 0)) AS amount FROM {lines}
  UNION ALL
  SELECT employer_id, period, 0, {er_account},
    CASE WHEN coalesce(er_cost, 0) > 0 THEN 'D' ELSE 'C' END, abs(coalesce(er_cost, 0)) FROM {lines}
  UNION ALL
  SELECT employer_id, period, 1, '01-2003-01-01', 'C', coalesce(cost, 0) FROM {lines}),
{name} AS (SELECT employer_id, period, account, strftime(last_day(period), '%-m/%-d/%Y') AS date, type, amount,
  'JE' AS journal, '{label} ' || strftime(period, '%m-%Y') AS reference FROM (
  SELECT employer_id, period, account, type, CAST(sum(amount) AS DECIMAL(18,2)) AS amount
  FROM {name}_legs GROUP BY employer_id, period, off, account, type) {having})"""


_VISION_EE_ACCOUNT = "'01-2411-01-01'"
_VISION_ER_ACCOUNT = (
    "'01-' || CASE WHEN cobra_end_date IS NOT NULL THEN '1408' ELSE '7107' END || '-' || "
    "coalesce(org_level_1_code, '0') || '-' || coalesce(org_level_2_code, '0')"
)
_MEDICAL_EE_ACCOUNT = "'01-' || ee_gl || '-01-01'"
_MEDICAL_ER_ACCOUNT = "'01-' || er_gl || '-' || coalesce(org_level_1_code, '0') || '-' || coalesce(org_level_2_code, '0')"

CTE_VISION_JOURNAL = _journal_cte("jv", "vj", _VISION_EE_ACCOUNT, _VISION_ER_ACCOUNT, "Vision", True)

NAME_KEYED_JOURNAL = f"WITH {CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_VISION_AUDIT}, {CTE_VISION_JOURNAL} SELECT * FROM jv"

CTE_VISION_ENROLLMENT = """
vcur AS (SELECT * FROM vr WHERE activity = 'Activity'),
vper AS (SELECT DISTINCT employer_id, period FROM vcur),
evx AS (
  SELECT n.employer_id, vper.period, n.employee_number, e.employee_name, n.benefit_long, n.benefit_option,
    l.contract_type
  FROM (SELECT * FROM cen WHERE benefit_code = 'VIS01') n
  JOIN vper ON vper.employer_id = n.employer_id
  LEFT JOIN vcur l ON l.employer_id = n.employer_id AND l.period = vper.period AND l.employee_number = n.employee_number
  LEFT JOIN ce e ON e.employer_id = n.employer_id AND e.employee_number = n.employee_number),
ev AS (SELECT *,
  CASE WHEN benefit_option = contract_type THEN 'Good' ELSE 'Issue - Bill Option does not match Core' END AS audit,
  CASE WHEN benefit_option = contract_type THEN '' ELSE 'Replace this text with Comments on issue' END AS comments
  FROM evx)"""

NAME_KEYED_ENROLLMENT_AUDIT = f"WITH {CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_VISION_ENROLLMENT} SELECT * FROM ev"

PAYROLL_VARIANCE = f"""
WITH {CTE_CLEAN}, {CTE_VISION_LINES}
SELECT r.employer_id, r.period, r.member_id, r.subscriber_name, r.employee_number, r.cost, p.payroll_total,
  CAST(r.cost - p.payroll_total AS DECIMAL(18,2)) AS variance, {_verdict('(r.cost - p.payroll_total)', '0')} AS verdict
FROM vr r LEFT JOIN (SELECT * FROM cd WHERE benefit_code = 'VIS01') p
  ON p.employer_id = r.employer_id AND p.period = r.period AND p.employee_number = r.employee_number
WHERE r.activity = 'Activity'
"""

MEMBER_BILL_LINES = f"""
WITH {CTE_VISION_LINES}
SELECT employer_id, period, member_id, subscriber_name, contract_type, cost, cobra_end_date, reason_code, activity FROM vl
"""

RESOLVE_IDENTITY = f"""
WITH {CTE_VISION_LINES}
SELECT employer_id, period, member_id, subscriber_name, contract_type, cost, cobra_end_date, reason_code, activity,
  employee_number FROM vr
"""

UNMATCHED_NAMES = f"""
WITH {CTE_VISION_LINES}
SELECT employer_id, period, subscriber_name, count(*) AS lines FROM vr WHERE employee_number IS NULL
GROUP BY employer_id, period, subscriber_name
"""

IDENTITY_CHECK = f"""
WITH {CTE_VISION_LINES},
u AS (SELECT employer_id, period, count(*) AS unmatched FROM
  (SELECT DISTINCT employer_id, period, subscriber_name FROM vr WHERE employee_number IS NULL) GROUP BY ALL),
p AS (SELECT DISTINCT employer_id, period FROM vl)
SELECT p.employer_id, p.period, coalesce(u.unmatched, 0) AS unmatched, coalesce(u.unmatched, 0) = 0 AS passed
FROM p LEFT JOIN u ON u.employer_id = p.employer_id AND u.period = p.period
"""

RATE_LOOKUP = f"""
WITH {CTE_VISION_LINES}
SELECT employer_id, period, member_id, subscriber_name, activity, cost,
  CASE abs(cost) WHEN 5.92 THEN 'Employee Only' WHEN 10.66 THEN 'Employee + Child(ren)'
    WHEN 10.08 THEN 'Employee + Spouse/DP' WHEN 16.00 THEN 'Employee + Family' END AS card_option,
  {_card_case(_VISION_CARD, 0, '0')} AS ee_cost, {_card_case(_VISION_CARD, 1, 'cost')} AS er_cost
FROM vl
"""

CLEAN_EMPLOYEES = f"WITH {CTE_CLEAN} SELECT * FROM ce"
CLEAN_DEDUCTIONS = f"WITH {CTE_CLEAN} SELECT * FROM cd"
CLEAN_ENROLLMENTS = f"WITH {CTE_CLEAN} SELECT * FROM cen"
MERGE_EXTRACTS = f"SELECT * FROM {_merge('hr_employees', EMP_COLS)}"

AB_COLS = [
    "employer_id", "period", "bill_number", "bill_date", "account_hcc_id", "account_name", "account_hcc_id_detail",
    "plan_hcc_id", "plan_name", "member_hcc_id", "member_dob", "subscription_hcc_id", "account_name_detail",
    "member_ssn", "subscriber_full_name", "coverage_month", "contract_type", "contract_size", "activity",
    "total_premium",
]

CTE_MEDICAL_LINES = f"""
ab AS (SELECT employer_id, period, {_nt('bill_number')} AS bill_number,
  {_nt('account_name_detail')} AS account_name_detail, {_nt('member_ssn')} AS member_ssn,
  {_nt('subscriber_full_name')} AS subscriber_full_name, {_nt('coverage_month')} AS coverage_month,
  {_nt('contract_type')} AS contract_type, contract_size, {_nt('activity')} AS activity, total_premium
  FROM {_merge('account_bills', AB_COLS)}),
ml AS (SELECT a.employer_id, a.period, replace(a.member_ssn, '-', '') AS ssn, a.subscriber_full_name,
  a.account_name_detail, a.coverage_month, {_MEDICAL_TIER.format(c='a.contract_type')} AS contract_type,
  a.contract_size, a.activity, {_cents('a.total_premium')} AS cost, coalesce(a.activity = 'Retroactivity', false) AS retro,
  CASE WHEN a.account_name_detail = e.employer_name THEN '2404' ELSE '1405' END AS ee_gl,
  CASE WHEN a.account_name_detail = e.employer_name THEN '7101' ELSE '1405' END AS er_gl,
  e.cobra_account_name
  FROM ab a LEFT JOIN employers e ON e.employer_id = a.employer_id WHERE a.bill_number IS NOT NULL)"""

ACCOUNT_BILL_LINES = f"""
WITH {CTE_MEDICAL_LINES}
SELECT employer_id, period, ssn, subscriber_full_name, account_name_detail, coverage_month, contract_type,
  contract_size, activity, cost, retro, ee_gl, er_gl FROM ml
"""

CTE_MEDICAL_AUDIT = f"""
mp AS (SELECT employer_id, period, ssn, employee_amount,
  CAST(CASE WHEN employer_amount = 593.84 THEN 593.85 ELSE employer_amount END AS DECIMAL(18,2)) AS employer_amount,
  CAST(CASE WHEN payroll_total = 733.12 THEN 733.13 ELSE payroll_total END AS DECIMAL(18,2)) AS payroll_total
  FROM cd WHERE benefit_code = 'MED02'),
mau AS (
  SELECT l.employer_id, l.period, l.coverage_month, e.employee_number, l.ssn, l.subscriber_full_name,
    l.account_name_detail, l.contract_type, l.contract_size, l.cost, l.activity, c.benefit_long,
    p.employee_amount, p.employer_amount, p.payroll_total, {', '.join('e.' + c for c in _MASTER_TAIL)},
    l.retro, l.ee_gl, l.er_gl, coalesce(l.account_name_detail = l.cobra_account_name, false) AS split
  FROM ml l
  LEFT JOIN mp p ON NOT l.retro AND p.employer_id = l.employer_id AND p.period = l.period AND p.ssn = l.ssn
  LEFT JOIN (SELECT employer_id, ssn, benefit_long FROM cen WHERE benefit_code = 'MED02') c
    ON NOT l.retro AND c.employer_id = l.employer_id AND c.ssn = l.ssn
  LEFT JOIN ce e ON e.employer_id = l.employer_id AND e.ssn = l.ssn),
mj AS (
  SELECT *,
    CASE WHEN split THEN cost ELSE {_card_case(_MEDICAL_CARD, 0, '0')} END AS ee_cost,
    CASE WHEN split THEN CAST(0 AS DECIMAL(18,2)) ELSE {_card_case(_MEDICAL_CARD, 1, 'cost')} END AS er_cost,
    CASE WHEN retro THEN 'Retro - Okay'
      WHEN coalesce(account_name_detail LIKE '%COBRA%', false) THEN 'COBRA - Emp Termed in ' || {_month('termination_date')}
      WHEN employment_status = 'Terminated' THEN 'Termed in ' || {_month('termination_date')}
      ELSE {_verdict('(cost - payroll_total)', '0.01')} END AS audit
  FROM mau)"""

ID_KEYED_BILL_AUDIT = f"""
WITH {CTE_CLEAN}, {CTE_MEDICAL_LINES}, {CTE_MEDICAL_AUDIT}
SELECT employer_id, period, coverage_month, employee_number, ssn, subscriber_full_name, account_name_detail,
  contract_type, contract_size, cost, activity, benefit_long, {_AUDIT_TAIL},
  CASE WHEN audit LIKE '%Issue%' THEN 'Replace this text with Comments on issue' ELSE '' END AS comments
FROM mj
UNION ALL
SELECT employer_id, period, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL,
  'Cost(Bill) Total = $' || {_two('coalesce(sum(cost), 0)')},
  'GL Total = $' || {_two('coalesce(sum(ee_cost), 0) + coalesce(sum(er_cost), 0)')}
FROM mj GROUP BY employer_id, period
"""

ID_KEYED_BALANCE_CHECK = NAME_KEYED_BALANCE_CHECK.replace(
    f"{CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_VISION_AUDIT}", f"{CTE_CLEAN}, {CTE_MEDICAL_LINES}, {CTE_MEDICAL_AUDIT}"
).replace("FROM vj", "FROM mj")

CTE_MEDICAL_JOURNAL = _journal_cte("jm", "mj", _MEDICAL_EE_ACCOUNT, _MEDICAL_ER_ACCOUNT, "Medical", False)

ID_KEYED_JOURNAL = f"WITH {CTE_CLEAN}, {CTE_MEDICAL_LINES}, {CTE_MEDICAL_AUDIT}, {CTE_MEDICAL_JOURNAL} SELECT * FROM jm"

CTE_MEDICAL_ENROLLMENT = """
mcur AS (SELECT * FROM ml WHERE NOT retro),
mper AS (SELECT DISTINCT employer_id, period FROM mcur),
emx AS (
  SELECT n.employer_id, mper.period, n.employee_number, e.employee_name, n.benefit_long, n.benefit_option,
    l.contract_type, l.contract_size, l.coverage_month
  FROM (SELECT * FROM cen WHERE benefit_code = 'MED02') n
  JOIN mper ON mper.employer_id = n.employer_id
  LEFT JOIN mcur l ON l.employer_id = n.employer_id AND l.period = mper.period AND l.ssn = n.ssn
  LEFT JOIN ce e ON e.employer_id = n.employer_id AND e.ssn = n.ssn),
em AS (SELECT *,
  CASE WHEN benefit_option = contract_type THEN 'Good' ELSE 'Issue - Bill Option does not match Core' END AS audit,
  CASE WHEN benefit_option = contract_type THEN '' ELSE 'Replace this text with Comments on issue' END AS comments
  FROM emx)"""

ID_KEYED_ENROLLMENT_AUDIT = f"WITH {CTE_CLEAN}, {CTE_MEDICAL_LINES}, {CTE_MEDICAL_ENROLLMENT} SELECT * FROM em"

_COVERAGES = [
    ("life", "LIFE"), ("ad_d", "AD+D"), ("ltd", "LTD"), ("v_life", "V LIFE"), ("v_ad_d", "V AD+D"),
    ("vs_life", "VS LIFE"), ("vs_ad_d", "VS AD+D"), ("vc_life", "VC LIFE"),
]


def _cell(label: str) -> str:
    return f"CASE WHEN list_position(hdr, '{label}') > 0 THEN cells[list_position(hdr, '{label}')] END"


CTE_SECTIONS = f"""
cs AS (SELECT source_file, employer_id, period, sheet, row_no,
  list_transform(cells, lambda x: CASE WHEN x IN {_TOKENS} THEN NULL ELSE x END) AS cells FROM coverage_sheets),
mk AS (SELECT source_file, sheet,
  min(CASE WHEN cells[1] = 'Current Premium' THEN row_no END) AS c FROM cs GROUP BY source_file, sheet
  HAVING min(CASE WHEN cells[1] = 'Current Premium' THEN row_no END) IS NOT NULL),
mk2 AS (SELECT mk.source_file, mk.sheet, mk.c,
  min(CASE WHEN cs.cells[1] = 'Adjustments' AND cs.row_no > mk.c THEN cs.row_no END) AS j,
  min(CASE WHEN cs.cells[1] = 'Total' AND cs.row_no > mk.c + 1 THEN cs.row_no END) AS t
  FROM mk JOIN cs ON cs.source_file = mk.source_file AND cs.sheet = mk.sheet GROUP BY ALL),
bd AS (SELECT mk2.*, list_transform(h.cells, lambda x: {_strip('x')}) AS hdr, tr.cells AS total_cells
  FROM mk2 LEFT JOIN cs h ON h.source_file = mk2.source_file AND h.sheet = mk2.sheet AND h.row_no = mk2.c + 1
  LEFT JOIN cs tr ON tr.source_file = mk2.source_file AND tr.sheet = mk2.sheet AND tr.row_no = mk2.t),
sec AS (
  SELECT * FROM (
    SELECT cs.employer_id, cs.period, cs.source_file, cs.sheet, cs.row_no,
      CASE WHEN cs.row_no >= bd.c + 2 AND (bd.j IS NULL OR cs.row_no <= bd.j + 1) THEN 'current'
           WHEN bd.j IS NOT NULL AND cs.row_no >= bd.j + 2 THEN 'adjustment' END AS section,
      cs.cells[1] AS cert_no, {_cell('NAME').replace('cells[', 'cs.cells[')} AS name,
      {', '.join(_text_cents(_cell(lbl).replace('cells[', 'cs.cells['), ',') + ' AS ' + col for col, lbl in _COVERAGES)}
    FROM cs JOIN bd ON bd.source_file = cs.source_file AND bd.sheet = cs.sheet
    WHERE regexp_full_match(cs.cells[1], '[0-9]+'))
  WHERE section IS NOT NULL)"""

COVERAGE_SECTIONS = f"WITH {CTE_SECTIONS} SELECT * FROM sec"


def _unpivot(src: str, keep: str) -> str:
    parts = [f"SELECT {keep}, '{lbl}' AS coverage, {col} AS invoice_sum FROM {src} WHERE {col} IS NOT NULL" for col, lbl in _COVERAGES]
    return " UNION ALL ".join(parts)


_LINE_KEEP = "employer_id, period, source_file, sheet, row_no, employee_number, ssn, name"

CTE_COVERAGE_LINES = f"""
known AS (SELECT s.*, e.employee_number, s.cert_no AS ssn FROM sec s
  JOIN ce e ON e.employer_id = s.employer_id AND e.ssn = s.cert_no
  WHERE s.section = 'current' AND s.name IS NOT NULL),
cl AS ({_unpivot('known', _LINE_KEEP)})"""

COVERAGE_LINES = f"WITH {CTE_CLEAN}, {CTE_SECTIONS}, {CTE_COVERAGE_LINES} SELECT * FROM cl"

COVERAGE_ADJUSTMENTS = COVERAGE_LINES.replace("s.section = 'current'", "s.section = 'adjustment'")

_CODE_MAP = (
    "CASE WHEN benefit_code IN ('LIFL1','LIFL2','LIFL3','LIFL4') THEN 'LIFE' "
    "WHEN benefit_code IN ('ADDL1','ADDL2','ADDL3','ADDL4') THEN 'AD+D' WHEN benefit_code = 'LTDL' THEN 'LTD' "
    "WHEN benefit_code = 'LIFLE' THEN 'V LIFE' WHEN benefit_code = 'ADDLE' THEN 'V AD+D' "
    "WHEN benefit_code = 'LIFLS' THEN 'VS LIFE' WHEN benefit_code = 'ADDLS' THEN 'VS AD+D' "
    "WHEN benefit_code = 'LIFLC' THEN 'VC LIFE' END"
)

CTE_COVERAGE_PAYROLL = f"""
lp AS (SELECT employer_id, period, employee_number, ssn, benefit_code, {_CODE_MAP} AS coverage,
  employee_amount, employer_amount, payroll_total FROM cd WHERE {_CODE_MAP} IS NOT NULL)"""

CTE_COVERAGE_AUDIT = f"""
ca AS (SELECT coalesce(p.employer_id, l.employer_id) AS employer_id, coalesce(p.period, l.period) AS period, l.name,
  coalesce(p.employee_number, l.employee_number) AS employee_number, coalesce(p.ssn, l.ssn) AS ssn, p.benefit_code,
  coalesce(p.coverage, l.coverage) AS coverage, p.employee_amount, p.employer_amount, p.payroll_total, l.invoice_sum,
  {_verdict('(l.invoice_sum - p.payroll_total)', '0.01')} AS audit
  FROM lp p FULL OUTER JOIN cl l ON p.employer_id = l.employer_id AND p.period = l.period
  AND p.employee_number = l.employee_number AND p.coverage = l.coverage AND p.ssn = l.ssn)"""

CTE_LIFE = f"{CTE_SECTIONS}, {CTE_COVERAGE_LINES}, {CTE_COVERAGE_PAYROLL}, {CTE_COVERAGE_AUDIT}"

COVERAGE_AUDIT = f"WITH {CTE_CLEAN}, {CTE_LIFE} SELECT * FROM ca"

UNKNOWN_CERTIFICATES = f"""
WITH {CTE_CLEAN}, {CTE_SECTIONS}
SELECT employer_id, period, source_file, sheet, row_no, cert_no, name,
  CAST({' + '.join('coalesce(' + c + ', 0)' for c, _ in _COVERAGES)} AS DECIMAL(18,2)) AS billed
FROM sec s WHERE section = 'current'
  AND NOT EXISTS (SELECT 1 FROM ce e WHERE e.employer_id = s.employer_id AND e.ssn = s.cert_no)
"""

PRESENT_COVERAGES = f"""
WITH {CTE_SECTIONS}
SELECT employer_id, period, source_file, sheet, coverage, count(*) AS row_count FROM (
  {_unpivot("(SELECT * FROM sec WHERE section = 'current')", 'employer_id, period, source_file, sheet')})
GROUP BY ALL
"""

COVERAGE_STATEMENT_TOTALS = f"""
WITH {CTE_SECTIONS},
pt AS ({' UNION ALL '.join(
    "SELECT bd.source_file, bd.sheet, '" + lbl + "' AS coverage, "
    + _text_cents("CASE WHEN list_position(hdr, '" + lbl + "') > 0 THEN total_cells[list_position(hdr, '" + lbl + "')] END", ',')
    + " AS printed_total FROM bd" for _, lbl in _COVERAGES)}),
info AS (SELECT DISTINCT source_file, sheet, employer_id, period FROM cs),
mt AS (SELECT source_file, sheet, coverage, sum(invoice_sum) AS member_total FROM (
  {_unpivot("(SELECT * FROM sec WHERE section = 'current')", 'source_file, sheet')}) GROUP BY ALL)
SELECT i.employer_id, i.period, pt.source_file, pt.sheet, pt.coverage, pt.printed_total,
  CAST(coalesce(mt.member_total, 0) AS DECIMAL(18,2)) AS member_total,
  CAST(pt.printed_total - coalesce(mt.member_total, 0) AS DECIMAL(18,2)) AS difference
FROM pt JOIN info i ON i.source_file = pt.source_file AND i.sheet = pt.sheet
LEFT JOIN mt ON mt.source_file = pt.source_file AND mt.sheet = pt.sheet AND mt.coverage = pt.coverage
"""

COVERAGE_TOTALS_BY_MONTH = f"""
WITH {CTE_CLEAN}, {CTE_SECTIONS}, {CTE_COVERAGE_LINES}, {CTE_COVERAGE_PAYROLL},
b AS (SELECT employer_id, period, coverage, sum(invoice_sum) AS billed FROM cl GROUP BY ALL),
d AS (SELECT employer_id, period, coverage, sum(payroll_total) AS deducted FROM lp GROUP BY ALL)
SELECT coalesce(b.employer_id, d.employer_id) AS employer_id, coalesce(b.period, d.period) AS period,
  coalesce(b.coverage, d.coverage) AS coverage, CAST(coalesce(billed, 0) AS DECIMAL(18,2)) AS billed,
  CAST(coalesce(deducted, 0) AS DECIMAL(18,2)) AS deducted,
  CAST(coalesce(billed, 0) - coalesce(deducted, 0) AS DECIMAL(18,2)) AS gap
FROM b FULL OUTER JOIN d ON b.employer_id = d.employer_id AND b.period = d.period AND b.coverage = d.coverage
"""

LATE_PAYROLL_ROWS = f"""
SELECT employer_id, period, {_strip('employee_number')} AS employee_number, benefit_code,
  {_cents('payroll_total')} AS payroll_total, loaded_at,
  CAST(date_diff('day', CAST(date_trunc('month', period) + INTERVAL 1 MONTH AS DATE),
    CAST(timezone('UTC', loaded_at) AS DATE)) AS INTEGER) AS days_late
FROM deductions
WHERE date_diff('day', CAST(date_trunc('month', period) + INTERVAL 1 MONTH AS DATE),
    CAST(timezone('UTC', loaded_at) AS DATE)) > 10
"""

PAYROLL_DUPLICATES = f"""
WITH {CTE_CLEAN},
g AS (SELECT *, count(*) AS k FROM cd GROUP BY ALL)
SELECT employer_id, period, employee_number, benefit_code, sum(k) AS row_count, count(*) AS distinct_rows,
  CAST(coalesce(sum(payroll_total * k), 0) AS DECIMAL(18,2)) AS payroll_sum
FROM g GROUP BY employer_id, period, employee_number, benefit_code HAVING sum(k) > 1
"""

MASTER_CONFLICTS = f"""
WITH {CTE_CLEAN},
d AS (SELECT DISTINCT * FROM ce)
SELECT employer_id, employee_number, count(*) AS versions,
  list_sort(list_distinct(list(employment_status) FILTER (WHERE employment_status IS NOT NULL))) AS statuses,
  count(DISTINCT ssn) AS ssns
FROM d GROUP BY employer_id, employee_number HAVING count(*) >= 2
"""

BILLED_VS_DEDUCTED = f"""
WITH {CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_MEDICAL_LINES},
b AS (SELECT 'vision' AS carrier, employer_id, period, sum(cost) AS billed FROM vl WHERE activity = 'Activity' GROUP BY ALL
  UNION ALL SELECT 'medical', employer_id, period, sum(cost) FROM ml WHERE NOT retro GROUP BY ALL),
d AS (SELECT CASE benefit_code WHEN 'VIS01' THEN 'vision' ELSE 'medical' END AS carrier, employer_id, period,
  sum(payroll_total) AS deducted FROM cd WHERE benefit_code IN ('VIS01', 'MED02') GROUP BY ALL)
SELECT coalesce(b.carrier, d.carrier) AS carrier, coalesce(b.employer_id, d.employer_id) AS employer_id,
  coalesce(b.period, d.period) AS period, CAST(coalesce(billed, 0) AS DECIMAL(18,2)) AS billed,
  CAST(coalesce(deducted, 0) AS DECIMAL(18,2)) AS deducted,
  CAST(coalesce(billed, 0) - coalesce(deducted, 0) AS DECIMAL(18,2)) AS gap
FROM b FULL OUTER JOIN d ON b.carrier = d.carrier AND b.employer_id = d.employer_id AND b.period = d.period
"""

PERIOD_READINESS = f"""
WITH p AS (SELECT employer_id, period, count(*) AS payroll_rows, max(loaded_at) AS last_payroll_load
  FROM deductions GROUP BY ALL),
v AS (SELECT employer_id, period, count({_nt('product_type')}) AS vision_rows FROM member_bills GROUP BY ALL),
m AS (SELECT employer_id, period, count({_nt('bill_number')}) AS medical_rows FROM account_bills GROUP BY ALL),
l AS (SELECT employer_id, period, count(DISTINCT (source_file, sheet)) AS life_statements FROM coverage_sheets GROUP BY ALL),
k AS (SELECT employer_id, period FROM p UNION SELECT employer_id, period FROM v
  UNION SELECT employer_id, period FROM m UNION SELECT employer_id, period FROM l)
SELECT k.employer_id, k.period, coalesce(payroll_rows, 0) AS payroll_rows, coalesce(vision_rows, 0) AS vision_rows,
  coalesce(medical_rows, 0) AS medical_rows, coalesce(life_statements, 0) AS life_statements, last_payroll_load
FROM k LEFT JOIN p USING (employer_id, period) LEFT JOIN v USING (employer_id, period)
LEFT JOIN m USING (employer_id, period) LEFT JOIN l USING (employer_id, period)
"""

UNKNOWN_BILL_SSNS = f"""
WITH {CTE_CLEAN}, {CTE_MEDICAL_LINES}
SELECT employer_id, period, ssn, count(*) AS lines, CAST(coalesce(sum(cost), 0) AS DECIMAL(18,2)) AS cost_sum
FROM ml l WHERE ssn IS NULL OR NOT EXISTS (SELECT 1 FROM ce e WHERE e.employer_id = l.employer_id AND e.ssn = l.ssn)
GROUP BY employer_id, period, ssn
"""

UNMATCHED_RETRO_LINES = f"""
WITH {CTE_MEDICAL_LINES}
SELECT employer_id, period, ssn, coverage_month, cost FROM ml r
WHERE retro AND cost < 0 AND NOT EXISTS (
  SELECT 1 FROM ml c WHERE NOT c.retro AND c.employer_id = r.employer_id AND c.ssn = r.ssn
    AND c.coverage_month = r.coverage_month AND c.cost = -r.cost)
"""

AMBIGUOUS_CROSSWALK_NAMES = f"""
WITH {CTE_VISION_LINES}
SELECT employer_id, subscriber_name, count(DISTINCT employee_number) AS numbers,
  list_sort(list_distinct(list(employee_number) FILTER (WHERE employee_number IS NOT NULL))) AS employee_numbers
FROM cw GROUP BY employer_id, subscriber_name HAVING count(DISTINCT employee_number) >= 2
"""

TERMED_STILL_DEDUCTED = f"""
WITH {CTE_CLEAN}
SELECT d.employer_id, d.period, d.employee_number, d.benefit_code, d.payroll_total, e.termination_date
FROM cd d JOIN ce e ON e.employer_id = d.employer_id AND e.employee_number = d.employee_number
WHERE e.employment_status = 'Terminated' AND e.termination_date IS NOT NULL
  AND d.period > date_trunc('month', e.termination_date)
"""


CTE_BOTH = f"""{CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_VISION_AUDIT}, {CTE_MEDICAL_LINES}, {CTE_MEDICAL_AUDIT},
al AS (
  SELECT 'vision' AS carrier, employer_id, period, employee_number, activity, cost, payroll_total, employment_status,
    termination_date, org_level_1_code, org_level_2_code, ee_cost, er_cost, audit FROM vj
  UNION ALL
  SELECT 'medical', employer_id, period, employee_number, activity, cost, payroll_total, employment_status,
    termination_date, org_level_1_code, org_level_2_code, ee_cost, er_cost, audit FROM mj)"""


def _months(later: str, earlier: str) -> str:
    return f"CAST((year({later}) * 12 + month({later})) - (year({earlier}) * 12 + month({earlier})) AS INTEGER)"


def _money_sum(expr: str) -> str:
    return f"CAST(coalesce(sum({expr}), 0) AS DECIMAL(18,2))"


COBRA_BILLING = f"""
WITH {CTE_BOTH}
SELECT carrier, employer_id, period, employee_number, termination_date,
  {_months('period', 'termination_date')} AS months_since, cost, ee_cost, er_cost, payroll_total IS NOT NULL AS deducted
FROM al WHERE audit LIKE 'COBRA%'
"""


def _nearest(premiums: list[str]) -> str:
    values = ", ".join(f"({p})" for p in premiums)
    return (
        f"(SELECT CAST(sgn * p AS DECIMAL(18,2)) FROM (VALUES {values}) v(p) "
        f"ORDER BY abs(cost - sgn * p), sgn * p LIMIT 1)"
    )


OFF_CARD_LINES = f"""
WITH {CTE_VISION_LINES}, {CTE_MEDICAL_LINES},
o AS (
  SELECT 'vision' AS carrier, employer_id, period, member_id AS member_key, activity, cost,
    CASE WHEN cost < 0 THEN -1 ELSE 1 END AS sgn FROM vl
  WHERE cost IS NOT NULL AND abs(cost) NOT IN ({', '.join(p for p, _, _ in _VISION_CARD)})
  UNION ALL
  SELECT 'medical', employer_id, period, ssn, activity, cost, CASE WHEN cost < 0 THEN -1 ELSE 1 END FROM ml
  WHERE cost IS NOT NULL AND abs(cost) NOT IN ({', '.join(p for p, _, _ in _MEDICAL_CARD)})
    AND NOT coalesce(account_name_detail = cobra_account_name, false)),
n AS (SELECT *, CASE carrier WHEN 'vision' THEN {_nearest([p for p, _, _ in _VISION_CARD])}
  ELSE {_nearest([p for p, _, _ in _MEDICAL_CARD])} END AS nearest_premium FROM o)
SELECT carrier, employer_id, period, member_key, activity, cost, nearest_premium,
  CAST(cost - nearest_premium AS DECIMAL(18,2)) AS difference FROM n
"""

RETRO_NET_BY_MEMBER = f"""
WITH {CTE_VISION_LINES}, {CTE_MEDICAL_LINES},
r AS (SELECT 'vision' AS carrier, employer_id, member_id AS member_key, period, cost FROM vl WHERE activity = 'Retroactivity'
  UNION ALL SELECT 'medical', employer_id, ssn, period, cost FROM ml WHERE retro),
g AS (SELECT carrier, employer_id, member_key, count(*) AS retro_lines,
  {_money_sum('cost) FILTER (WHERE cost < 0')} AS credits, {_money_sum('cost) FILTER (WHERE cost > 0')} AS charges,
  min(period) AS first_period, max(period) AS last_period FROM r GROUP BY carrier, employer_id, member_key)
SELECT carrier, employer_id, member_key, retro_lines, credits, charges, CAST(credits + charges AS DECIMAL(18,2)) AS net,
  first_period, last_period FROM g
"""

ENROLLED_NOT_BILLED = f"""
WITH {CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_MEDICAL_LINES},
vc AS (SELECT * FROM vr WHERE activity = 'Activity'), mc AS (SELECT * FROM ml WHERE NOT retro)
SELECT 'vision' AS carrier, n.employer_id, p.period, n.employee_number, n.ssn, n.benefit_option
FROM cen n JOIN (SELECT DISTINCT employer_id, period FROM vc) p ON p.employer_id = n.employer_id
WHERE n.benefit_code = 'VIS01' AND NOT EXISTS (SELECT 1 FROM vc l WHERE l.employer_id = n.employer_id
  AND l.period = p.period AND l.employee_number = n.employee_number)
UNION ALL
SELECT 'medical', n.employer_id, p.period, n.employee_number, n.ssn, n.benefit_option
FROM cen n JOIN (SELECT DISTINCT employer_id, period FROM mc) p ON p.employer_id = n.employer_id
WHERE n.benefit_code = 'MED02' AND NOT EXISTS (SELECT 1 FROM mc l WHERE l.employer_id = n.employer_id
  AND l.period = p.period AND l.ssn = n.ssn)
"""

BILLED_NOT_ENROLLED = f"""
WITH {CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_MEDICAL_LINES}
SELECT 'vision' AS carrier, employer_id, period, employee_number AS member_key, subscriber_name AS name, contract_type, cost
FROM vr l WHERE activity = 'Activity' AND NOT EXISTS (SELECT 1 FROM cen c WHERE c.benefit_code = 'VIS01'
  AND c.employer_id = l.employer_id AND c.employee_number = l.employee_number)
UNION ALL
SELECT 'medical', employer_id, period, ssn, subscriber_full_name, contract_type, cost
FROM ml l WHERE NOT retro AND NOT EXISTS (SELECT 1 FROM cen c WHERE c.benefit_code = 'MED02'
  AND c.employer_id = l.employer_id AND c.ssn = l.ssn)
"""

DEDUCTED_NOT_BILLED = f"""
WITH {CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_MEDICAL_LINES}
SELECT 'vision' AS carrier, employer_id, period, employee_number, ssn, payroll_total FROM cd d
WHERE benefit_code = 'VIS01' AND NOT EXISTS (SELECT 1 FROM vr l WHERE l.activity = 'Activity'
  AND l.employer_id = d.employer_id AND l.period = d.period AND l.employee_number = d.employee_number)
UNION ALL
SELECT 'medical', employer_id, period, employee_number, ssn, payroll_total FROM cd d
WHERE benefit_code = 'MED02' AND NOT EXISTS (SELECT 1 FROM ml l WHERE NOT l.retro
  AND l.employer_id = d.employer_id AND l.period = d.period AND l.ssn = d.ssn)
"""

ANNUAL_EMPLOYER_COST = f"""
WITH {CTE_BOTH}
SELECT carrier, employer_id, employee_number, CAST(year(period) AS INTEGER) AS year, count(*) AS lines,
  {_money_sum('ee_cost')} AS ee_total, {_money_sum('er_cost')} AS er_total
FROM al GROUP BY carrier, employer_id, employee_number, year(period)
"""

CTE_JOURNALS = f"""{CTE_BOTH}, {CTE_VISION_JOURNAL}, {CTE_MEDICAL_JOURNAL},
jall AS (SELECT 'vision' AS carrier, * FROM jv UNION ALL SELECT 'medical', * FROM jm)"""

GL_TRIAL_BALANCE = f"""
WITH {CTE_JOURNALS},
g AS (SELECT employer_id, account, {_money_sum("amount) FILTER (WHERE type = 'D'")} AS debits,
  {_money_sum("amount) FILTER (WHERE type = 'C'")} AS credits, count(DISTINCT period) AS periods
  FROM jall GROUP BY employer_id, account)
SELECT employer_id, account, debits, credits, CAST(debits - credits AS DECIMAL(18,2)) AS net, periods FROM g
"""

JOURNAL_LEGS = f"""
WITH {CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_VISION_AUDIT}, {CTE_MEDICAL_LINES}, {CTE_MEDICAL_AUDIT},
legs AS (
  SELECT 'vision' AS carrier, employer_id, period, employee_number, 'EE' AS leg, {_VISION_EE_ACCOUNT} AS account,
    coalesce(ee_cost, 0) AS s FROM vj
  UNION ALL SELECT 'vision', employer_id, period, employee_number, 'ER', {_VISION_ER_ACCOUNT}, coalesce(er_cost, 0) FROM vj
  UNION ALL SELECT 'medical', employer_id, period, employee_number, 'EE', {_MEDICAL_EE_ACCOUNT}, coalesce(ee_cost, 0) FROM mj
  UNION ALL SELECT 'medical', employer_id, period, employee_number, 'ER', {_MEDICAL_ER_ACCOUNT}, coalesce(er_cost, 0) FROM mj)
SELECT carrier, employer_id, period, employee_number, leg, account, CASE WHEN s > 0 THEN 'D' ELSE 'C' END AS type,
  CAST(abs(s) AS DECIMAL(18,2)) AS amount FROM legs
"""

ORG_COST_ALLOCATION = f"""
WITH {CTE_BOTH}
SELECT carrier, employer_id, period, org_level_1_code, org_level_2_code, count(*) AS lines,
  {_money_sum('ee_cost')} AS ee_total, {_money_sum('er_cost')} AS er_total
FROM al GROUP BY carrier, employer_id, period, org_level_1_code, org_level_2_code
"""

TIER_CHANGES = f"""
WITH {CTE_VISION_LINES}, {CTE_MEDICAL_LINES},
c AS (SELECT 'vision' AS carrier, employer_id, member_id AS member_key, period, contract_type FROM vl WHERE activity = 'Activity'
  UNION ALL SELECT 'medical', employer_id, ssn, period, contract_type FROM ml WHERE NOT retro),
t AS (SELECT carrier, employer_id, member_key, period, min(contract_type) AS tier FROM c
  WHERE member_key IS NOT NULL AND contract_type IS NOT NULL GROUP BY ALL),
w AS (SELECT *, lag(period) OVER (PARTITION BY carrier, employer_id, member_key ORDER BY period) AS previous_period,
  lag(tier) OVER (PARTITION BY carrier, employer_id, member_key ORDER BY period) AS previous_tier FROM t)
SELECT * FROM w WHERE previous_tier IS NOT NULL AND tier <> previous_tier
"""

DUPLICATE_BILL_LINES = f"""
WITH {CTE_VISION_LINES}, {CTE_MEDICAL_LINES},
gv AS (SELECT employer_id, period, member_id AS member_key, cost, count(*) AS k
  FROM vl WHERE activity = 'Activity' GROUP BY employer_id, period, member_id, subscriber_name, contract_type, cost,
  cobra_end_date, reason_code, activity),
gm AS (SELECT employer_id, period, ssn AS member_key, cost, count(*) AS k
  FROM ml WHERE NOT retro GROUP BY employer_id, period, ssn, subscriber_full_name, account_name_detail, coverage_month,
  contract_type, contract_size, activity, cost, retro, ee_gl, er_gl),
g AS (SELECT 'vision' AS carrier, * FROM gv UNION ALL SELECT 'medical', * FROM gm)
SELECT carrier, employer_id, period, member_key, sum(k) AS lines, sum(k) - count(*) AS identical,
  CAST(sum(cost * k) AS DECIMAL(18,2)) AS cost_sum
FROM g GROUP BY carrier, employer_id, period, member_key HAVING sum(k) >= 2
"""

CONTROL_TOTALS = f"""
WITH {CTE_BOTH}, {CTE_LIFE}
SELECT carrier, employer_id, period, count(*) AS lines, count(*) FILTER (WHERE activity = 'Retroactivity') AS retro_lines,
  {_money_sum('cost')} AS bill_total, {_money_sum('ee_cost')} AS ee_total, {_money_sum('er_cost')} AS er_total
FROM al GROUP BY carrier, employer_id, period
UNION ALL
SELECT 'life', employer_id, period, count(*), 0, {_money_sum('invoice_sum')}, NULL, NULL FROM cl GROUP BY employer_id, period
"""

_CLASS = (
    "CASE WHEN audit = 'Retro - Okay' THEN 'retro' WHEN audit LIKE 'COBRA%' THEN 'cobra' "
    "WHEN audit LIKE 'Termed%' THEN 'termed' WHEN audit = 'Good' THEN 'good' "
    "WHEN audit LIKE 'Issue - Billed%' THEN 'billed_more' WHEN audit LIKE 'Issue - Bill $%' THEN 'billed_less' "
    "WHEN audit = 'Issue - No Payroll Deduction' THEN 'no_deduction' END"
)

VERDICT_SUMMARY = f"""
WITH {CTE_BOTH}, {CTE_LIFE},
r AS (SELECT carrier, employer_id, period, audit, cost, payroll_total FROM al
  UNION ALL SELECT 'life', employer_id, period, audit, invoice_sum, payroll_total FROM ca)
SELECT carrier, employer_id, period, {_CLASS} AS verdict_class, count(*) AS row_count, {_money_sum('cost')} AS billed,
  {_money_sum('cost - payroll_total')} AS variance
FROM r GROUP BY carrier, employer_id, period, verdict_class
"""

TIER_MISMATCH_BY_EMPLOYER = f"""
WITH {CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_MEDICAL_LINES}, {CTE_VISION_ENROLLMENT}, {CTE_MEDICAL_ENROLLMENT},
r AS (SELECT 'vision' AS carrier, employer_id, period, contract_type, audit FROM ev
  UNION ALL SELECT 'medical', employer_id, period, contract_type, audit FROM em),
g AS (SELECT carrier, employer_id, period, count(*) AS enrolled, count(*) FILTER (WHERE audit <> 'Good') AS mismatched,
  count(*) FILTER (WHERE contract_type IS NULL) AS unbilled FROM r GROUP BY ALL)
SELECT *, CAST(mismatched AS DOUBLE) / enrolled AS mismatch_share FROM g
"""

TERMINATED_STILL_BILLED = f"""
WITH {CTE_BOTH}
SELECT carrier, employer_id, period, employee_number, termination_date, cost,
  {_months('period', 'termination_date')} AS months_after
FROM al WHERE activity IS DISTINCT FROM 'Retroactivity' AND employment_status = 'Terminated'
  AND termination_date IS NOT NULL AND period > date_trunc('month', termination_date) AND audit NOT LIKE 'COBRA%'
"""

MEDICAL_RETRO_LAG = f"""
WITH {CTE_MEDICAL_LINES},
r AS (SELECT employer_id, cost, CASE WHEN regexp_full_match(coverage_month, '(0[1-9]|1[0-2])/[0-9]{{4}}') THEN
  CAST((year(period) * 12 + month(period)) - (CAST(substr(coverage_month, 4, 4) AS INTEGER) * 12
    + CAST(substr(coverage_month, 1, 2) AS INTEGER)) AS INTEGER) END AS lag FROM ml WHERE retro)
SELECT employer_id, lag, count(*) AS lines, {_money_sum('cost) FILTER (WHERE cost < 0')} AS credits,
  {_money_sum('cost) FILTER (WHERE cost > 0')} AS charges FROM r GROUP BY employer_id, lag
"""

COBRA_TEST_CONFLICTS = f"""
WITH {CTE_MEDICAL_LINES},
t AS (SELECT employer_id, period, ssn, account_name_detail, activity, cost, ee_gl = '1405' AS routed,
  coalesce(account_name_detail = cobra_account_name, false) AS split,
  coalesce(account_name_detail LIKE '%COBRA%', false) AS verdict FROM ml)
SELECT * FROM t WHERE NOT (routed = split AND split = verdict)
"""

NAME_KEYED_RECONCILIATION = f"""
WITH {CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_VISION_AUDIT}, {CTE_VISION_JOURNAL}, {CTE_VISION_ENROLLMENT},
s AS (SELECT employer_id, period, count(*) AS lines, count(*) FILTER (WHERE audit LIKE '%Issue%') AS issue_lines,
  {_money_sum('cost')} AS bill_total, CAST(coalesce(sum(ee_cost), 0) + coalesce(sum(er_cost), 0) AS DECIMAL(18,2)) AS share_total
  FROM vj GROUP BY employer_id, period),
u AS (SELECT employer_id, period, count(*) AS unmatched_names FROM
  (SELECT DISTINCT employer_id, period, subscriber_name FROM vr WHERE employee_number IS NULL) GROUP BY ALL),
e AS (SELECT employer_id, period, count(*) AS enrollment_issues FROM ev WHERE audit <> 'Good' GROUP BY ALL),
j AS (SELECT employer_id, period, count(*) AS journal_rows FROM jv GROUP BY ALL)
SELECT s.employer_id, s.period, lines, issue_lines, bill_total, share_total,
  CASE WHEN bill_total = share_total THEN 'In Balance, Bill = $' || {_two('bill_total')}
  ELSE 'Out of balance by $' || {_two('bill_total - share_total')} END AS balance,
  coalesce(unmatched_names, 0) AS unmatched_names, coalesce(enrollment_issues, 0) AS enrollment_issues,
  coalesce(journal_rows, 0) AS journal_rows
FROM s LEFT JOIN u USING (employer_id, period) LEFT JOIN e USING (employer_id, period) LEFT JOIN j USING (employer_id, period)
"""

ID_KEYED_RECONCILIATION = f"""
WITH {CTE_CLEAN}, {CTE_MEDICAL_LINES}, {CTE_MEDICAL_AUDIT}, {CTE_MEDICAL_JOURNAL}, {CTE_MEDICAL_ENROLLMENT},
s AS (SELECT employer_id, period, count(*) AS lines, count(*) FILTER (WHERE audit LIKE '%Issue%') AS issue_lines,
  {_money_sum('cost')} AS bill_total, CAST(coalesce(sum(ee_cost), 0) + coalesce(sum(er_cost), 0) AS DECIMAL(18,2)) AS share_total
  FROM mj GROUP BY employer_id, period),
e AS (SELECT employer_id, period, count(*) AS enrollment_issues FROM em WHERE audit <> 'Good' GROUP BY ALL),
j AS (SELECT employer_id, period, count(*) AS journal_rows FROM jm GROUP BY ALL)
SELECT s.employer_id, s.period, lines, issue_lines, bill_total, share_total,
  CASE WHEN bill_total = share_total THEN 'In Balance, Bill = $' || {_two('bill_total')}
  ELSE 'Out of balance by $' || {_two('bill_total - share_total')} END AS balance,
  coalesce(enrollment_issues, 0) AS enrollment_issues, coalesce(journal_rows, 0) AS journal_rows
FROM s LEFT JOIN e USING (employer_id, period) LEFT JOIN j USING (employer_id, period)
"""

_ADJUSTMENT_LINES = CTE_COVERAGE_LINES.replace("known AS", "aknown AS").replace("cl AS (", "al_adj AS (").replace(
    "s.section = 'current'", "s.section = 'adjustment'").replace("FROM known", "FROM aknown")

COVERAGE_RECONCILIATION = f"""
WITH {CTE_CLEAN}, {CTE_LIFE}, {_ADJUSTMENT_LINES},
st AS (SELECT DISTINCT employer_id, period FROM coverage_sheets),
l AS (SELECT employer_id, period, count(*) AS lines FROM cl GROUP BY ALL),
a AS (SELECT employer_id, period, count(*) AS audit_rows, count(*) FILTER (WHERE audit = 'Good') AS good,
  count(*) FILTER (WHERE audit LIKE 'Issue - Billed%') AS billed_more,
  count(*) FILTER (WHERE audit LIKE 'Issue - Bill $%') AS billed_less,
  count(*) FILTER (WHERE audit = 'Issue - No Payroll Deduction') AS no_deduction,
  count(*) FILTER (WHERE invoice_sum IS NULL) AS payroll_only FROM ca GROUP BY ALL),
d AS (SELECT employer_id, period, count(*) AS adjustment_lines FROM al_adj GROUP BY ALL)
SELECT st.employer_id, st.period, coalesce(lines, 0) AS lines, coalesce(audit_rows, 0) AS audit_rows,
  coalesce(good, 0) AS good, coalesce(billed_more, 0) AS billed_more, coalesce(billed_less, 0) AS billed_less,
  coalesce(no_deduction, 0) AS no_deduction, coalesce(payroll_only, 0) AS payroll_only,
  coalesce(adjustment_lines, 0) AS adjustment_lines
FROM st LEFT JOIN l USING (employer_id, period) LEFT JOIN a USING (employer_id, period)
  LEFT JOIN d USING (employer_id, period)
"""

WRITE_JOURNAL_FILES = f"""
WITH {CTE_JOURNALS}
SELECT carrier, employer_id, period, count(*) AS row_count, {_money_sum('amount')} AS amount_total
FROM jall GROUP BY carrier, employer_id, period
"""

WRITE_REPORTS = f"""
WITH {CTE_JOURNALS}, {CTE_VISION_ENROLLMENT}, {CTE_MEDICAL_ENROLLMENT}, {CTE_LIFE},
r AS (
  SELECT 'bill_audit' AS report, 'vision' AS carrier, period FROM vj
  UNION ALL SELECT 'bill_audit', 'vision', period FROM vj GROUP BY employer_id, period
  UNION ALL SELECT 'bill_audit', 'medical', period FROM mj
  UNION ALL SELECT 'bill_audit', 'medical', period FROM mj GROUP BY employer_id, period
  UNION ALL SELECT 'enrollment_audit', 'vision', period FROM ev
  UNION ALL SELECT 'enrollment_audit', 'medical', period FROM em
  UNION ALL SELECT 'journal', carrier, period FROM jall
  UNION ALL SELECT 'coverage_lines', 'life', period FROM cl
  UNION ALL SELECT 'coverage_audit', 'life', period FROM ca)
SELECT report, carrier, period, count(*) AS row_count FROM r GROUP BY ALL
"""

BILL_AUDIT_STREAM = ID_KEYED_BILL_AUDIT[: ID_KEYED_BILL_AUDIT.index("UNION ALL\nSELECT employer_id, period, NULL")]

PAYROLL_INGEST_STREAM = f"""
SELECT {_nt('source_file')} AS source_file, employer_id, period, check_date,
  {_strip(_nt('employee_number'))} AS employee_number, replace({_nt('ssn')}, ' ', '') AS ssn,
  {_nt('benefit_code')} AS benefit_code, {_cents('employee_amount')} AS employee_amount,
  {_cents('employer_amount')} AS employer_amount, {_cents('payroll_total')} AS payroll_total, loaded_at
FROM deductions
"""



MEDICAL_PAYROLL_VARIANCE = f"""
WITH {CTE_CLEAN}, {CTE_MEDICAL_LINES}, {CTE_MEDICAL_AUDIT}
SELECT l.employer_id, l.period, l.ssn, l.subscriber_full_name, l.account_name_detail, l.cost, p.payroll_total,
  CAST(l.cost - p.payroll_total AS DECIMAL(18,2)) AS variance, {_verdict('(l.cost - p.payroll_total)', '0.01')} AS verdict
FROM ml l LEFT JOIN mp p ON p.employer_id = l.employer_id AND p.period = l.period AND p.ssn = l.ssn
WHERE NOT l.retro
"""

_VISION_TIER_OF_COST = (
    "CASE abs(cost) WHEN 5.92 THEN 'Employee Only' WHEN 10.66 THEN 'Employee + Child(ren)' "
    "WHEN 10.08 THEN 'Employee + Spouse/DP' WHEN 16.00 THEN 'Employee + Family' END"
)
_MEDICAL_TIER_OF_COST = (
    "CASE abs(cost) WHEN 794.64 THEN 'Employee Only' WHEN 1430.35 THEN 'Employee + Child(ren)' "
    "WHEN 1748.21 THEN 'Employee + Spouse/DP' WHEN 2463.39 THEN 'Employee + Family' END"
)

TIER_COST_SPLIT = f"""
WITH {CTE_CLEAN}, {CTE_VISION_LINES}, {CTE_VISION_AUDIT}, {CTE_MEDICAL_LINES}, {CTE_MEDICAL_AUDIT},
t AS (SELECT 'vision' AS carrier, employer_id, period, {_VISION_TIER_OF_COST} AS card_tier, false AS cobra, cost, ee_cost, er_cost FROM vj
  UNION ALL SELECT 'medical', employer_id, period, CASE WHEN NOT split THEN {_MEDICAL_TIER_OF_COST} END, split, cost, ee_cost, er_cost FROM mj)
SELECT carrier, employer_id, period, card_tier, cobra, count(*) AS lines, {_money_sum('cost')} AS billed,
  {_money_sum('ee_cost')} AS ee_total, {_money_sum('er_cost')} AS er_total
FROM t GROUP BY carrier, employer_id, period, card_tier, cobra
"""


def all_reference_sql() -> dict[str, str]:
    """Reference SQL of every report that has one, by report name."""
    return {
        "merge_extracts": MERGE_EXTRACTS,
        "clean_employees": CLEAN_EMPLOYEES,
        "clean_enrollments": CLEAN_ENROLLMENTS,
        "clean_deductions": CLEAN_DEDUCTIONS,
        "member_bill_lines": MEMBER_BILL_LINES,
        "resolve_identity": RESOLVE_IDENTITY,
        "unmatched_names": UNMATCHED_NAMES,
        "identity_check": IDENTITY_CHECK,
        "rate_lookup": RATE_LOOKUP,
        "payroll_variance": PAYROLL_VARIANCE,
        "name_keyed_bill_audit": NAME_KEYED_BILL_AUDIT,
        "name_keyed_enrollment_audit": NAME_KEYED_ENROLLMENT_AUDIT,
        "name_keyed_journal": NAME_KEYED_JOURNAL,
        "name_keyed_balance_check": NAME_KEYED_BALANCE_CHECK,
        "account_bill_lines": ACCOUNT_BILL_LINES,
        "id_keyed_bill_audit": ID_KEYED_BILL_AUDIT,
        "id_keyed_enrollment_audit": ID_KEYED_ENROLLMENT_AUDIT,
        "id_keyed_journal": ID_KEYED_JOURNAL,
        "id_keyed_balance_check": ID_KEYED_BALANCE_CHECK,
        "coverage_sections": COVERAGE_SECTIONS,
        "coverage_lines": COVERAGE_LINES,
        "coverage_adjustments": COVERAGE_ADJUSTMENTS,
        "coverage_audit": COVERAGE_AUDIT,
        "unknown_certificates": UNKNOWN_CERTIFICATES,
        "present_coverages": PRESENT_COVERAGES,
        "coverage_statement_totals": COVERAGE_STATEMENT_TOTALS,
        "coverage_totals_by_month": COVERAGE_TOTALS_BY_MONTH,
        "late_payroll_rows": LATE_PAYROLL_ROWS,
        "payroll_duplicates": PAYROLL_DUPLICATES,
        "master_conflicts": MASTER_CONFLICTS,
        "billed_vs_deducted": BILLED_VS_DEDUCTED,
        "period_readiness": PERIOD_READINESS,
        "unknown_bill_ssns": UNKNOWN_BILL_SSNS,
        "unmatched_retro_lines": UNMATCHED_RETRO_LINES,
        "ambiguous_crosswalk_names": AMBIGUOUS_CROSSWALK_NAMES,
        "termed_still_deducted": TERMED_STILL_DEDUCTED,
        "cobra_billing": COBRA_BILLING,
        "off_card_lines": OFF_CARD_LINES,
        "retro_net_by_member": RETRO_NET_BY_MEMBER,
        "enrolled_not_billed": ENROLLED_NOT_BILLED,
        "billed_not_enrolled": BILLED_NOT_ENROLLED,
        "deducted_not_billed": DEDUCTED_NOT_BILLED,
        "annual_employer_cost": ANNUAL_EMPLOYER_COST,
        "gl_trial_balance": GL_TRIAL_BALANCE,
        "journal_legs": JOURNAL_LEGS,
        "org_cost_allocation": ORG_COST_ALLOCATION,
        "tier_changes": TIER_CHANGES,
        "duplicate_bill_lines": DUPLICATE_BILL_LINES,
        "control_totals": CONTROL_TOTALS,
        "verdict_summary": VERDICT_SUMMARY,
        "tier_mismatch_by_employer": TIER_MISMATCH_BY_EMPLOYER,
        "terminated_still_billed": TERMINATED_STILL_BILLED,
        "medical_retro_lag": MEDICAL_RETRO_LAG,
        "cobra_test_conflicts": COBRA_TEST_CONFLICTS,
        "name_keyed_reconciliation": NAME_KEYED_RECONCILIATION,
        "id_keyed_reconciliation": ID_KEYED_RECONCILIATION,
        "coverage_reconciliation": COVERAGE_RECONCILIATION,
        "write_journal_files": WRITE_JOURNAL_FILES,
        "write_reports": WRITE_REPORTS,
        "bill_audit_stream": BILL_AUDIT_STREAM,
        "payroll_ingest_stream": PAYROLL_INGEST_STREAM,
        "medical_payroll_variance": MEDICAL_PAYROLL_VARIANCE,
        "tier_cost_split": TIER_COST_SPLIT,
    }
