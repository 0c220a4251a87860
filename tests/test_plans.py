"""Plan shape: no Python in batch reports, no pairwise joins, pruned and filtered scans."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from premium_recon.operators.joins import spread_join
from premium_recon.plans import checks, life, medical, vision


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "report",
    [vision.name_keyed_bill_audit, medical.id_keyed_bill_audit, life.coverage_audit,
     vision.name_keyed_journal, checks.tier_changes, checks.enrolled_not_billed],
)
def test_no_python_and_no_pairwise_join(spark, data_dir, report):
    plan = _plan(report(spark, str(data_dir / "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(checks.late_payroll_rows(spark, str(data_dir / "sf0.001")))
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("ssn" not in s and "check_date" not in s for s in schemas)


def test_code_filter_runs_before_the_merge(spark, data_dir):
    """The benefit-code filter sits directly on the payroll scan, below the file merge."""
    plan = _plan(vision.payroll_variance(spark, str(data_dir / "sf0.001")))
    lines = plan.splitlines()
    filter_ids = []
    for i, line in enumerate(lines):
        if line.startswith("(") and line.split(")")[1].strip() == "Filter":
            condition = next((x for x in lines[i + 1:i + 4] if x.startswith("Condition")), "")
            if "VIS01" in condition:
                filter_ids.append(line.split(")")[0] + ")")
    assert filter_ids
    tree = [line for line in lines if "+- " in line or line.startswith("AdaptiveSparkPlan")]
    for fid in filter_ids:
        at = next(i for i, line in enumerate(tree) if f"Filter {fid}" in line)
        assert "Scan parquet" in tree[at + 1]


@pytest.mark.parametrize(
    ("report", "code"), [(vision.name_keyed_bill_audit, "VIS01"), (medical.id_keyed_bill_audit, "MED02"), (life.coverage_audit, "LIFL1")]
)
def test_parquet_gets_the_benefit_codes(spark, data_dir, report, code):
    """Row groups without the carrier's codes can be skipped."""
    pushed = [line for line in _plan(report(spark, str(data_dir / "sf0.001"))).splitlines() if line.startswith("PushedFilters")]
    assert any("benefit_code" in line and code in line for line in pushed)


def test_one_large_key_is_joined_by_several_tasks(spark):
    rows = spark.range(10_000).selectExpr("1 as employer_id", "id as member")
    months = spark.createDataFrame([(1, "may"), (1, "june"), (2, "may")], "employer_id int, month string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = spread_join(rows, months, "employer_id").withColumn("task", F.spark_partition_id())
        tasks = [r[1] for r in joined.groupBy("task").count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(tasks) == 20_000 and len(tasks) >= 4 and max(tasks) < 10_000
