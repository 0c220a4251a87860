"""Streaming jobs: files landing in several rounds, with stops in between."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from oracle import spark_rows
from premium_recon.operators.merge import merge_extracts
from premium_recon.plans import medical
from premium_recon.sources.tables import TABLES, read_table
from premium_recon.streaming import ingest


def _landing_copy(spark, source: str, root: str, streamed: str, first_part):
    """Copy the tables to ``root``; ``streamed`` gets only rows matching ``first_part``."""
    for name in TABLES:
        df = read_table(spark, source, name)
        if name == streamed:
            df.where(first_part).write.parquet(f"{root}/{name}.parquet")
        else:
            df.write.parquet(f"{root}/{name}.parquet")


def _land_rest(spark, source: str, root: str, streamed: str, first_part):
    read_table(spark, source, streamed).where(~first_part).write.mode("append").parquet(f"{root}/{streamed}.parquet")


def test_payroll_landing_survives_restarts(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.001")
    root, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "payroll"), str(tmp_path / "ckpt")
    early = F.col("period") < F.lit("2024-01-01").cast("date")
    _landing_copy(spark, source, root, "deductions", early)
    ingest.land_payroll(spark, root, out, ckpt)
    _land_rest(spark, source, root, "deductions", early)
    ingest.land_payroll(spark, root, out, ckpt)
    ingest.land_payroll(spark, root, out, ckpt)
    got = spark.read.parquet(out).select(*ingest.PAYROLL_COLUMNS)
    want = ingest.clean_deduction_rows(read_table(spark, source, "deductions").select(*ingest.PAYROLL_COLUMNS))
    assert Counter(spark_rows(got)[1]) == Counter(spark_rows(want)[1])


def test_invoice_stream_equals_batch_audit_whatever_the_arrival_order(spark, data_dir, tmp_path):
    source = str(data_dir / "odd")
    root = str(tmp_path / "landing")
    base = tmp_path / "run"
    half = F.xxhash64("source_file") % 2 == 0
    _landing_copy(spark, source, root, "account_bills", half)
    args = (f"{base}/table", f"{base}/checkpoint", f"{base}/reference")
    ingest.audit_invoice_stream(spark, root, *args)
    _land_rest(spark, source, root, "account_bills", half)
    ingest.audit_invoice_stream(spark, root, *args)
    got = spark.read.parquet(f"{base}/table").select(*medical.AUDIT_COLUMNS)
    want = medical.MedicalRun(spark, source).audited().select(*medical.AUDIT_COLUMNS)
    assert Counter(spark_rows(got)[1]) == Counter(spark_rows(want)[1])
    reports = ingest.invoice_stream_reports(spark, f"{base}/table")
    batch_journal = medical.journal_from(medical.MedicalRun(spark, source).audited())
    assert Counter(spark_rows(reports["journal"])[1]) == Counter(spark_rows(batch_journal)[1])
    assert reports["balance_check"].count() == reports["footers"].count()


def test_a_batch_stopped_halfway_neither_loses_nor_repeats_rows(spark, tmp_path):
    schema = "source_file string, k string, v int"
    batches = [
        [("f1", "a", 1), ("f1", "a", 1), ("f2", "b", None)],
        [("f2", "a", 1), ("f2", "a", 1), ("f1", None, None), ("f2", "b", None)],
        [("f3", "a", 1), ("f2", "a", 1), ("f1", "c", 3)],
    ]
    got = Counter()
    for i, rows in enumerate(batches):
        landed = spark.createDataFrame(rows, schema)
        # The first try gets as far as its counts; the batch then runs again.
        ingest.merge_batch(landed, i, f"{tmp_path}/counts")
        again = ingest.merge_batch(landed, i, f"{tmp_path}/counts")
        assert "Python" not in again._jdf.queryExecution().toString() and "Pandas" not in again._jdf.queryExecution().toString()
        got += Counter(map(tuple, again.collect()))
        everything = spark.createDataFrame([row for part in batches[: i + 1] for row in part], schema)
        assert got == Counter(map(tuple, merge_extracts(everything).collect()))
