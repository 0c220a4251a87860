"""Incremental jobs: landing payroll and auditing invoice rows as they arrive.

Both jobs are Structured Streaming queries over the landing tables read as
file streams. Progress lives in a checkpoint folder and each micro-batch is
written exactly once, so stopping and restarting a job neither loses nor
repeats rows. Run them continuously, or with
``available_now=True`` to process whatever has landed and stop.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from premium_recon.functions.text import null_tokens
from premium_recon.operators.merge import repeat_rows
from premium_recon.plans import medical as med
from premium_recon.plans.cleaning import clean_deduction_rows, clean_deductions_from, clean_employees_from, clean_enrollments_from
from premium_recon.session import work_dir
from premium_recon.sources.tables import read_table

PAYROLL_COLUMNS = (
    "source_file",
    "employer_id",
    "period",
    "check_date",
    "employee_number",
    "ssn",
    "benefit_code",
    "employee_amount",
    "employer_amount",
    "payroll_total",
    "loaded_at",
)


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landing table ``name`` as a stream of newly landed files.

    The path is given as a one-name glob, which the file source accepts for
    a single file as well as for a folder of files.
    """
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{{{name}.parquet}}")


def _run(df: DataFrame, out_dir: str, checkpoint: str, available_now: bool, partition_by=()) -> None:
    writer = (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        return writer.start()


def land_payroll(
    spark: SparkSession, root: str, out_dir: str, checkpoint: str, available_now: bool = True
):
    """Append every landed deduction row, cleaned, to the payroll table at ``out_dir``.

    Each input row gives exactly one output row; repeated rows stay repeated
    and late rows are accepted at any lateness, since nothing is aggregated.
    The table is partitioned by period so later audits prune by month.
    """
    rows = stream_table(spark, root, "deductions").select(*PAYROLL_COLUMNS)
    return _run(clean_deduction_rows(rows), out_dir, checkpoint, available_now, partition_by=("period",))


# Exact extract merge on a stream.


def merge_batch(rows: DataFrame, batch_id: int, counts_dir: str, file_col: str = "source_file") -> DataFrame:
    """The rows that a batch of landed rows adds to the merged table.

    The merged table holds a row as often as
    :func:`premium_recon.operators.merge.merge_extracts` says, which is the
    product of its counts in each file. Each batch writes its counts to a
    folder of its own in ``counts_dir``; with those of earlier batches they
    tell how far the product has grown. So all batches together give the
    merged table of everything landed, in whatever order it arrived, and a
    batch that was stopped can run again under its number.
    """
    data_cols = [c for c in rows.columns if c != file_col]
    counts = rows.groupBy(*data_cols, file_col).agg(F.count("*").alias("_n")).withColumn("_row", F.xxhash64(*data_cols))
    counts.write.mode("overwrite").parquet(f"{counts_dir}/batch={batch_id}")
    schema = T.StructType([*counts.schema, T.StructField("batch", T.LongType())])
    landed = rows.sparkSession.read.schema(schema).parquet(counts_dir).where(F.col("batch") <= batch_id)
    now = landed.where(F.col("batch") == batch_id).select("_row").distinct()
    before = F.coalesce(F.sum(F.when(F.col("batch") < batch_id, F.col("_n"))), F.lit(0))
    per_file = landed.join(now, "_row", "left_semi").groupBy(*data_cols, file_col).agg(before.alias("_before"), F.sum("_n").alias("_after"))
    product = lambda n: F.coalesce(F.product(F.when(F.col(n) > 0, F.col(n))), F.lit(0)).cast("long")
    grown = per_file.groupBy(*data_cols).agg((product("_after") - product("_before")).alias("_copies"))
    return repeat_rows(grown, "_copies")


def audit_invoice_stream(
    spark: SparkSession,
    root: str,
    out_dir: str,
    checkpoint: str,
    reference_dir: str,
    available_now: bool = True,
):
    """Audit medical invoice rows as they land, appending audited lines to ``out_dir``.

    Payroll, census, master and employer names are reference tables; they are
    written once per start to a new folder under ``reference_dir`` so every
    micro-batch joins against a plain table scan instead of recomputing the
    merges. Each batch of invoice rows goes through the merge, typing and the
    same audit as the batch job, and is written to a folder of its own in
    ``out_dir``, which a repeated batch replaces. The merge keeps its counts
    in the checkpoint folder.
    """
    refs = {
        "payroll": med.medical_payroll(clean_deductions_from(read_table(spark, root, "deductions"))),
        "census": clean_enrollments_from(read_table(spark, root, "enrollments")),
        "employees": clean_employees_from(read_table(spark, root, "hr_employees")),
    }
    static = {}
    run = uuid.uuid4().hex[:12]
    for name, df in refs.items():
        path = f"{reference_dir}/{name}-{run}"
        df.write.parquet(path)
        static[name] = spark.read.parquet(path)
    names = med.employer_names(read_table(spark, root, "employers"))

    def audit_batch(landed: DataFrame, batch_id: int) -> None:
        rows = merge_batch(landed, batch_id, f"{checkpoint}/merged")
        lines = med.typed_bill_rows(null_tokens(rows), names)
        audited = med.audit_lines(lines, static["payroll"], static["census"], static["employees"])
        audited.select(*med.AUDIT_COLUMNS, "ee_gl", "er_gl").write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    writer = stream_table(spark, root, "account_bills").writeStream.foreachBatch(audit_batch).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()


def invoice_stream_reports(spark: SparkSession, out_dir: str, posting_date=None) -> dict[str, DataFrame]:
    """Footers, balance checks and journals per period from the audited rows landed so far."""
    from premium_recon.operators.ledger import audit_footers, balance_check

    lines = spark.read.parquet(out_dir)
    return {
        "footers": audit_footers(lines, med.AUDIT_COLUMNS),
        "balance_check": balance_check(lines),
        "journal": med.journal_from(lines, posting_date=posting_date),
    }


# Reports over a folder of landing tables: run to completion, return the table.


def payroll_ingest_stream(spark: SparkSession, root: str) -> DataFrame:
    """Land all deductions through the streaming job and return the cleaned payroll table."""
    base = work_dir(spark, "payroll-stream")
    land_payroll(spark, root, f"{base}/table", f"{base}/checkpoint")
    schema = clean_deduction_rows(read_table(spark, root, "deductions").select(*PAYROLL_COLUMNS)).schema
    return spark.read.schema(schema).parquet(f"{base}/table").select(*PAYROLL_COLUMNS)


def bill_audit_stream(spark: SparkSession, root: str) -> DataFrame:
    """Audit all medical invoice rows through the streaming job and return the audited lines."""
    base = work_dir(spark, "invoice-stream")
    audit_invoice_stream(spark, root, f"{base}/table", f"{base}/checkpoint", f"{base}/reference")
    return spark.read.parquet(f"{base}/table").select(*med.AUDIT_COLUMNS)
