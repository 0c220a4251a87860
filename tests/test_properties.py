"""Laws the reports must keep on the sample data."""

from __future__ import annotations

from pyspark.sql import functions as F

from premium_recon.plans import checks, medical, vision


def test_shares_add_up_to_the_billed_amount(spark, data_dir):
    root = str(data_dir / "sf0.001")
    for lines in (vision.VisionRun(spark, root).audited(), medical.MedicalRun(spark, root).audited()):
        bad = lines.where(F.col("cost").isNotNull() & (F.col("ee_cost") + F.col("er_cost") != F.col("cost")))
        assert bad.count() == 0


def test_legs_roll_up_to_the_journal(spark, data_dir):
    root = str(data_dir / "sf0.001")
    keys = ["carrier", "employer_id", "period", "account", "type"]
    legs = checks.journal_legs(spark, root).groupBy(*keys).agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
    journal = checks.journals(spark, root).where(F.col("offset") == 0).select(*keys, "amount")
    kept_legs = legs.where((F.col("carrier") == "vision") | (F.col("amount") != 0))
    assert kept_legs.exceptAll(journal).count() == 0
    assert journal.exceptAll(kept_legs).count() == 0


def test_journal_debits_minus_credits_equal_the_offset_when_in_balance(spark, data_dir):
    root = str(data_dir / "sf0.001")
    lines = vision.VisionRun(spark, root).audited()
    journal = vision.journal_from(lines)
    signed = F.when(F.col("type") == "D", F.col("amount")).otherwise(-F.col("amount"))
    net = journal.where(F.col("offset") == 0).groupBy("employer_id", "period").agg(F.sum(signed).alias("net"))
    offset = journal.where(F.col("offset") == 1).select("employer_id", "period", F.col("amount").alias("off"))
    balanced = vision.balance_check(lines).where(F.col("bill_total") == F.col("share_total"))
    joined = net.join(offset, ["employer_id", "period"]).join(balanced, ["employer_id", "period"])
    assert joined.count() > 0
    assert joined.where(F.col("net") != F.col("off")).count() == 0
