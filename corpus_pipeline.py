"""From raw documents to training batches, stage by stage.

Each stage takes the documents that its predecessor kept and returns those it
keeps, with all their columns; the last one returns their batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_recon.llm.language import UNKNOWN, identify_language
from premium_recon.llm.near_duplicates import drop_near_duplicates
from premium_recon.llm.packing import pack, word_count
from premium_recon.llm.scratch import Scratch
from premium_recon.llm.tiling import drop_leaked
from premium_recon.llm.toxicity import toxicity


def with_text(docs: DataFrame) -> DataFrame:
    """The text and a struct of all other columns, whose names then can't clash with results."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably toxic, as learned from the labelled ones among them."""
    scored = toxicity(spark, with_text(docs), docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), keep_text=True)
    return scored.where("score < 0.5").select("document.*", "text").select(docs.columns)


def drop_without_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that no known language explains better than all others together."""
    found = identify_language(spark, with_text(docs), docs, keep_text=True)
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
    return kept.select("document.*", "text").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(spark, docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_leaked(spark, docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def make_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the documents to padded training batches."""
    return pack(spark, docs.select("doc_id", word_count(F.col("text")).alias("n_tokens")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_without_language),
    ("near duplicates", drop_copies),
    ("decontamination", drop_leaks),
    ("packing", make_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs, scratch = spark.read.parquet(f"{sf_dir}/documents.parquet"), Scratch(spark, "corpus")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
    return docs
