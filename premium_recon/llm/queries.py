"""The corpus operators with production settings, each over its whole table."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premium_recon.llm.language import identify_language
from premium_recon.llm.main_text import extract_main_text
from premium_recon.llm.near_duplicates import near_duplicates
from premium_recon.llm.packing import pack, word_count
from premium_recon.llm.quality import judge_quality
from premium_recon.llm.repeats import find_runs
from premium_recon.llm.scratch import Scratch
from premium_recon.llm.tiling import leaked_passages
from premium_recon.llm.token_counts import count_tokens
from premium_recon.llm.toxicity import toxicity
from premium_recon.llm.url_rules import judge_urls
from premium_recon.llm.vector_codes import compress_vectors
from premium_recon.llm.web_archive import read_archives, write_archives
from premium_recon.session import work_dir

#: Host, start of path and verdict.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def held_out(folds: int) -> Column:
    """One fold of documents by a checksum of their id; models never learn from it. A missing id counts as an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds == 0


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    documents = table(spark, root, "documents").select("doc_id", "text", held_out(5).alias("held_out"))
    return toxicity(spark, documents, documents.where("not held_out"), table(spark, root, "labels")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    documents = table(spark, root, "documents").withColumn("held_out", held_out(5))
    return identify_language(spark, documents.select("doc_id", "text", "held_out"), documents.where("not held_out"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their runs of three words."""
    return near_duplicates(spark, table(spark, root, "documents"), width=3, percent=85).drop("text_key", "group")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold half of a benchmark item's words or more, in runs of five or more."""
    return leaked_passages(spark, table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Greedy word-piece length of each document."""
    return count_tokens(spark, table(spark, root, "documents").select("doc_id", "text"))


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page may be used, by URL_RULES."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(spark, table(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict of each document."""
    return judge_quality(spark, table(spark, root, "documents").select("doc_id", "text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of each page."""
    return extract_main_text(spark, table(spark, root, "pages").select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("long"))


def document_batches(spark: SparkSession, root: str) -> DataFrame:
    """Padded training batches of all documents, by their number of words."""
    return pack(spark, table(spark, root, "documents").select("doc_id", word_count(F.col("text")).alias("n_tokens")))


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Eight-part codes of all embeddings, with their error and that of their label."""
    codes, codebooks = compress_vectors(spark, table(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    codes = Scratch(spark, "embedding-codes").save(codes)
    labels = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    codes = codes.join(labels, F.col("label").eqNullSafe(F.col("of")))
    return codes.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def page_archive_records(spark: SparkSession, root: str) -> DataFrame:
    """How each page is stored in web archives, as read back from them."""
    folder = work_dir(spark, "web-archives")
    write_archives(table(spark, root, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), folder)
    number = lambda c: F.regexp_extract(c, "^<urn:capture:(.*)>$", 1).cast("long")
    return read_archives(spark, folder).select(
        number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type", number(F.col("refers_to")).alias("refers_to"), "problem"
    )


def run_digests(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Each document's number of runs, its longest run, and checksums of all runs and of the text without repeats."""
    found = find_runs(spark, documents.select("doc_id", "text"))
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r.length).alias("length"), r.start.alias("start"), r.period.alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    found = found.select("*", best.alias("best")).withColumn("longest", -F.col("best.length"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        F.col("longest").alias("length"),
        "best.period",
        F.expr("1000 * longest div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
