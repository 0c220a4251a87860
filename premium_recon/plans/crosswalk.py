"""Proposals for billed names that the name crosswalk can't resolve.

Names are compared by edit distance, but never all with all. If two strings
are at most k edits apart and one is cut into k + 1 pieces, at least one piece
stands unchanged in the other, moved by k places at most. So candidates are
found by an equi-join on pieces, and only they are compared.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from premium_recon.plans.vision import VisionRun
from premium_recon.sources.tables import Tables

_SPACES = re.compile(r"\s+")


def fold_name(name: str) -> str:
    """A name without accents, case and extra white space."""
    plain = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
    return _SPACES.sub(" ", plain.upper()).strip()


@F.pandas_udf(StringType())
def folded(names: pd.Series) -> pd.Series:
    return names.map(fold_name, na_action="ignore")


def piece_bounds(length: Column, piece: Column, pieces: int) -> tuple[Column, Column]:
    """Zero-based start and length of one of the pieces that a string of some length is cut into."""
    start = F.floor(length * piece / pieces).cast("int")
    return start, (F.floor(length * (piece + 1) / pieces) - start).cast("int")


def close_names(left: DataFrame, right: DataFrame, by: str, max_distance: int) -> DataFrame:
    """(``by``, left_name, right_name, distance) for all names up to ``max_distance`` edits apart.

    Both sides have ``by`` and ``name``, each pair once.
    """
    pieces = max_distance + 1
    number = F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias("piece")
    start, size = piece_bounds(F.col("length"), F.col("piece"), pieces)
    index = right.select(by, F.col("name").alias("right_name"), F.length("name").alias("length"), number)
    index = index.select(by, "right_name", "length", "piece", F.col("right_name").substr(start + 1, size).alias("text"))
    # Every place where a piece of a name of similar length could stand.
    own = F.length("name")
    probes = left.select(by, F.col("name").alias("left_name"), F.explode(F.sequence(F.greatest(own - max_distance, F.lit(0)), own + max_distance)).alias("length"))
    probes = probes.select("*", number).select("*", start.alias("start"), size.alias("size"))
    first = F.greatest(F.col("start") - max_distance, F.lit(0))
    last = F.least(F.col("start") + max_distance, F.length("left_name") - F.col("size"))
    probes = probes.where(last >= first).select("*", F.explode(F.sequence(first, last)).alias("at"))
    probes = probes.select(by, "left_name", "length", "piece", F.col("left_name").substr(F.col("at") + 1, F.col("size")).alias("text")).distinct()
    pairs = probes.join(index, [by, "length", "piece", "text"]).select(by, "left_name", "right_name").distinct()
    distance = F.levenshtein("left_name", "right_name", max_distance)
    return pairs.withColumn("distance", distance).where(F.col("distance") >= 0)


def crosswalk_proposals(spark: SparkSession, root: str | Tables, max_distance: int = 2) -> DataFrame:
    """Employee numbers whose names are nearest to each billed name that resolves to none.

    All numbers at a name's smallest distance are proposed, if that is no more
    than ``max_distance`` edits. A name without a proposal has one row with a
    null number. Someone decides; nothing is written to the crosswalk.
    """
    run = VisionRun(spark, root)
    unresolved = run.resolved().where(F.col("employee_number").isNull() & F.col("subscriber_name").isNotNull())
    names = unresolved.groupBy("employer_id", "subscriber_name").agg(F.count(F.lit(1)).alias("lines"))
    names = names.withColumn("name", folded("subscriber_name"))
    known = run.employees().where(F.col("employee_number").isNotNull() & F.col("employee_name").isNotNull())
    known = known.select("employer_id", "employee_number", "employee_name").distinct()
    known = known.select("employer_id", "employee_number", folded("employee_name").alias("name")).distinct()

    distinct = lambda df: df.select("employer_id", "name").distinct()
    pairs = close_names(distinct(names), distinct(known), "employer_id", max_distance)
    numbers = pairs.join(known.withColumnRenamed("name", "right_name"), ["employer_id", "right_name"])
    # A number can be known by several names; its nearest one counts.
    numbers = numbers.groupBy("employer_id", F.col("left_name").alias("name"), "employee_number").agg(F.min("distance").alias("distance"))
    nearest = numbers.groupBy("employer_id", "name").agg(F.min("distance").alias("distance"))
    nearest = numbers.join(nearest, ["employer_id", "name", "distance"])
    counts = nearest.groupBy("employer_id", "name").agg(F.count(F.lit(1)).alias("proposals"))
    proposed = nearest.join(counts, ["employer_id", "name"])
    return names.join(proposed, ["employer_id", "name"], "left").select(
        "employer_id", "subscriber_name", "employee_number", F.col("distance").cast("int").alias("distance"),
        F.coalesce("proposals", F.lit(0)).cast("long").alias("proposals"), "lines",
    )
