"""Connected components by repeated joins; nothing but row counts reaches the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premium_recon.llm.scratch import Scratch


def components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Alternates two steps until every component is a star: every node hands its
    larger neighbours to its smallest one, then its smaller ones. The smallest
    neighbour is an aggregate and not a list, so a hub of any size is fine.
    """
    pairs, saved = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent")), []
    while True:
        both = pairs.unionByName(pairs.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        least = both.groupBy("node").agg(F.least("node", F.min("parent")).alias("least"))
        larger = both.join(least, "node").where("parent > node").select(F.col("parent").alias("node"), F.col("least").alias("parent"))
        larger = larger.union(pairs.groupBy("node").agg(F.min("parent"))).distinct()
        least = larger.groupBy("node").agg(F.min("parent").alias("least"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array(F.struct("node", "least"), F.struct(F.col("parent").alias("node"), "least"))).alias("x")
        )
        pairs = scratch.save(smaller.select("x.node", F.col("x.least").alias("parent")).where("node <> parent").distinct(), narrow=True)
        scratch.drop(*saved)
        saved = [pairs]
        ends = pairs.select("node", F.lit(1).alias("up")).union(pairs.select("parent", F.lit(0)))
        ends = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
        if ends.where("ups > 1 or ups = 1 and least = 0").count() == 0:
            roots = pairs.select(F.col("parent").alias("node")).distinct()
            return pairs.select("node", F.col("parent").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
