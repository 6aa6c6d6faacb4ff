"""Connected components of a graph of links, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) of every linked node; a component is named by its smallest node.

    Alternates two steps until every node links to the smallest one of its component alone: nodes hand
    their larger, then their smaller neighbours to the smallest one they know. Links only ever move, so
    their number never grows, and a few rounds are enough for a component of any size. Each round is
    checkpointed.
    """
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high > low").distinct()
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
        larger = (both.where("other > node").join(least, "node")
                      .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        edges = (larger.join(least, "high")
                       .select(F.explode(F.array(F.struct("high", F.col("least").alias("low")),
                                                 F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
                       .select("e.*").where("high > low").distinct().checkpoint())
        ends = edges.select(F.explode(F.array(F.struct(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                              F.struct(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))))
                            .alias("e")).select("e.*")
        if ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty():
            return edges.select("high", "low").union(edges.select("low", "low").distinct()).toDF("node", "component")
