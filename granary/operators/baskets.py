"""Frequent product sets, association rules and basket completion with FP-growth.

Spark's FP-growth is the parallel variant: items are ranked by frequency,
each basket is cut into conditional sub-baskets keyed by item, and every item
group grows its own FP-tree, so a product found in half of all baskets does
not force all baskets through one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def baskets(lines: DataFrame, basket: str = "order_id", item: str = "product_id",
            min_items: int = 2) -> DataFrame:
    """One row per basket: its distinct items ascending; baskets under ``min_items`` dropped."""
    grouped = lines.groupBy(basket).agg(F.array_sort(F.collect_set(item)).alias("items"))
    return grouped.where(F.size("items") >= min_items)


@dataclass
class BasketRules:
    model: FPGrowthModel
    itemsets: DataFrame
    rules: DataFrame


def mine(basket_df: DataFrame, min_support: float = 0.01, min_confidence: float = 0.3) -> BasketRules:
    """Frequent itemsets (in at least ceil(min_support * n) baskets) and single-consequent rules."""
    model = FPGrowth(itemsCol="items", minSupport=min_support,
                     minConfidence=min_confidence).fit(basket_df)
    itemsets = model.freqItemsets.select(F.array_sort("items").alias("items"),
                                         F.col("freq").cast("long").alias("freq"))
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        "confidence", "support", "lift")
    return BasketRules(model, itemsets, rules)


def complete(result: BasketRules, basket_df: DataFrame, basket: str = "order_id") -> DataFrame:
    """Per basket, the ascending consequents of applicable rules not already in it; empty ones dropped.

    Every rule is filed under the rarest product of its antecedent. A basket looks up only the rules of
    its own products and then checks the whole antecedent, so rules of products that it lacks are never
    tested, and the rules stay a distributed table.
    """
    # Rules with the same antecedent are tested once.
    sides = result.rules.groupBy("antecedent").agg(F.collect_set("consequent").alias("consequents"))
    counts = basket_df.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    filed = (sides.withColumn("item", F.explode("antecedent")).join(counts, "item")
                  .groupBy("antecedent").agg(F.min_by("item", F.struct("n", "item")).alias("item"),
                                             F.first("consequents").alias("consequents")))
    held = basket_df.select(basket, "items", F.explode("items").alias("item"))
    applied = held.join(filed, "item").where(F.size(F.array_except("antecedent", "items")) == 0)
    new = applied.select(basket, F.explode(F.array_except("consequents", "items")).alias("item"))
    return new.groupBy(basket).agg(F.array_sort(F.collect_set("item")).alias("prediction"))
