"""Basket-mining queries over order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from granary.operators import baskets as B
from granary.sources.tables import Tables


def mine_orders(spark: SparkSession, base_dir: str, min_support: float = 0.01,
                min_confidence: float = 0.3) -> tuple[DataFrame, B.BasketRules]:
    """Order baskets of two or more distinct products and their mined rules."""
    basket_df = B.baskets(Tables(spark, base_dir).order_lines).cache()
    return basket_df, B.mine(basket_df, min_support, min_confidence)


def frequent_basket_itemsets(spark: SparkSession, base_dir: str, min_support: float = 0.01) -> DataFrame:
    """Product sets in at least ceil(min_support * n) multi-product baskets, with their counts."""
    return mine_orders(spark, base_dir, min_support)[1].itemsets


def basket_association_rules(spark: SparkSession, base_dir: str, min_support: float = 0.01,
                             min_confidence: float = 0.3) -> DataFrame:
    """Single-consequent rules with confidence, support and lift."""
    return mine_orders(spark, base_dir, min_support, min_confidence)[1].rules


def basket_completions(spark: SparkSession, base_dir: str, min_support: float = 0.01,
                       min_confidence: float = 0.3) -> DataFrame:
    """For each multi-product basket, rule consequents it does not contain yet."""
    basket_df, rules = mine_orders(spark, base_dir, min_support, min_confidence)
    return B.complete(rules, basket_df)
