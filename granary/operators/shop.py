"""Order and order-line preparation shared by the basket, reorder and report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id (exported copies of an order are identical)."""
    return orders.dropDuplicates(["order_id"])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (order_id, product_id) (repeated lines are identical copies)."""
    return lines.dropDuplicates(["order_id", "product_id"])


def lines_with_orders(lines: DataFrame, orders: DataFrame,
                      order_cols=("user_id", "eval_set", "order_number")) -> DataFrame:
    """Lines joined to their orders on order_id; lines of unknown orders drop out."""
    return lines.join(orders.select("order_id", *order_cols), "order_id")



def prior_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Deduplicated lines of 'prior' orders with user_id and order_number.

    The eval_set filter is applied to the orders before the join, so it is
    pushed into the orders scan.
    """
    priors = distinct_orders(orders).where(F.col("eval_set") == "prior")
    return lines_with_orders(distinct_lines(lines), priors, ("user_id", "order_number"))


def purchases(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct (user_id, item_id) pairs the user bought, over all eval sets."""
    bought = lines.select("order_id", F.col("product_id").alias("item_id")).join(
        distinct_orders(orders).select("order_id", "user_id"), "order_id")
    return bought.select("user_id", "item_id").distinct()
