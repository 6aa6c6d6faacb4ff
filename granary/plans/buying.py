"""Buying habits: products bought by the same people, and products due to be bought again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.operators.joins import salted_pairs
from granary.operators.ranking import top_k_per_group
from granary.operators.shop import distinct_lines, distinct_orders, lines_with_orders, purchases
from granary.sources.tables import Tables

ALSO_BOUGHT_PRODUCTS_SQL = """
WITH bought AS (SELECT DISTINCT o.user_id, l.product_id FROM order_lines l JOIN shop_orders o USING (order_id)
                WHERE o.user_id IS NOT NULL AND l.product_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id),
pairs AS (SELECT a.product_id, b.product_id AS other_id, count(*) AS shared_buyers
          FROM bought a JOIN bought b ON a.user_id = b.user_id AND a.product_id <> b.product_id
          GROUP BY a.product_id, b.product_id HAVING count(*) >= 3),
scored AS (SELECT p.*, round(shared_buyers / sqrt(x.n * y.n), 9) AS strength
           FROM pairs p JOIN buyers x ON x.product_id = p.product_id JOIN buyers y ON y.product_id = p.other_id)
SELECT product_id, other_id, shared_buyers, strength,
       row_number() OVER (PARTITION BY product_id ORDER BY strength DESC, shared_buyers DESC, other_id) AS rank
FROM scored QUALIFY rank <= 10"""

PRODUCTS_DUE_AGAIN_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, order_number, days_since_prior_order FROM shop_orders),
days AS (SELECT order_id, user_id, order_number,
                sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number) AS day FROM o),
today AS (SELECT user_id, max_by(day, order_number) AS today FROM days GROUP BY user_id),
habits AS (SELECT user_id, product_id, count(*) AS orders, min(day) AS first, max(day) AS last
           FROM (SELECT DISTINCT order_id, product_id FROM order_lines) JOIN days USING (order_id)
           GROUP BY user_id, product_id HAVING count(*) >= 3)
SELECT user_id, product_id, orders, (last - first) / (orders - 1) AS mean_gap, today - last AS days_since
FROM habits JOIN today USING (user_id)
WHERE last > first AND today - last >= (last - first) / (orders - 1)"""


def also_bought(bought: DataFrame, min_shared: int = 3, k: int = 10) -> DataFrame:
    """For each product the ``k`` products with the largest share of common buyers.

    ``bought`` holds distinct (user_id, item_id). The strength is the cosine of the two sets of buyers.
    Products with fewer than ``min_shared`` buyers can't be in a result and are left out before pairs are
    formed; a user with very many products has them paired by several tasks.
    """
    bought = bought.where("user_id IS NOT NULL AND item_id IS NOT NULL")
    buyers = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_shared)
    pairs = (salted_pairs(bought.join(buyers, "item_id", "left_semi"), "user_id", "item_id")
             .groupBy("item_id_a", "item_id_b").agg(F.count(F.lit(1)).alias("shared_buyers"))
             .where(F.col("shared_buyers") >= min_shared))
    scored = (pairs.join(buyers.select(F.col("item_id").alias("item_id_a"), F.col("n").alias("_a")), "item_id_a")
              .join(buyers.select(F.col("item_id").alias("item_id_b"), F.col("n").alias("_b")), "item_id_b")
              .withColumn("strength", F.round(F.col("shared_buyers") / F.sqrt(F.col("_a") * F.col("_b")), 9)))
    sides = F.array(F.struct(F.col("item_id_a").alias("product_id"), F.col("item_id_b").alias("other_id")),
                    F.struct(F.col("item_id_b").alias("product_id"), F.col("item_id_a").alias("other_id")))
    both = scored.select(F.inline(sides), "shared_buyers", "strength")
    ranked = top_k_per_group(both, "product_id", [F.col("strength").desc(), F.col("shared_buyers").desc(), F.col("other_id")], k)
    return ranked.select("product_id", "other_id", "shared_buyers", "strength", F.col("rank").cast("int"))


def also_bought_products(spark: SparkSession, base_dir: str, min_shared: int = 3) -> DataFrame:
    """The ten products that each product's buyers most typically buy as well, for product pages."""
    t = Tables(spark, base_dir)
    return also_bought(purchases(t.order_lines, t.shop_orders), min_shared)


def due_again(orders: DataFrame, lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Products that a user has not bought for at least their own mean gap between two purchases.

    Days count from a user's first order; today is the day of the user's last one.
    """
    so_far = Window.partitionBy("user_id").orderBy("order_number").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    day = F.sum(F.coalesce(F.col("days_since_prior_order").cast("double"), F.lit(0.0))).over(so_far)
    days = distinct_orders(orders).select("order_id", "user_id", "order_number", day.alias("day"))
    today = days.groupBy("user_id").agg(F.max_by("day", "order_number").alias("today"))
    habits = (lines_with_orders(distinct_lines(lines).select("order_id", "product_id"), days, ("user_id", "day"))
              .groupBy("user_id", "product_id")
              .agg(F.count(F.lit(1)).alias("orders"), F.min("day").alias("first"), F.max("day").alias("last"))
              .where((F.col("orders") >= min_orders) & (F.col("last") > F.col("first"))))
    return (habits.join(today, "user_id")
            .select("user_id", "product_id", "orders", ((F.col("last") - F.col("first")) / (F.col("orders") - 1)).alias("mean_gap"),
                    (F.col("today") - F.col("last")).alias("days_since"))
            .where(F.col("days_since") >= F.col("mean_gap")))


def products_due_again(spark: SparkSession, base_dir: str, min_orders: int = 3) -> DataFrame:
    """The products that each user is due to buy again, for reminders."""
    t = Tables(spark, base_dir)
    return due_again(t.shop_orders, t.order_lines, min_orders)
