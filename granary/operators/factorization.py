"""Matrix factorization of ratings with Spark's blocked ALS.

ALS partitions users and items into blocks and ships factor blocks between
them, so neither side is ever collected; ``recommendForAll*`` scores users
against item blocks the same way. It takes ids that fit in an int only; where some don't, ``int_ids`` numbers
them, and the functions here take its tables as ``ids`` to give results under the ids of the ratings.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.operators.tfidf import frequency_index
from granary.session import scratch_path

SEED = 42


def als(rank: int = 10, max_iter: int = 5, reg: float = 0.01, implicit: bool = False,
        user: str = "user_id", item: str = "item_id", rating: str = "rating", seed: int = SEED) -> ALS:
    """An ALS estimator that drops cold-start rows when scoring."""
    return ALS(rank=rank, maxIter=max_iter, regParam=reg, implicitPrefs=implicit, userCol=user,
               itemCol=item, ratingCol=rating, coldStartStrategy="drop", seed=seed)


def int_ids(ratings: DataFrame, columns: tuple[str, ...] = ("user_id", "item_id")) -> dict[str, DataFrame]:
    """For each id column with an id that doesn't fit in an int, a stored table (id, number) of its ids."""
    spark, tables = ratings.sparkSession, {}
    ends = ratings.agg(*[end(c) for c in columns for end in (F.min, F.max)]).first()
    for column, low, high in zip(columns, ends[::2], ends[1::2], strict=True):
        if low is not None and not -2**31 <= low <= high < 2**31:
            path = scratch_path(spark, "int-ids")
            frequency_index(ratings, column, "number").select(F.col(column).alias("id"), "number").write.parquet(path)
            tables[column] = spark.read.parquet(path)
    return tables


def numbered(rows: DataFrame, ids: dict[str, DataFrame]) -> DataFrame:
    """``rows`` with numbers in place of the ids that have them."""
    for column, table in ids.items():
        rows = rows.join(table.toDF(column, "_number"), column).withColumn(column, F.col("_number")).drop("_number")
    return rows


def own_ids(rows: DataFrame, column: str, table: DataFrame | None) -> DataFrame:
    """``rows`` with the ids of the ratings in place of their numbers in ``column``."""
    if table is None:
        return rows
    return rows.join(table.toDF("_id", column), column).withColumn(column, F.col("_id")).drop("_id")


def _recommended(recs: DataFrame, key: str, other: str, ids: dict[str, DataFrame] | None) -> DataFrame:
    """Recommendations with the ids of the ratings."""
    ids = ids or {}
    if other in ids:
        each = recs.select(key, F.explode("recommendations").alias("r")).select(key, f"r.{other}", "r.rating")
        best_first = F.array_sort(F.collect_list(F.struct((-F.col("rating")).alias("neg"), other, "rating")))
        recs = own_ids(each, other, ids[other]).groupBy(key).agg(best_first.alias("recommendations"))
    return own_ids(recs, key, ids.get(key))


def factor_tables(model: ALSModel, ids: dict[str, DataFrame] | None = None) -> DataFrame:
    """User and item factors as (side, id, features)."""
    ids = ids or {}
    users, items = (own_ids(factors, "id", ids.get(column)).select(
        F.lit(side).alias("side"), F.col("id").cast("long").alias("id"), "features")
        for side, column, factors in (("user", "user_id", model.userFactors), ("item", "item_id", model.itemFactors)))
    return users.unionByName(items)


def top_items(model: ALSModel, n: int = 10, users: DataFrame | None = None, ids: dict[str, DataFrame] | None = None) -> DataFrame:
    """user_id and its n best items as array<struct<item_id bigint, rating float>>, best first."""
    recs = model.recommendForAllUsers(n) if users is None else model.recommendForUserSubset(users, n)
    recs = _recommended(recs, "user_id", "item_id", ids)
    typed = F.transform("recommendations", lambda r: F.struct(r["item_id"].cast("long").alias("item_id"),
                                                              r["rating"].alias("rating")))
    return recs.select(F.col("user_id").cast("long").alias("user_id"), typed.alias("recommendations"))


def top_users(model: ALSModel, n: int = 10, ids: dict[str, DataFrame] | None = None) -> DataFrame:
    """(item_id, user_id, prediction, rank): each item's n best users, ties to the smaller user id."""
    recs = _recommended(model.recommendForAllItems(n), "item_id", "user_id", ids)
    ordered = F.array_sort(F.transform("recommendations", lambda r: F.struct(
        (-r["rating"]).alias("neg"), r["user_id"].cast("long").alias("user_id"), r["rating"].alias("rating"))))
    exploded = recs.select(F.col("item_id").cast("long").alias("item_id"),
                           F.posexplode(ordered).alias("pos", "r"))
    return exploded.select("item_id", F.col("r.user_id").alias("user_id"),
                           F.col("r.rating").alias("prediction"), (F.col("pos") + 1).cast("int").alias("rank"))


def recommendation_text(top: DataFrame, decimals: int = 4) -> DataFrame:
    """Each user's recommendations as one ``item:score,item:score,`` text, best first."""
    pieces = F.transform("recommendations", lambda r: F.concat(
        r["item_id"].cast("string"), F.lit(":"), F.format_number(r["rating"], decimals), F.lit(",")))
    return top.select("user_id", F.array_join(pieces, "").alias("items"))
