"""Rating-based queries: user-based collaborative filtering and rating reports.

Each query takes a SparkSession and the folder holding the tables, and
returns a DataFrame. The ``*_SQL`` constants state the same results in plain
SQL over the tables (registered as views under their own names); the tests
run them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.functions.keys import split_side, utc_instant
from granary.operators import user_cf
from granary.operators.history import with_past
from granary.operators.metrics import ranked_list_hits
from granary.operators.ranking import first_n
from granary.operators.ratings import clean_ratings
from granary.operators.shop import purchases
from granary.sources.tables import Tables

# --- shared SQL building blocks -------------------------------------------

CLEAN_RATINGS_CTE = """
clean AS (
  SELECT user_id, item_id, rating FROM (
    SELECT user_id, item_id, CAST(rating AS DOUBLE) AS rating,
           row_number() OVER (PARTITION BY user_id, item_id
                              ORDER BY rated_at DESC, rating DESC) AS rn
    FROM ratings WHERE rating IS NOT NULL AND rating >= 0.5 AND rating <= 5.0) t
  WHERE rn = 1)"""

NORMS_CTE = """
norms AS (SELECT user_id, sqrt(sum(rating * rating)) AS norm, count(*) AS n_items
          FROM clean GROUP BY user_id)"""

SIMS_CTE = """
sims AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared,
         sum(a.rating * b.rating) / (na.norm * nb.norm) AS similarity
  FROM clean a JOIN clean b ON a.item_id = b.item_id AND a.user_id < b.user_id
  JOIN norms na ON na.user_id = a.user_id JOIN norms nb ON nb.user_id = b.user_id
  GROUP BY a.user_id, b.user_id, na.norm, nb.norm)"""

NEIGHBOURS_CTE = """
nbrs AS (
  SELECT user_id, neighbour_id, similarity, CAST(rk AS INTEGER) AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
                                 ORDER BY round(similarity, 12) DESC, neighbour_id) AS rk
    FROM (SELECT user_a AS user_id, user_b AS neighbour_id, similarity FROM sims
          UNION ALL
          SELECT user_b, user_a, similarity FROM sims) both_ways) t
  WHERE rk <= 10)"""

UNSEEN_CTE = """
unseen AS (
  SELECT n.user_id, n.neighbour_id, r.item_id, r.rating AS neighbour_rating, n.similarity
  FROM nbrs n JOIN clean r ON r.user_id = n.neighbour_id
  WHERE NOT EXISTS (SELECT 1 FROM clean o WHERE o.user_id = n.user_id AND o.item_id = r.item_id))"""

CANDIDATES_CTE = """
cand AS (SELECT user_id, item_id, sum(similarity * neighbour_rating) AS score
         FROM unseen GROUP BY user_id, item_id)"""

_CF_WITH = "WITH " + ",".join([CLEAN_RATINGS_CTE, NORMS_CTE, SIMS_CTE, NEIGHBOURS_CTE,
                               UNSEEN_CTE, CANDIDATES_CTE])

USER_CF_RECOMMENDATIONS_SQL = _CF_WITH + """
SELECT user_id, item_id, score, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item_id) AS rk
  FROM cand) t
WHERE rk <= 10"""

USER_RATING_NORMS_SQL = "WITH " + CLEAN_RATINGS_CTE + "," + NORMS_CTE + """
SELECT user_id, norm, n_items FROM norms"""

USER_COSINE_SIMILARITY_SQL = "WITH " + ",".join([CLEAN_RATINGS_CTE, NORMS_CTE, SIMS_CTE]) + """
SELECT user_a, user_b, shared, similarity FROM sims"""

USER_TOP_NEIGHBOURS_SQL = "WITH " + ",".join([CLEAN_RATINGS_CTE, NORMS_CTE, SIMS_CTE, NEIGHBOURS_CTE]) + """
SELECT user_id, neighbour_id, similarity, rank FROM nbrs"""

UNSEEN_NEIGHBOUR_ITEMS_SQL = _CF_WITH + """
SELECT user_id, neighbour_id, item_id, neighbour_rating FROM unseen"""

USER_CF_NEIGHBOUR_SCORES_SQL = _CF_WITH + """
SELECT user_id, neighbour_id, item_id, similarity * neighbour_rating AS score FROM unseen"""

PURCHASES_CTE = """
bought AS (SELECT DISTINCT o.user_id, l.product_id AS item_id
           FROM order_lines l JOIN shop_orders o ON o.order_id = l.order_id)"""

NEXT_ITEMS_PER_USER_SQL = _CF_WITH + "," + PURCHASES_CTE + """
SELECT user_id, item_id, score, CAST(rk AS INTEGER) AS rank FROM (
  SELECT c.*, row_number() OVER (PARTITION BY c.user_id ORDER BY round(c.score, 12) DESC, c.item_id) AS rk
  FROM cand c
  WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.user_id = c.user_id AND b.item_id = c.item_id)) t
WHERE rk <= 10"""

RATED_PURCHASES_SQL = "WITH " + CLEAN_RATINGS_CTE + "," + PURCHASES_CTE + """
SELECT c.user_id, c.item_id, c.rating, b.user_id IS NOT NULL AS bought
FROM clean c LEFT JOIN bought b ON b.user_id = c.user_id AND b.item_id = c.item_id"""

DISTINCT_RATED_PAIRS_SQL = "SELECT DISTINCT user_id, item_id FROM ratings"

USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n, sum(CAST(rating AS DOUBLE)) AS total,
       sum(CAST(rating AS DOUBLE)) / count(*) AS mean
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id"""

USER_ITEM_CONCAT_SQL = """
SELECT user_id,
       string_agg(CAST(item_id AS VARCHAR), '.' ORDER BY rated_at, item_id, rating NULLS FIRST) AS items,
       count(*) AS n
FROM ratings GROUP BY user_id"""

LATEST_RATINGS_TOP_N_SQL = """
SELECT user_id, item_id, rating, rated_at, CAST(pos AS INTEGER) AS pos FROM (
  SELECT *, row_number() OVER (ORDER BY rated_at DESC, user_id, item_id, rating DESC NULLS LAST) AS pos
  FROM ratings) t
WHERE pos <= 1000"""

RATINGS_TIME_SPLIT_SQL = """
SELECT user_id, item_id, rating, rated_at,
       CASE WHEN rated_at < TIMESTAMPTZ '2026-05-01 00:00:00+00' THEN 'train' ELSE 'test' END AS side
FROM ratings"""


_CUTOFF = "TIMESTAMPTZ '2026-05-01 00:00:00+00'"
_LATER_CTE = CLEAN_RATINGS_CTE.replace("clean AS", "later AS").replace("ratings WHERE", f"ratings WHERE rated_at >= {_CUTOFF} AND")

RECOMMENDATION_BACKTEST_SQL = _CF_WITH.replace("ratings WHERE", f"ratings WHERE rated_at < {_CUTOFF} AND") + "," + _LATER_CTE + """,
best AS (SELECT user_id, item_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item_id) AS rk FROM cand) t WHERE rk <= 10),
liked AS (SELECT user_id, item_id FROM later l WHERE user_id IN (SELECT user_id FROM clean)
          AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.user_id = l.user_id AND c.item_id = l.item_id)),
given AS (SELECT user_id, count(*) AS recommended FROM best GROUP BY user_id),
total AS (SELECT user_id, count(*) AS relevant, count(b.item_id) AS hits
          FROM liked LEFT JOIN best b USING (user_id, item_id) GROUP BY user_id)
SELECT user_id, coalesce(recommended, 0) AS recommended, relevant, hits,
       hits / recommended AS precision, hits / relevant AS recall
FROM total LEFT JOIN given USING (user_id)"""


# --- queries ---------------------------------------------------------------

def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_ratings(Tables(spark, base_dir).ratings)


def user_cf_recommendations(spark: SparkSession, base_dir: str, k: int = 10, n: int = 10) -> DataFrame:
    """Top n unrated items per user by summed, similarity-weighted ratings of the k nearest users."""
    return user_cf.recommend(_clean(spark, base_dir), k=k, n=n)


def recommendation_backtest(spark: SparkSession, base_dir: str, cutoff: str = "2026-05-01 00:00:00") -> DataFrame:
    """How many of the items recommended from ratings before the UTC cutoff each user went on to rate."""
    ratings, before = Tables(spark, base_dir).ratings, F.col("rated_at") < utc_instant(cutoff)
    past, later = (clean_ratings(ratings.where(side)).select("user_id", "item_id", "rating") for side in (before, ~before))
    new = later.join(past, ["user_id", "item_id"], "left_anti").join(past.select("user_id").distinct(), "user_id", "left_semi")
    return ranked_list_hits(user_cf.recommend(past, k=10, n=10), new)


def user_rating_norms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Euclidean norm and item count of each user's cleaned ratings."""
    return user_cf.user_norms(_clean(spark, base_dir))


def user_cosine_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cosine similarity of every user pair that rated a common item."""
    return user_cf.user_cosine(_clean(spark, base_dir))


def user_top_neighbours(spark: SparkSession, base_dir: str, k: int = 10,
                        symmetric: bool = True) -> DataFrame:
    """Each user's k most similar users, ranked."""
    return user_cf.nearest_users(_clean(spark, base_dir), k, symmetric)


def _unseen(spark: SparkSession, base_dir: str, k: int, symmetric: bool) -> DataFrame:
    clean = _clean(spark, base_dir)
    vectors = user_cf.rating_vectors(clean)
    neighbours = user_cf.nearest_users(clean, k, symmetric, vectors)
    return user_cf.unseen_neighbour_items(neighbours, clean, vectors)


def unseen_neighbour_items(spark: SparkSession, base_dir: str, k: int = 10,
                           symmetric: bool = True) -> DataFrame:
    """Items a user's top neighbours rated that the user has not."""
    return _unseen(spark, base_dir, k, symmetric).select(
        "user_id", "neighbour_id", "item_id", "neighbour_rating")


def user_cf_neighbour_scores(spark: SparkSession, base_dir: str, k: int = 10,
                             symmetric: bool = True) -> DataFrame:
    """Similarity-weighted rating contributions, one row per user, neighbour and unseen item."""
    return user_cf.neighbour_scores(_unseen(spark, base_dir, k, symmetric))


def next_items_per_user(spark: SparkSession, base_dir: str, k: int = 10, n: int = 10) -> DataFrame:
    """User-CF recommendations that leave out products the user already bought."""
    t = Tables(spark, base_dir)
    bought = purchases(t.order_lines, t.shop_orders)
    return user_cf.recommend(clean_ratings(t.ratings), k=k, n=n, exclude=bought)


def rated_purchases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned ratings flagged with whether the user bought the rated product."""
    t = Tables(spark, base_dir)
    bought = purchases(t.order_lines, t.shop_orders).withColumn("bought", F.lit(True))
    return (clean_ratings(t.ratings).select("user_id", "item_id", "rating")
            .join(bought, ["user_id", "item_id"], "left")
            .select("user_id", "item_id", "rating", F.coalesce("bought", F.lit(False)).alias("bought")))


def distinct_rated_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (user_id, item_id) pairs present in ratings."""
    return Tables(spark, base_dir).ratings.select("user_id", "item_id").distinct()


def user_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum and mean of each user's non-null ratings, as recorded."""
    r = Tables(spark, base_dir).ratings.where(F.col("rating").isNotNull())
    return (r.groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total"))
             .withColumn("mean", F.col("total") / F.col("n")))


def user_item_concat(spark: SparkSession, base_dir: str, excluded_user: int | None = None,
                     sep: str = ".") -> DataFrame:
    """Each user's rated item ids in time order as one ``sep``-joined string, with its length."""
    r = Tables(spark, base_dir).ratings
    if excluded_user is not None:
        r = r.where(F.col("user_id") != F.lit(excluded_user))
    entry = F.struct(F.col("rated_at"), F.col("item_id"), F.col("rating").isNotNull().alias("has"),
                     F.col("rating"))
    grouped = r.groupBy("user_id").agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    return grouped.select(
        "user_id",
        F.array_join(F.transform("_e", lambda e: e["item_id"].cast("string")), sep).alias("items"),
        F.size("_e").cast("long").alias("n"))


def latest_ratings_top_n(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """The n most recent rating rows in a total order, numbered by ``pos``."""
    r = Tables(spark, base_dir).ratings
    order = [F.col("rated_at").desc(), F.col("user_id"), F.col("item_id"),
             F.col("rating").desc_nulls_last()]
    out = first_n(r, n, order)
    return out.select("user_id", "item_id", "rating", "rated_at", F.col("pos").cast("int"))


def ratings_time_split(spark: SparkSession, base_dir: str,
                       cutoff: str = "2026-05-01 00:00:00") -> DataFrame:
    """Every rating row tagged 'train' (before the UTC cutoff) or 'test' (at or after it)."""
    r = Tables(spark, base_dir).ratings
    return r.withColumn("side", F.when(F.col("rated_at") < utc_instant(cutoff), "train")
                                 .otherwise("test"))


def ratings_random_split(spark: SparkSession, base_dir: str, weights=(0.8, 0.2),
                         seed: int = 42) -> DataFrame:
    """Every rating row with ``part``: the weighted part picked by a seeded hash of the row's key.

    The key is (user_id, item_id, rated_at), so the same seed always puts a
    rating in the same part, whatever the layout of the input.
    """
    r = Tables(spark, base_dir).ratings
    return r.withColumn("part", split_side(seed, list(weights), "user_id", "item_id", "rated_at"))


def item_rater_counts_approx(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of the distinct raters of every item (relative error ``rsd``)."""
    r = Tables(spark, base_dir).ratings.where(F.col("rating").isNotNull())
    return (r.groupBy("item_id")
             .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("raters")))


RATING_HISTORY_FEATURES_SQL = """
WITH r AS (SELECT user_id, item_id, rated_at, max(rating) AS rating FROM ratings WHERE rating BETWEEN 0.5 AND 5.0 GROUP BY ALL)
SELECT user_id, item_id, rated_at, rating,
       count(*) OVER u AS user_ratings, avg(rating) OVER u AS user_mean,
       count(*) OVER i AS item_ratings, avg(rating) OVER i AS item_mean,
       lag(rating) OVER (PARTITION BY user_id, item_id ORDER BY rated_at) AS last_rating
FROM r WINDOW
  u AS (PARTITION BY user_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
  i AS (PARTITION BY item_id ORDER BY epoch_us(rated_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def rating_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating with only what was known of its user and its item before that instant.

    Such rows train a ranking model without letting it see the future.
    """
    ratings = Tables(spark, base_dir).ratings.where(F.col("rating").between(0.5, 5.0))
    kept = ratings.groupBy("user_id", "item_id", "rated_at").agg(F.max("rating").alias("rating"))
    again = Window.partitionBy("user_id", "item_id").orderBy("rated_at")
    rows = kept.withColumn("last_rating", F.lag("rating").over(again))
    rows = with_past(with_past(rows, "user_id", "user"), "item_id", "item")
    return rows.select("user_id", "item_id", "rated_at", "rating", "user_ratings", "user_mean",
                       "item_ratings", "item_mean", "last_rating")
