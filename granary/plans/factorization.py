"""Matrix-factorization queries over cleaned ratings (explicit and implicit feedback)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.keys import hash_fraction, utc_instant
from granary.operators import factorization as fx
from granary.operators.metrics import regression_metrics
from granary.operators.ratings import clean_ratings, parse_rating_lines
from granary.operators.tfidf import frequency_index
from granary.sources.tables import Tables

SEED = 42


@dataclass
class AlsFit:
    model: ALSModel
    train: DataFrame
    test: DataFrame | None = None
    extra: dict = field(default_factory=dict)
    #: The numbers that stand for ids too large for the model, by column.
    ids: dict[str, DataFrame] = field(default_factory=dict)


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_ratings(Tables(spark, base_dir).ratings).select("user_id", "item_id", "rating")


def fit_explicit(spark: SparkSession, base_dir: str, holdout: float | None = 0.2,
                 rank: int = 10, max_iter: int = 5, reg: float = 0.01) -> AlsFit:
    """Explicit ALS on the cleaned ratings of the table."""
    return fit_ratings(_clean(spark, base_dir), holdout, rank, max_iter, reg)


def fit_ratings(data: DataFrame, holdout: float | None = 0.2, rank: int = 10, max_iter: int = 5, reg: float = 0.01) -> AlsFit:
    """Explicit ALS on cleaned ratings; with ``holdout`` a seeded hash of (user, item) splits off a test side."""
    if holdout:
        frac = hash_fraction(SEED, "user_id", "item_id")
        train, test = data.where(frac < 1 - holdout), data.where(frac >= 1 - holdout)
    else:
        train, test = data, None
    ids = fx.int_ids(data)
    train = fx.numbered(train, ids).cache()
    model = fx.als(rank, max_iter, reg).fit(train)
    return AlsFit(model, train, None if test is None else fx.numbered(test, ids), ids=ids)


def holdout_rmse(fit: AlsFit) -> float:
    """RMSE on the test side; pairs whose user or item was not trained on are dropped."""
    return regression_metrics(fit.model.transform(fit.test), "rating", "prediction").first().rmse


def als_explicit_ratings(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Each user's n best items (from training items) under explicit ALS on an 80/20 split."""
    fit = fit_explicit(spark, base_dir)
    return fx.top_items(fit.model, n, ids=fit.ids)


RATING_FILE_IMPORT_SQL = """
WITH p AS (SELECT *, regexp_extract(line, '^([0-9]+)::([0-9]+)::([0-9]+([.][0-9]+)?)::([0-9]+)(::)*$', ['u', 'i', 'r', 'x', 't']) AS f,
                  regexp_full_match(line, '[0-9]+::[0-9]+::[0-9]+([.][0-9]+)?::[0-9]+(::)*') AS valid FROM rating_lines)
SELECT line_no, line, valid, CASE WHEN valid THEN TRY_CAST(f.u AS BIGINT) END AS user_id, CASE WHEN valid THEN TRY_CAST(f.i AS BIGINT) END AS item_id,
       CASE WHEN valid THEN TRY_CAST(f.r AS FLOAT) END AS rating, CASE WHEN valid THEN to_timestamp(TRY_CAST(f.t AS BIGINT)) END AS rated_at
FROM p"""


def rating_file_import(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of an exported rating file with its typed fields, null where the line is unusable."""
    return parse_rating_lines(Tables(spark, base_dir).rating_lines.select("line_no", "line"))


def als_factor_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """User and item factor rows of explicit ALS fitted on all cleaned ratings."""
    fit = fit_explicit(spark, base_dir, holdout=None)
    return fx.factor_tables(fit.model, fit.ids)


def als_training_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Observed rating next to the prediction for every training pair."""
    fit = fit_explicit(spark, base_dir, holdout=None)
    scored = fit.model.transform(fit.train)
    for column in ("user_id", "item_id"):
        scored = fx.own_ids(scored, column, fit.ids.get(column))
    return scored.select(
        F.col("user_id").cast("long"), F.col("item_id").cast("long"), "rating", "prediction")


def als_top_users_per_item(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Each item's n users with the highest predicted rating, ranked."""
    fit = fit_explicit(spark, base_dir, holdout=None)
    return fx.top_users(fit.model, n, fit.ids)


def fit_implicit(spark: SparkSession, base_dir: str, cutoff: str = "2026-05-01 00:00:00",
                 rank: int = 10, max_iter: int = 10, reg: float = 0.01) -> AlsFit:
    """Implicit ALS on densely indexed ids, trained before ``cutoff`` (UTC) and tested after it.

    Users and items are numbered most frequent first, ties by id as text, by
    a distributed numbering (no id list reaches the driver); the two id maps
    are kept in ``extra`` as tables (index, id, count).
    """
    clean = clean_ratings(Tables(spark, base_dir).ratings)
    user_map = frequency_index(clean, "user_id", "u").withColumn("u", F.col("u").cast("int"))
    item_map = frequency_index(clean, "item_id", "i").withColumn("i", F.col("i").cast("int"))
    indexed = (clean.join(user_map.select("user_id", "u"), "user_id")
                    .join(item_map.select("item_id", "i"), "item_id"))
    cut = utc_instant(cutoff)
    train = indexed.where(F.col("rated_at") < cut).cache()
    test = indexed.where(F.col("rated_at") >= cut)
    model = fx.als(rank, max_iter, reg, implicit=True, user="u", item="i").fit(train)
    return AlsFit(model, train, test, {"user_map": user_map, "item_map": item_map})


def als_implicit_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted preference of every test pair whose user and item were both trained on."""
    fit = fit_implicit(spark, base_dir)
    scored = fit.model.transform(fit.test)
    return scored.select("user_id", "item_id", F.col("rating").cast("float").alias("rating"), "prediction")


def als_recommendation_text(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Each user's top n items from explicit ALS as ``item:score,`` text, for systems that take lines."""
    return fx.recommendation_text(als_explicit_ratings(spark, base_dir, n))
