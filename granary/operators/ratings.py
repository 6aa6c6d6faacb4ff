"""Rating cleanup shared by the recommenders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def clean_ratings(ratings: DataFrame, low: float = 0.5, high: float = 5.0) -> DataFrame:
    """One rating per (user_id, item_id): in range, latest ``rated_at``, ties to the larger rating.

    ``max(struct(rated_at, rating))`` is an ordinary aggregate, so it combines
    map-side and a heavy user or item shuffles one partial row per task.
    Returns user_id, item_id, rating (double), rated_at.
    """
    kept = ratings.where(F.col("rating").isNotNull()
                         & (F.col("rating") >= low) & (F.col("rating") <= high))
    latest = (kept.groupBy("user_id", "item_id")
                  .agg(F.max(F.struct(F.col("rated_at"), F.col("rating").cast("double").alias("rating")))
                        .alias("_last")))
    return latest.select("user_id", "item_id",
                         F.col("_last.rating").alias("rating"),
                         F.col("_last.rated_at").alias("rated_at"))


RATING_LINE = r"\A([0-9]+)::([0-9]+)::([0-9]+(?:[.][0-9]+)?)::([0-9]+)(?:::)*\z"


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Adds ``valid`` and, for valid lines, the typed fields of ``user::item::rating::seconds since 1970``.

    Empty fields at the end don't count. Other lines get nulls, as do numbers too large for their type.
    """
    valid = F.col("line").rlike(RATING_LINE)
    user, item, rating, seconds = (F.when(valid, F.regexp_extract("line", RATING_LINE, i)) for i in range(1, 5))
    seconds = seconds.try_cast("long")
    return lines.select(
        *lines.columns, F.coalesce(valid, F.lit(False)).alias("valid"), user.try_cast("long").alias("user_id"),
        item.try_cast("long").alias("item_id"), rating.try_cast("float").alias("rating"),
        F.when(seconds < 253_402_300_800, F.timestamp_seconds(seconds)).alias("rated_at"))
