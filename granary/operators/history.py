"""What was known of a key before each of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86_400_000_000


def with_past(ratings: DataFrame, key: str, name: str) -> DataFrame:
    """Adds ``<name>_ratings`` and ``<name>_mean``: number and mean of the key's ratings at strictly earlier instants.

    Ratings are summed up by day first. A row adds the days before its own to the earlier ratings of its day,
    so the rows of a popular key are spread over one group for each day instead of one for all time.
    """
    micros = F.unix_micros("rated_at")
    rows = ratings.withColumn("_day", F.floor(micros / F.lit(DAY)))
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (rows.groupBy(key, "_day").agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("rating").cast("double")).alias("_sum"))
            .select(key, "_day", F.sum("_n").over(before).alias("_days_n"), F.sum("_sum").over(before).alias("_days_sum")))
    today = Window.partitionBy(key, "_day").orderBy(micros).rangeBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumn("_n", F.count(F.lit(1)).over(today))
            .withColumn("_sum", F.sum(F.col("rating").cast("double")).over(today)))
    joined = rows.alias("r").join(days.alias("d"), F.col(f"r.{key}").eqNullSafe(F.col(f"d.{key}")) & (F.col("r._day") == F.col("d._day")))
    count = F.col("_n") + F.coalesce("_days_n", F.lit(0))
    total = F.coalesce("_sum", F.lit(0.0)) + F.coalesce("_days_sum", F.lit(0.0))
    return joined.select(*[F.col(f"r.{c}") for c in ratings.columns], count.alias(f"{name}_ratings"),
                         F.try_divide(total, count).alias(f"{name}_mean"))
