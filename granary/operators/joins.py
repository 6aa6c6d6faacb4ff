"""Join helpers: size-checked broadcasts and a salted self-join for hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is ever shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check runs a ``limit(max_rows + 1).count()``, which stops reading once
    the bound is passed; beyond the bound the join falls back to a shuffle.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_partitions(spark, per_core: int = 2) -> int:
    """Partitions for spreading per-row work: the session's shuffle partitions (sized by the
    operator for the data), but never fewer than ``per_core`` per core."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle, spark.sparkContext.defaultParallelism * per_core)


def salted_pairs(df: DataFrame, key: str, member: str, chunk: int = 2_000,
                 left_suffix: str = "_a", right_suffix: str = "_b") -> DataFrame:
    """All ordered pairs (a, b), a < b, of members that share a key.

    A key with n members yields n(n-1)/2 pairs. Rather than building all of them
    in the single task that owns the key, each key with more than ``chunk``
    members is cut into s = ceil(n / chunk) slices by a hash of the member; the
    left side keeps its slice and the right side is copied once per slice, so
    the pairs of one hot key are spread over s tasks of about n * chunk pairs
    each. Keys at or under ``chunk`` members get one slice and no copies.
    Columns of ``df`` other than ``key`` appear twice, with the two suffixes.
    """
    # Only hot keys need slicing; there are at most rows / chunk of them, so
    # adaptive execution broadcasts their table once it has seen its size.
    hot = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > chunk)
             .select(key, F.ceil(F.col("_n") / F.lit(chunk)).cast("int").alias("_s")))
    sliced = (df.join(hot, key, "left")
                .withColumn("_s", F.coalesce(F.col("_s"), F.lit(1))))
    others = [c for c in df.columns if c != key]
    left = sliced.select(
        key,
        F.pmod(F.xxhash64(F.col(member)), F.col("_s")).cast("int").alias("_slice"),
        *[F.col(c).alias(c + left_suffix) for c in others])
    right = sliced.select(
        key,
        F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_slice"),
        *[F.col(c).alias(c + right_suffix) for c in others])
    return (left.join(right, [key, "_slice"])
                .where(F.col(member + left_suffix) < F.col(member + right_suffix))
                .drop("_slice"))
