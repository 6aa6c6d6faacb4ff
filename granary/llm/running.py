"""Running totals within large groups, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 10


def add_running_total(rows: DataFrame, group: str, order: str, value: Column, name: str,
                      totals_from: DataFrame | None = None) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` up to and with this row, in the order of ``order``.

    ``order`` is a 64-bit hash column, so its top bits cut each group into even buckets. Sums of
    whole buckets give each bucket's start; only a bucket's own rows are sorted together. ``group``
    must not be null. ``totals_from`` may name a slimmer table with the same groups, hashes and values.
    """
    bucket = F.shiftrightunsigned(order, 64 - BUCKET_BITS)
    in_order = Window.partitionBy(group).orderBy("_bucket")
    starts = ((rows if totals_from is None else totals_from)
              .groupBy(group, bucket.alias("_bucket")).agg(F.sum(value).alias("_sum"))
              .select(group, "_bucket", (F.sum("_sum").over(in_order) - F.col("_sum")).alias("_start")))
    own = Window.partitionBy(group, "_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn("_bucket", bucket).join(starts, [group, "_bucket"])
                .withColumn(name, F.col("_start") + F.sum(value).over(own)).drop("_bucket", "_start"))
