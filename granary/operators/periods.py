"""Histories: the periods in which a key's details stayed the same."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.operators.cells import upsert_by_key


def merge_versions(base: DataFrame | None, delivery: DataFrame, key: str, time: str, order: list[Column]) -> DataFrame:
    """One row per key and instant; of several the one with the largest ``order`` stays.

    Versions that open no period must be kept too: a late row between two equal ones makes the second a new
    period. With them, any split of the rows into deliveries gives the same history.
    """
    columns = delivery.columns
    return upsert_by_key(None if base is None else base.select(*columns), delivery, [key, time], order)


def mark_periods(versions: DataFrame, key: str, time: str, details: list[str]) -> DataFrame:
    """Adds ``opens`` (the version differs from the one before; nulls are equal) and ``valid_to``, the time of
    the key's next opening version, null if there is none."""
    now = F.struct(*details)
    before = F.lag(now).over(Window.partitionBy(key).orderBy(time))
    # A running minimum from the latest version back keeps long histories linear.
    later = Window.partitionBy(key).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, -1)
    return (versions.withColumn("opens", ~before.eqNullSafe(now))
            .withColumn("valid_to", F.min(F.when(F.col("opens"), F.col(time))).over(later)))


def validity_periods(marked: DataFrame, key: str, time: str, details: list[str]) -> DataFrame:
    """One row per period in which a key's ``details`` stayed equal, with ``valid_from`` and ``valid_to``."""
    return marked.where("opens").select(key, *details, F.col(time).alias("valid_from"), "valid_to")
