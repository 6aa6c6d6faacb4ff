"""Sparse feature files: checking their lines and turning them into vectors.

A good line reads ``label index:value index:value ...``. Label and values are
finite decimal numbers; indices are whole, start at 1 and rise strictly. An
index that a line leaves out has the value 0.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = r"[+-]?(?:[0-9]+(?:[.][0-9]*)?|[.][0-9]+)(?:[eE][+-]?[0-9]+)?"


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _finite(x: Column) -> Column:
    return x.isNotNull() & (F.abs(x) < float("inf"))


def parse_feature_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``valid``, ``label``, ``indices`` and ``values``; the last three are null for unusable lines.

    Empty lines and lines that start with ``#`` carry no data and are left out. A null line is unusable,
    as is an index of more than 18 digits.
    """
    text = F.col(line)
    def typed(fields: Column) -> Column:
        # Each field is checked by itself: one pattern for whole lines takes too long or too much stack on long ones.
        pairs = F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))
        formed = fields[0].rlike(rf"\A{NUMBER}\z") & F.forall(pairs, lambda p: p.rlike(rf"\A[0-9]+:{NUMBER}\z"))
        return F.when(formed, F.struct(
            (fields[0].try_cast("double") + F.lit(0.0)).alias("label"),
            F.transform(pairs, lambda p: F.substring_index(p, ":", 1).try_cast("long")).alias("indices"),
            F.transform(pairs, lambda p: F.substring_index(p, ":", -1).try_cast("double")).alias("values")))

    def checked(row: Column) -> Column:
        rising = ((row["indices"] == F.array_sort(F.array_distinct(row["indices"])))
                  & F.forall(row["indices"], lambda i: i.between(1, 10**18 - 1)))
        return F.when(rising & _finite(row["label"]) & F.forall(row["values"], _finite), row)

    kept = lines.where(text.isNull() | ~(F.trim(text).eqNullSafe("") | text.startswith("#")))
    parsed = kept.withColumn("_row", _bind(_bind(F.split(F.trim(text), " +"), typed), checked))
    return parsed.select(*lines.columns, F.col("_row").isNotNull().alias("valid"), "_row.label", "_row.indices", "_row.values")


def used_indices(good: DataFrame) -> list[int]:
    """The indices that occur in any good line, ascending: one number for each feature of a model."""
    found = good.select(F.explode("indices").alias("i")).distinct()
    return sorted(r.i for r in found.collect())


def feature_vectors(good: DataFrame, used: list[int], out: str = "features") -> DataFrame:
    """Adds each line's vector with one slot for each of the ``used`` indices."""
    slots = _bind(F.map_from_arrays("indices", "values"), lambda entries: F.transform(
        F.lit(used).cast("array<long>"), lambda i: F.coalesce(F.try_element_at(entries, i), F.lit(0.0))))
    return good.withColumn(out, array_to_vector(slots))
