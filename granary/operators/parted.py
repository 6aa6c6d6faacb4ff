"""Keyed tables stored in parts, so that a small delivery rewrites only the parts that it touches.

A row's part is a hash of its key. Each write adds a folder ``version=v.../part=...`` with the new state
of the touched parts; a part's newest version is the current one. Nothing is overwritten or removed, so
a reader keeps its state while a delivery is written, and a delivery that was cut off can be applied again.
One writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from granary.streaming.sinks import read_if_exists


@dataclass(frozen=True)
class PartedTable:
    """The table at ``path`` with columns ``schema``, keyed by ``key``.

    ``parts`` must stay the same for a table. One task rewrites one part, so choose it for parts of some
    hundred megabytes.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    parts: int = 256

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int")

    def _newest(self, stored: DataFrame) -> dict[int, str]:
        """The current version of each part: at most ``parts`` rows, read from the folder names' columns."""
        return {r.part: r.version for r in stored.groupBy("part").agg(F.max("version").alias("version")).collect()}

    def _stored(self) -> DataFrame | None:
        schema = StructType([*self.schema.fields, StructField("version", StringType()), StructField("part", IntegerType())])
        return read_if_exists(self.spark, self.path, schema)

    def _current(self, stored: DataFrame, newest: dict[int, str]) -> DataFrame:
        current = F.lit(False)
        for version in sorted(set(newest.values())):
            current |= (F.col("version") == version) & F.col("part").isin([p for p, v in newest.items() if v == version])
        return stored.where(current).select(*self.schema.names)

    def rows(self) -> DataFrame:
        """The current rows."""
        stored = self._stored()
        return self.spark.createDataFrame([], self.schema) if stored is None else self._current(stored, self._newest(stored))

    def apply(self, delivery: DataFrame, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> int:
        """Replaces the parts that hold keys of ``delivery`` by ``merge(their current rows, delivery)``.

        Rows without a key are left out. ``merge`` must keep a key's rows under that key and must not empty
        a part. Returns the number of parts written.
        """
        delivery = delivery.where(F.col(self.key).isNotNull())
        touched = [r.part for r in delivery.select(self._part().alias("part")).distinct().collect()]
        if not touched:
            return 0
        stored, base, number = self._stored(), None, 0
        if stored is not None:
            newest = self._newest(stored)
            number = 1 + max(int(v[1:].split("_")[0]) for v in newest.values())
            base = self._current(stored, {p: v for p, v in newest.items() if p in set(touched)})
        merged = merge(base, delivery).select(*self.schema.names).withColumn("part", self._part())
        # A name of its own, so that what a failed attempt left behind never mixes with this one.
        (merged.repartition(len(touched), "part").write.partitionBy("part")
               .parquet(f"{self.path}/version=v{number:09d}_{uuid.uuid4().hex[:8]}"))
        return len(touched)
