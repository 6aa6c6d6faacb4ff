"""Weighted rendezvous hashing of records over shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.llm.running import add_running_total


def _bid(key: Column, shard: Column, weight: Column) -> Column:
    """A shard's bid for a key: exponential with the shard's weight as its rate; the lowest wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + F.lit(0.5)) * F.lit(2.0**-53)
    return F.struct((-F.ln(uniform) / weight).alias("bid"), shard.alias("shard"))


def _lowest_bid(key: Column, weights: Sequence[float]) -> Column:
    shares = F.array(*[F.lit(float(w)) for w in weights])
    return F.array_min(F.transform(shares, lambda weight, shard: _bid(key, shard, weight)))


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], added: float | None = None) -> DataFrame:
    """``records`` with ``shard`` and ``slot``, a gapless number from 0 within the shard.

    Only a record's key and the shards' weights decide: a shard's share of the keys follows its
    weight, equal keys stay together, and one more shard takes records only into itself. With
    ``added``, the weight of one more shard, ``grown_shard`` is where the record would go then.
    All null keys count as one key. No column may be named ``shard``, ``slot`` or ``grown_shard``.
    """
    won = _lowest_bid(F.col(key), weights)
    out = records.withColumn("_won", won).withColumn("shard", F.col("_won.shard"))
    if added is not None:
        more = _bid(F.col(key), F.lit(len(weights)), F.lit(float(added)))
        out = out.withColumn("grown_shard", F.when(more < F.col("_won"), len(weights)).otherwise(F.col("shard")))
    out = out.withColumn("_place", F.xxhash64(F.lit("slot"), F.col(key))).drop("_won")
    return (add_running_total(out, "shard", "_place", F.lit(1), "slot")
            .withColumn("slot", F.col("slot") - 1).drop("_place"))
