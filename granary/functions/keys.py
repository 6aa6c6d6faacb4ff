"""Deterministic keys: seeded hash splits, UTC day keys and UTC instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HASH_BUCKETS = 1_000_000


def hash_fraction(seed: int, *cols) -> Column:
    """A value in [0, 1) fixed by the seed and the key columns, not by layout or order."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(_HASH_BUCKETS)).cast("double") / _HASH_BUCKETS


def split_side(seed: int, weights, *cols) -> Column:
    """Index of the weighted part a row falls in, by a seeded hash of its key."""
    total = float(sum(weights))
    frac = hash_fraction(seed, *cols)
    expr = None
    bound = 0.0
    for i, w in enumerate(weights[:-1]):
        bound += w / total
        cond = frac < F.lit(bound)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    last = F.lit(len(weights) - 1)
    return last if expr is None else expr.otherwise(last)


def utc_day_key(ts) -> Column:
    """``yyyyMMdd`` of a timestamp's UTC day, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")



def utc_instant(text: str) -> Column:
    """The instant ``text`` (``yyyy-MM-dd HH:mm:ss``) names on the UTC clock."""
    return F.lit(f"{text}+00:00").cast("timestamp")
