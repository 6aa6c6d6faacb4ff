"""Per-row collection helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def map_lookup(entries, key, default) -> Column:
    """Builds a map from an array of (key, value) structs and reads ``key`` with a default.

    A missing key (or a null map) gives ``default`` instead of an error.
    """
    entries = F.col(entries) if isinstance(entries, str) else entries
    key = F.col(key) if isinstance(key, str) else key
    default = default if isinstance(default, Column) else F.lit(default)
    return F.coalesce(F.try_element_at(F.map_from_entries(entries), key), default)
