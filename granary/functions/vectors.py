"""Reading ``pyspark.ml`` vectors as plain columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The SQL form of an ML vector: type 0 is sparse (indices and values), 1 is dense (values only).
VECTOR_STRUCT = "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def vector_entries(vector) -> Column:
    """The non-zero entries of an ML vector as ``array<struct<index:int, value:double>>``.

    The vector is read through its SQL form (``to_json`` writes a vector as its
    type, size, indices and values), so a sparse vector of 2^18 slots never
    becomes a dense array.
    """
    vector = F.col(vector) if isinstance(vector, str) else vector
    v = F.from_json(F.to_json(F.struct(vector.alias("v"))), VECTOR_STRUCT)["v"]
    indices = F.when(v["type"] == 1, F.sequence(F.lit(0), F.size(v["values"]) - 1)).otherwise(v["indices"])
    entries = F.arrays_zip(indices.alias("index"), v["values"].alias("value"))
    return F.filter(entries, lambda e: e["value"] != 0.0)
