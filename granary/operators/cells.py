"""Wide-column cell tables on DataFrames: (row_key, family, qualifier, value, version).

A cell table holds one newest cell per (row_key, family, qualifier). Writes
are "puts": new cells merge in, the latest version wins and equal versions go
to the larger value, so any order or batching of puts gives the same table.
Scans are plain filters and semi joins, so they push down to a Parquet copy of
the table, which ``write_cells`` keeps sorted by row key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "value", "version"]


def rows_to_cells(df: DataFrame, key: str, mapping: dict[str, tuple[str, str]],
                  version: str) -> DataFrame:
    """One cell per mapped column of every row with a non-null key; null values become ''.

    ``mapping`` maps a source column to its (family, qualifier). The result
    may hold several versions of a cell; ``newest_cells`` keeps the winner.
    """
    kept = df.where(F.col(key).isNotNull())
    cells = F.array(*[
        F.struct(F.lit(fam).alias("family"), F.lit(qual).alias("qualifier"),
                 F.coalesce(F.col(src).cast("string"), F.lit("")).alias("value"))
        for src, (fam, qual) in mapping.items()])
    return (kept.select(F.col(key).cast("string").alias("row_key"), F.explode(cells).alias("_c"),
                        F.col(version).alias("version"))
                .select("row_key", "_c.family", "_c.qualifier", "_c.value", "version"))


def newest_cells(cells: DataFrame) -> DataFrame:
    """The winning cell per (row_key, family, qualifier): latest version, then larger value.

    ``max(struct(version, value))`` combines map-side, so a row key shared by
    a third of the input (a placeholder such as "0") still shuffles only one
    partial cell per task.
    """
    win = (cells.groupBy("row_key", "family", "qualifier")
                .agg(F.max(F.struct("version", "value")).alias("_w")))
    return win.select("row_key", "family", "qualifier", F.col("_w.value").alias("value"),
                      F.col("_w.version").alias("version"))


def check_families(puts: DataFrame, families) -> None:
    """Raises ValueError when a put names a family the table does not declare."""
    bad = puts.where(~F.col("family").isin(list(families))).select("family").limit(5).collect()
    if bad:
        raise ValueError(f"puts to undeclared column families: {sorted({r.family for r in bad})}")


def put_cells(base: DataFrame | None, puts: DataFrame, families, mapping: dict | None = None) -> DataFrame:
    """Merges ``puts`` into ``base`` (or a fresh table), newest cell winning.

    Puts made by ``rows_to_cells`` name their ``mapping``, which is checked without reading them;
    other puts are scanned for undeclared families first.
    """
    if mapping is None:
        check_families(puts, families)
    elif unknown := {family for family, _ in mapping.values()} - set(families):
        raise ValueError(f"puts to undeclared column families: {sorted(unknown)}")
    merged = puts.select(*CELL_COLUMNS)
    if base is not None:
        merged = base.select(*CELL_COLUMNS).unionByName(merged)
    return newest_cells(merged)


def cells_to_rows(cells: DataFrame, columns: dict[str, tuple[str, str]],
                  key_name: str = "row_key") -> DataFrame:
    """One record per row key; each named column is its cell's newest value, null when missing.

    A conditional ``max`` per column is a pivot over known columns: one
    shuffle by row key, with partial aggregation.
    """
    wanted = F.lit(False)
    for fam, qual in columns.values():
        wanted = wanted | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    aggs = [F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual),
                         F.struct("version", "value")))["value"].alias(name)
            for name, (fam, qual) in columns.items()]
    return (cells.where(wanted).groupBy("row_key").agg(*aggs)
                 .withColumnRenamed("row_key", key_name))


def cells_of_keys(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """All cells whose row key appears in the one-column table ``keys`` (a semi join)."""
    return cells.join(keys.select(F.col(keys.columns[0]).alias("row_key")), "row_key", "left_semi")


def scan_range(cells: DataFrame, start: str | None, stop: str | None,
               limit: int | None = None) -> DataFrame:
    """Cells of row keys in [start, stop) in byte order, at most ``limit`` keys.

    String comparison in Spark is by UTF-8 bytes. The limit picks the first
    keys with a bounded top-n (at most ``limit`` keys reach one task) and
    joins them back, so it counts rows, not cells.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("row_key") >= start)
    if stop is not None:
        cond = cond & (F.col("row_key") < stop)
    in_range = cells.where(cond)
    if limit is None:
        return in_range
    first_keys = in_range.select("row_key").distinct().orderBy("row_key").limit(limit)
    return in_range.join(F.broadcast(first_keys), "row_key", "left_semi")


def scan_columns(cells: DataFrame, columns) -> DataFrame:
    """Only cells in the listed (family, qualifier) columns."""
    cond = F.lit(False)
    for fam, qual in columns:
        cond = cond | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    return cells.where(cond)


def scan_value(cells: DataFrame, op: str, operand: str) -> DataFrame:
    """Cells whose value equals, or contains, ``operand`` (case-sensitive)."""
    if op == "equals":
        return cells.where(F.col("value") == operand)
    if op == "contains":
        return cells.where(F.col("value").contains(operand))
    raise ValueError(f"unknown value comparison {op!r}")


def scan_prefix_value(cells: DataFrame, prefix: str, value: str) -> DataFrame:
    """Cells whose qualifier starts with ``prefix`` and whose value equals ``value``."""
    return cells.where(F.col("qualifier").startswith(prefix) & (F.col("value") == value))


def write_cells(cells: DataFrame, path: str, files: int | None = None) -> None:
    """Writes a cell table as Parquet, range-partitioned and sorted by row key.

    Sorted files let a key or key-range scan skip row groups by their
    min/max statistics. ``files`` defaults to the session's shuffle partitions.
    """
    n = files or int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (cells.repartitionByRange(n, "row_key")
          .sortWithinPartitions("row_key", "family", "qualifier")
          .write.mode("errorifexists").parquet(path))


def latest_by_key(df: DataFrame, keys, order: list[Column]) -> DataFrame:
    """One row per key: the row with the largest ``order`` values (nulls smallest)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    others = [c for c in df.columns if c not in keys]
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                    F.struct(*others).alias("_row"))
    win = df.groupBy(*keys).agg(F.max(rank).alias("_w"))
    return win.select(*keys, *[F.col(f"_w._row.{c}").alias(c) for c in others])


def upsert_by_key(base: DataFrame | None, updates: DataFrame, keys, order: list[Column]) -> DataFrame:
    """Inserts or replaces rows by a non-null key; per key the largest ``order`` wins.

    Rows with a null key are rejected (dropped). Because the winner is a
    total order per key, applying the same updates twice, in another order or
    in other batches gives the same table.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    rows = updates.where(cond)
    if base is not None:
        rows = base.select(*updates.columns).unionByName(rows)
    return latest_by_key(rows, keys, order).select(*updates.columns)


def copy_keyed_table(src: DataFrame, columns: list[str], keys, order: list[Column],
                     where_like: tuple[str, str] | None = None,
                     base: DataFrame | None = None) -> DataFrame:
    """Projected copy of a table into a keyed table, upserting by ``keys``.

    ``src`` may come from any reader (Parquet, JDBC, ...). ``where_like`` is an
    optional (column, SQL LIKE pattern) filter applied before the copy.
    """
    rows = src.select(*columns)
    if where_like is not None:
        col, pattern = where_like
        rows = rows.where(F.col(col).like(pattern))
    return upsert_by_key(base, rows, keys, order)
