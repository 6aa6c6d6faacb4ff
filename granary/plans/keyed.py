"""Contact table as a wide-column cell table, keyed-table upserts and search-index export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.keys import utc_instant
from granary.operators import cells as C
from granary.operators.periods import mark_periods, merge_versions, validity_periods
from granary.sources.tables import Tables

# Column families of the contact cell table and where each contact column goes.
CONTACT_FAMILIES = ("base", "gps")
CONTACT_CELLS = {
    "name": ("base", "name"),
    "address": ("base", "address"),
    "gps": ("gps", "gps"),
    "geohash": ("gps", "geohash"),
}
CONTACT_FIELDS = ["phone", "name", "address", "gps", "geohash"]

# --- SQL statements of the same results -------------------------------------

CONTACTS_TO_CELLS_SQL = """
WITH raw AS (
  SELECT phone AS row_key, 'base' AS family, 'name' AS qualifier, coalesce(name, '') AS value,
         updated_at AS version FROM contacts WHERE phone IS NOT NULL
  UNION ALL SELECT phone, 'base', 'address', coalesce(address, ''), updated_at FROM contacts WHERE phone IS NOT NULL
  UNION ALL SELECT phone, 'gps', 'gps', coalesce(gps, ''), updated_at FROM contacts WHERE phone IS NOT NULL
  UNION ALL SELECT phone, 'gps', 'geohash', coalesce(geohash, ''), updated_at FROM contacts WHERE phone IS NOT NULL)
SELECT row_key, family, qualifier, value, version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC, value DESC) AS rn FROM raw) t
WHERE rn = 1"""

_CELLS = "cells AS (" + CONTACTS_TO_CELLS_SQL + ")"

CONTACT_ROWS_FROM_CELLS_SQL = "WITH " + _CELLS + """
SELECT row_key AS phone,
       max(CASE WHEN family = 'base' AND qualifier = 'name' THEN value END) AS name,
       max(CASE WHEN family = 'base' AND qualifier = 'address' THEN value END) AS address,
       max(CASE WHEN family = 'gps' AND qualifier = 'gps' THEN value END) AS gps,
       max(CASE WHEN family = 'gps' AND qualifier = 'geohash' THEN value END) AS geohash
FROM cells GROUP BY row_key"""

CONTACT_CELLS_BY_KEYS_SQL = "WITH " + _CELLS + """
SELECT * FROM cells WHERE row_key IN ('0', '13001536391', '13002490413')"""

CONTACT_CELLS_KEY_RANGE_SQL = "WITH " + _CELLS + """,
first_keys AS (SELECT DISTINCT row_key FROM cells WHERE row_key >= '130' AND row_key < '139'
               ORDER BY row_key LIMIT 1000)
SELECT * FROM cells WHERE row_key IN (SELECT row_key FROM first_keys)"""

CONTACT_CELLS_COLUMNS_SQL = "WITH " + _CELLS + """
SELECT * FROM cells WHERE family = 'gps' AND qualifier = 'geohash'"""

CONTACT_CELLS_VALUE_MATCH_SQL = "WITH " + _CELLS + """
SELECT * FROM cells WHERE contains(value, '花园路')"""

CONTACT_CELLS_PREFIX_VALUE_SQL = "WITH " + _CELLS + """
SELECT * FROM cells WHERE starts_with(qualifier, 'geo') AND value = ''"""

CONTACT_GEOHASH_PREFIX_CELLS_SQL = "WITH " + _CELLS + """
SELECT * FROM cells WHERE family = 'gps' AND row_key IN (
  SELECT row_key FROM cells WHERE family = 'gps' AND qualifier = 'geohash' AND starts_with(value, 'wx'))"""

CONTACT_NUMERIC_PHONES_SQL = """
SELECT * FROM contacts WHERE regexp_full_match(phone, '[0-9]+')"""

CELL_TABLE_MERGE_SQL = CONTACTS_TO_CELLS_SQL

KEYED_TABLE_COPY_UPSERT_SQL = """
SELECT phone, name, address, gps, geohash, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY updated_at DESC, name DESC NULLS LAST,
                               address DESC NULLS LAST, gps DESC NULLS LAST,
                               geohash DESC NULLS LAST) AS rn
  FROM contacts WHERE phone IS NOT NULL) t
WHERE rn = 1"""

CONTACT_HISTORY_SQL = """
WITH versions AS (
  SELECT * FROM contacts WHERE phone IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY phone, updated_at ORDER BY name DESC NULLS LAST, address DESC NULLS LAST,
                                                                     gps DESC NULLS LAST, geohash DESC NULLS LAST) = 1),
opening AS (
  SELECT * FROM versions
  WINDOW w AS (PARTITION BY phone ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1 OR lag(name) OVER w IS DISTINCT FROM name OR lag(address) OVER w IS DISTINCT FROM address
       OR lag(gps) OVER w IS DISTINCT FROM gps OR lag(geohash) OVER w IS DISTINCT FROM geohash)
SELECT phone, name, address, gps, geohash, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY phone ORDER BY updated_at) AS valid_to
FROM opening"""

# Default parameters of the cell scans.
DEFAULT_KEYS = ("0", "13001536391", "13002490413")
DEFAULT_RANGE = ("130", "139", 1000)
DEFAULT_COLUMNS = (("gps", "geohash"),)
DEFAULT_VALUE_MATCH = ("contains", "花园路")
DEFAULT_PREFIX_VALUE = ("geo", "")


# --- building blocks -----------------------------------------------------------

def contact_cells(contacts: DataFrame) -> DataFrame:
    """The newest cell per phone, family and qualifier of a contact table."""
    raw = C.rows_to_cells(contacts, "phone", CONTACT_CELLS, "updated_at")
    return C.put_cells(None, raw, CONTACT_FAMILIES, CONTACT_CELLS)


def contact_records(cells: DataFrame) -> DataFrame:
    """Contact records rebuilt from the cell table, one per row key."""
    return C.cells_to_rows(cells, CONTACT_CELLS, key_name="phone").select(*CONTACT_FIELDS)


def bulk_index_pairs(records: DataFrame, index: str, id_col: str) -> DataFrame:
    """Bulk-index action and JSON document per record (null fields written as JSON null)."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col(id_col).alias("_id")).alias("index")))
    document = F.to_json(F.struct(*[F.col(c) for c in records.columns]),
                         {"ignoreNullFields": "false"})
    return records.select(F.col(id_col).alias("doc_id"), action.alias("action"),
                          document.alias("document"))


# --- queries -----------------------------------------------------------------

def _cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return contact_cells(Tables(spark, base_dir).contacts)


def contacts_to_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """The contact table as cells keyed by phone, newest version winning."""
    return _cells(spark, base_dir)


def contact_rows_from_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact records read back from the cell table."""
    return contact_records(_cells(spark, base_dir))


def contact_cells_by_keys(spark: SparkSession, base_dir: str, keys=DEFAULT_KEYS) -> DataFrame:
    """All cells of the given row keys, compared exactly."""
    key_df = spark.createDataFrame([(k,) for k in keys], "row_key string")
    return C.cells_of_keys(_cells(spark, base_dir), F.broadcast(key_df))


def contact_cells_key_range(spark: SparkSession, base_dir: str, start: str | None = DEFAULT_RANGE[0],
                            stop: str | None = DEFAULT_RANGE[1],
                            limit: int | None = DEFAULT_RANGE[2]) -> DataFrame:
    """Cells of the first ``limit`` row keys in [start, stop), in byte order."""
    return C.scan_range(_cells(spark, base_dir), start, stop, limit)


def contact_cells_columns(spark: SparkSession, base_dir: str, columns=DEFAULT_COLUMNS) -> DataFrame:
    """Only the listed family:qualifier columns."""
    return C.scan_columns(_cells(spark, base_dir), columns)


def contact_cells_value_match(spark: SparkSession, base_dir: str, op: str = DEFAULT_VALUE_MATCH[0],
                              operand: str = DEFAULT_VALUE_MATCH[1]) -> DataFrame:
    """Cells whose value equals or contains the operand."""
    return C.scan_value(_cells(spark, base_dir), op, operand)


def contact_geohash_prefix_cells(spark: SparkSession, base_dir: str, prefix: str = "wx") -> DataFrame:
    """The location cells of every contact whose current geohash starts with ``prefix``."""
    located = C.scan_columns(_cells(spark, base_dir), [("gps", "gps"), ("gps", "geohash")])
    there = located.where((F.col("qualifier") == "geohash") & F.col("value").startswith(prefix))
    return located.join(there.select("row_key"), "row_key", "left_semi")


def contact_cells_prefix_value(spark: SparkSession, base_dir: str, prefix: str = DEFAULT_PREFIX_VALUE[0],
                               value: str = DEFAULT_PREFIX_VALUE[1]) -> DataFrame:
    """Cells whose qualifier starts with ``prefix`` and whose value is ``value``."""
    return C.scan_prefix_value(_cells(spark, base_dir), prefix, value)


def contact_numeric_phones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contact rows whose phone consists of ASCII digits only."""
    return Tables(spark, base_dir).contacts.where(F.col("phone").rlike("^[0-9]+$"))


def cell_table_merge(spark: SparkSession, base_dir: str, cutoff: str = "2026-04-01 00:00:00") -> DataFrame:
    """Cells of contacts before ``cutoff`` with the later contacts put on top."""
    contacts = Tables(spark, base_dir).contacts
    cut = utc_instant(cutoff)
    base = contact_cells(contacts.where(F.col("updated_at") < cut))
    puts = C.rows_to_cells(contacts.where(F.col("updated_at") >= cut), "phone", CONTACT_CELLS, "updated_at")
    return C.put_cells(base, puts, CONTACT_FAMILIES, CONTACT_CELLS)


def cells_to_search_documents(spark: SparkSession, base_dir: str, index: str = "contacts") -> DataFrame:
    """Contact records from the cell table as bulk-index action and document pairs."""
    return bulk_index_pairs(contact_records(_cells(spark, base_dir)), index, "phone")


def keyed_table_copy_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contacts applied as upserts to a table keyed by phone; the latest version wins."""
    contacts = Tables(spark, base_dir).contacts.select(*CONTACT_FIELDS, "updated_at")
    order = [F.col(c) for c in ("updated_at", "name", "address", "gps", "geohash")]
    return C.upsert_by_key(None, contacts, "phone", order)


CONTACT_DETAILS = ["name", "address", "gps", "geohash"]


def merge_contact_versions(base: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """The versions of contacts with those of a delivery added, each marked with the period that it opens."""
    versions = merge_versions(base, delivery, "phone", "updated_at", [F.col(c) for c in CONTACT_DETAILS])
    return mark_periods(versions, "phone", "updated_at", CONTACT_DETAILS)


def contact_periods(marked: DataFrame) -> DataFrame:
    """The periods in which each contact's details were valid."""
    return validity_periods(marked, "phone", "updated_at", CONTACT_DETAILS)


def contact_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every contact's past and present details with the time from and to which they were valid."""
    contacts = Tables(spark, base_dir).contacts.select("phone", *CONTACT_DETAILS, "updated_at")
    return contact_periods(merge_contact_versions(None, contacts))
