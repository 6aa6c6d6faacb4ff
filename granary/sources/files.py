"""File and table sources and sinks: text lines, delimited records, LIBSVM, managed tables.

Schemas are always explicit; nothing is inferred. Writers never remove a
path they did not create: ``overwrite`` is used only where a job replaces its
own output.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, in column ``value``."""
    return spark.read.text(path)


def read_delimited(spark: SparkSession, path: str, sep: str, schema: StructType | str,
                   fail_fast: bool = False) -> DataFrame:
    """Delimited records bound to ``schema`` by position, without quoting.

    With ``fail_fast`` a record with the wrong field count fails the job.
    """
    return spark.read.csv(path, sep=sep, schema=schema, quote="", escape="",
                          mode="FAILFAST" if fail_fast else "PERMISSIVE")


def read_ratings(spark: SparkSession, path: str, sep: str = "::") -> DataFrame:
    """``user::item::rating::timestamp`` lines as typed ratings; a malformed line fails the job."""
    return read_delimited(spark, path, sep,
                          "user_id long, item_id long, rating float, ts long", fail_fast=True)


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """LIBSVM files as (label, features)."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def read_labeled_points(spark: SparkSession, path: str) -> DataFrame:
    """``label,f1 f2 ...`` lines as (label double, features dense vector)."""
    lines = read_lines(spark, path).where(F.trim("value") != "")
    parts = F.split("value", ",", 2)
    values = F.transform(F.split(F.trim(parts[1]), " +"), lambda x: x.cast("double"))
    return lines.select(parts[0].cast("double").alias("label"), array_to_vector(values).alias("features"))


def read_numeric_vectors(spark: SparkSession, path: str, header_marker: str) -> DataFrame:
    """Comma-separated numbers as dense vectors; lines containing ``header_marker`` are dropped,
    fields are trimmed and empty fields skipped."""
    lines = read_lines(spark, path).where(~F.col("value").contains(header_marker))
    fields = F.filter(F.transform(F.split("value", ","), lambda x: F.trim(x)), lambda x: x != "")
    return lines.select(array_to_vector(F.transform(fields, lambda x: x.cast("double"))).alias("features"))


def sql_query(spark: SparkSession, sql: str, **views: DataFrame) -> DataFrame:
    """Runs ``sql`` after registering each keyword argument as a temporary view of that name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def external_table(spark: SparkSession, name: str, schema_ddl: str, location: str, sep: str | None = ",") -> None:
    """Declares table ``name`` over existing delimited files at ``location`` (no data is moved).

    Values keep their spaces. Without ``sep`` each whole line is the value of one column, empty lines included.
    """
    kind = "text" if sep is None else (
        f"csv OPTIONS (sep '{sep}', quote '', escape '', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false')")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING {kind} LOCATION '{location}'")


def load_overwrite(df: DataFrame, table: str) -> None:
    """Replaces the rows of ``table`` with the rows of ``df`` (columns by position)."""
    df.write.insertInto(table, overwrite=True)


def write_lines(df: DataFrame, path: str, sep: str = "\t", order=None, mode: str = "errorifexists") -> None:
    """Each row as one ``sep``-joined text line, a null as an empty field; with ``order`` the files are
    globally sorted."""
    out = df
    if order is not None:
        out = out.orderBy(*order)
    out.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]).alias("value")) \
       .write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV output, replacing a previous run's output at ``path``."""
    df.write.mode("overwrite").csv(path, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> None:
    """Writes a managed table (Parquet), overwriting or appending."""
    df.write.mode(mode).format("parquet").saveAsTable(name)


def insert_partitioned(df: DataFrame, table: str) -> None:
    """Appends rows to a partitioned table, each to the partition named by its last column."""
    spark = df.sparkSession
    cols = spark.table(table).columns
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    df.select(*cols).write.insertInto(table)
