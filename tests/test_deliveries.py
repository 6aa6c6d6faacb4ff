import glob
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from granary import jobs
from granary.operators.cells import upsert_by_key
from granary.operators.parted import PartedTable
from granary.plans import keyed
from oracle_compare import compare

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_history_equals_its_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    compare(keyed.contact_history(spark, tables), tables, keyed.CONTACT_HISTORY_SQL)


def _files(path):
    return set(glob.glob(f"{path}/**/*.parquet", recursive=True))


def test_small_delivery_writes_only_its_parts(spark, scratch):
    path = os.path.join(scratch, "table")
    rows = spark.range(1000).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
    table = PartedTable(spark, path, rows.schema, "k", parts=16)

    def merge(base, new):
        return upsert_by_key(base, new, "k", [F.col("v")])

    assert table.rows().count() == 0 and table.apply(rows.limit(0), merge) == 0
    assert table.apply(rows, merge) == 16
    before = _files(path)
    small = spark.createDataFrame([("7", 2), ("new", 5), ("8", 0), (None, 9)], "k string, v int")
    assert table.apply(small, merge) <= 3
    assert before < _files(path) and len(_files(path) - before) <= 3
    got = {r.k: r.v for r in table.rows().collect()}
    assert len(got) == table.rows().count() == 1001
    assert (got["7"], got["new"], got["8"], got["9"]) == (2, 5, 1, 1)
    table.apply(small, merge)
    assert {r.k: r.v for r in table.rows().collect()} == got


def test_any_split_into_deliveries_gives_the_same_history(spark, scratch):
    # Made-up contact: details A, A, B, A and a late B between the first two.
    details = ["A", "A", "B", "A"]
    rows = [("1", d, None, None, None, T0 + timedelta(days=2 * i)) for i, d in enumerate(details)]
    rows += [("1", "B", None, None, None, T0 + timedelta(days=1)), ("2", None, None, None, None, T0), (None, "C", None, None, None, T0)]
    schema = "phone string, name string, address string, gps string, geohash string, updated_at timestamp"
    whole = spark.createDataFrame(rows, schema)
    want = sorted(map(tuple, keyed.contact_periods(keyed.merge_contact_versions(None, whole)).collect()), key=str)
    assert [(r[1], (r[5] - want[0][5]).days) for r in want if r[0] == "1"] == [("A", 0), ("A", 2), ("A", 6), ("B", 1), ("B", 4)]
    for i, part in enumerate((rows[3:], rows[:2], rows[1:4])):
        os.makedirs(f"{scratch}/in{i}")
        spark.createDataFrame(part, schema).write.parquet(f"{scratch}/in{i}/contacts.parquet")
        report = jobs.contact_delivery(spark, f"{scratch}/in{i}", f"{scratch}/out", parts=4)
    assert report["contacts"] == 2 and report["periods"] == len(want)
    kept = PartedTable(spark, f"{scratch}/out/contact_history", keyed.merge_contact_versions(None, whole).schema, "phone", 4)
    assert sorted(map(tuple, keyed.contact_periods(kept.rows()).collect()), key=str) == want
