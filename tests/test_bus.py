"""Reading a message bus from stored positions, and the offsets it lost, on made-up records."""

import pytest

from granary import jobs
from granary.operators.logs import IDENTITY, lost_offsets
from granary.plans import keyed, logs
from granary.streaming.bus import kafka_options

RECORD = "topic string, kafka_partition long, kafka_offset long, msg_key string, value string, kafka_ts timestamp"
POSITION = "topic string, kafka_partition long, next_offset long"


@pytest.fixture
def bus(spark, scratch):
    """Partition 0 has a position, 1 has none, 2 is read to its end; an unknown topic and a repeated record."""
    values = [("keyword-log", 0, 1, '{"word":"old"}'), ("keyword-log", 0, 5, '{"word":"a_1","word":"b_1","label":"x"}'),
              ("keyword-log", 0, 6, '{"word":"a_1","n":NaN}'), ("keyword-log", 0, 6, '{"word":"a_1","n":NaN}'),
              ("keyword-log", 0, 9, " \n"), ("keyword-log", 1, 4, ' {"label":"x"}\n'), ("keyword-log", 1, 5, None),
              ("keyword-log", 2, 7, "{}"), ("other", 0, 2, "[]"), ("other", 0, 4, "{}")]
    records = spark.createDataFrame([(t, p, o, "k", v) for t, p, o, v in values], RECORD.rpartition(",")[0])
    records.selectExpr("*", "timestamp'2026-01-02 03:04:05' AS kafka_ts").repartition(3).write.parquet(f"{scratch}/bus_records.parquet")
    spark.createDataFrame([("keyword-log", 0, 3), ("keyword-log", 2, 8), ("gone", 0, 5)], POSITION).write.parquet(
        f"{scratch}/bus_positions.parquet")
    return scratch


def test_ingest_resumes_at_the_stored_positions(spark, bus):
    got = {tuple(r) for r in logs.bus_log_ingest(spark, bus).collect()}
    day = "20260102"
    assert got == {("keyword-log", 0, 5, "VALID", "b_1", "x", day), ("keyword-log", 0, 6, "MALFORMED_JSON", None, None, day),
                   ("keyword-log", 0, 9, "EMPTY_MESSAGE", None, None, day), ("keyword-log", 1, 4, "VALID", None, None, day),
                   ("keyword-log", 1, 5, "EMPTY_MESSAGE", None, None, day)}


def part_of_bus(records, offsets):
    return records.where(f"kafka_offset BETWEEN {offsets[0]} AND {offsets[1]}")


def stored_records(spark, store):
    tables = [spark.read.parquet(path).select(*IDENTITY) for path in (store.logs, store.dead_letters)]
    return sorted(map(tuple, tables[0].union(tables[1]).collect()))


def test_job_reports_positions_and_resumes(spark, bus):
    report = jobs.bus_ingest(spark, bus, f"{bus}/out")
    assert report == {"positions": {"keyword-log/0": 10, "keyword-log/1": 6, "keyword-log/2": 8}, "lost_offsets": 4}
    assert jobs.bus_ingest(spark, bus, f"{bus}/out") == report


def test_options_of_the_live_bus():
    options = kafka_options("host:9092", ["a", "b"], fail_on_data_loss=False)
    assert options == {"kafka.bootstrap.servers": "host:9092", "subscribe": "a,b", "startingOffsets": "earliest", "failOnDataLoss": "false"}


def test_lost_offsets_by_hand(spark, bus):
    expected = [("keyword-log", 0, 3, 4, 2), ("keyword-log", 0, 7, 8, 2), ("other", 0, 3, 3, 1)]
    assert sorted(map(tuple, logs.bus_loss_report(spark, bus).collect())) == expected
    tables = [spark.read.parquet(f"{bus}/{name}.parquet") for name in ("bus_records", "bus_positions")]
    assert sorted(map(tuple, lost_offsets(*tables, block=2).collect())) == expected


def test_longer_geohash_prefix_gives_a_subset(spark, odd):
    every, some = (set(keyed.contact_geohash_prefix_cells(spark, odd, p).collect()) for p in ("", "wx"))
    assert some <= every and len(every) == 2 * len({r.row_key for r in every})
