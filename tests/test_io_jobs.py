import os

import pytest
from pyspark.sql import functions as F

from granary import jobs
from granary.operators import cells as C
from granary.operators import logs as log_ops
from granary.plans import keyed, logs
from granary.sources import files


def test_delimited_round_trip(spark, scratch):
    df = spark.createDataFrame([(1, "a b", 2.5), (2, "", None)], "id long, name string, x double")
    files.write_lines(df, f"{scratch}/out", sep="\t", order=["id"])
    back = files.read_delimited(spark, f"{scratch}/out", "\t", "id long, name string, x double")
    got = sorted((r.id, r.name, r.x) for r in back.collect())
    assert got == [(1, "a b", 2.5), (2, None, None)]


def test_ratings_reader_fails_on_bad_line(spark, scratch):
    path = f"{scratch}/ratings.txt"
    with open(path, "w") as f:
        f.write("1::10::4.5::100\n2::20::3.0::200\n")
    assert files.read_ratings(spark, path).count() == 2
    with open(path, "a") as f:
        f.write("3::oops\n")
    with pytest.raises(Exception):
        files.read_ratings(spark, path).collect()


def test_labeled_points_and_numeric_vectors(spark, scratch):
    with open(f"{scratch}/points.txt", "w") as f:
        f.write("1,0 1 2\n0,2  0 1\n\n")
    pts = files.read_labeled_points(spark, f"{scratch}/points.txt").collect()
    assert [(p.label, list(p.features)) for p in pts] == [(1.0, [0.0, 1.0, 2.0]), (0.0, [2.0, 0.0, 1.0])]
    with open(f"{scratch}/nums.csv", "w") as f:
        f.write("Channel,Region,Milk\n2, 3,,5\n1,1,1\n")
    vecs = files.read_numeric_vectors(spark, f"{scratch}/nums.csv", "Channel").collect()
    assert [list(v.features) for v in vecs] == [[2.0, 3.0, 5.0], [1.0, 1.0, 1.0]]


def test_segmented_load_replaces_rows(spark, tiny, scratch):
    report = jobs.segmented_load(spark, tiny, scratch, table="seg_load_test")
    n = spark.read.parquet(f"{tiny}/segmented_lines.parquet").count()
    assert report["rows"] == n
    stored = [r.content for r in spark.table("seg_load_test").collect()]
    assert sorted(stored) == sorted(r.line for r in spark.read.parquet(f"{tiny}/segmented_lines.parquet").collect())
    files.load_overwrite(spark.createDataFrame([("only line", ["only", "line"], None)],
                                               "content string, words array<string>, category string"), "seg_load_test")
    assert [r.content for r in spark.table("seg_load_test").collect()] == ["only line"]


def test_cell_table_written_sorted_and_scannable(spark, tiny, scratch):
    jobs.contact_cell_table(spark, tiny, scratch)
    written = spark.read.parquet(f"{scratch}/contact_cells")
    assert written.exceptAll(keyed.contacts_to_cells(spark, tiny)).count() == 0
    per_file = {}
    for r in written.select("row_key", F.input_file_name().alias("f")).collect():
        per_file.setdefault(r.f, []).append(r.row_key)
    for keys in per_file.values():
        assert keys == sorted(keys)
    spans = sorted((min(k), max(k)) for k in per_file.values())
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]))


def test_rows_from_cells_undo_cells(spark, odd):
    contacts = spark.read.parquet(f"{odd}/contacts.parquet").where(F.col("phone").isNotNull())
    cells = keyed.contact_cells(contacts)
    rows = keyed.contact_records(cells)
    assert rows.count() == contacts.select("phone").distinct().count()
    assert cells.groupBy("row_key").count().where("count != 4").count() == 0


def test_cell_merge_equals_full_load_for_any_cutoff(spark, odd):
    full = keyed.contacts_to_cells(spark, odd)
    for cutoff in ("2026-02-01 00:00:00", "2026-05-15 12:00:00"):
        merged = keyed.cell_table_merge(spark, odd, cutoff)
        assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0


def test_puts_to_undeclared_family_are_rejected(spark):
    puts = spark.createDataFrame([("k", "other", "q", "v", None)],
                                 "row_key string, family string, qualifier string, value string, version timestamp")
    with pytest.raises(ValueError):
        C.put_cells(None, puts, ("base", "gps"))


def test_key_range_limit_counts_rows(spark):
    cells = spark.createDataFrame(
        [(k, "base", q, "v", None) for k in ("r1", "r10", "r2", "r3") for q in ("a", "b")],
        "row_key string, family string, qualifier string, value string, version timestamp")
    got = C.scan_range(cells, "r1", "r3", None)
    assert sorted({r.row_key for r in got.collect()}) == ["r1", "r10", "r2"]
    limited = C.scan_range(cells, "r1", "r3", 2).collect()
    assert sorted({r.row_key for r in limited}) == ["r1", "r10"] and len(limited) == 4


def test_upsert_is_idempotent_and_order_free(spark, odd, scratch):
    jobs.contacts_upsert(spark, odd, f"{scratch}/one")
    again = jobs.contacts_upsert(spark, odd, f"{scratch}/two", base_path=f"{scratch}/one/contacts_keyed")
    a = spark.read.parquet(f"{scratch}/one/contacts_keyed")
    b = spark.read.parquet(f"{scratch}/two/contacts_keyed")
    assert again["rows"] == a.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    contacts = spark.read.parquet(f"{odd}/contacts.parquet").select(*keyed.CONTACT_FIELDS, "updated_at")
    halves = contacts.randomSplit([0.5, 0.5], seed=3)
    order = [F.col(c) for c in ("updated_at", "name", "address", "gps", "geohash")]
    step = C.upsert_by_key(C.upsert_by_key(None, halves[1], "phone", order), halves[0], "phone", order)
    assert step.exceptAll(a).count() == 0 and a.exceptAll(step).count() == 0


def test_search_export_counts_documents(spark, tiny, scratch):
    report = jobs.search_export(spark, tiny, scratch)
    phones = spark.read.parquet(f"{tiny}/contacts.parquet").where("phone is not null").select("phone").distinct()
    assert report["documents"] == phones.count()
    import json
    doc = json.loads(keyed.cells_to_search_documents(spark, tiny).first().document)
    assert set(doc) == {"phone", "name", "address", "gps", "geohash"}


def _split_messages(spark, src, dst, parts):
    msgs = spark.read.parquet(f"{src}/log_messages.parquet").orderBy("kafka_offset", "kafka_partition")
    pieces = msgs.randomSplit([1.0] * parts, seed=11)
    os.makedirs(dst, exist_ok=True)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(f"{dst}/part{i}")
    return [f"{dst}/part{i}" for i in range(parts)]


def test_copy_keyed_table_filters_and_projects(spark):
    src = spark.createDataFrame([(1, "a1", "x"), (2, "b1", "y"), (1, "a2", "z")],
                                "mykey int, mycolumn string, other string")
    out = C.copy_keyed_table(src, ["mykey", "mycolumn"], "mykey", [F.col("mycolumn")], where_like=("mycolumn", "a%"))
    assert [(r.mykey, r.mycolumn) for r in out.collect()] == [(1, "a2")]


def test_map_lookup_with_default(spark):
    from granary.functions.collections import map_lookup
    df = spark.createDataFrame([([(1, 0.5), (2, 0.7)], 2), ([(1, 0.5)], 3), (None, 1)],
                               "e array<struct<k:int,v:double>>, key int")
    assert [r.v for r in df.select(map_lookup("e", "key", 0.0).alias("v")).collect()] == [0.7, 0.0, 0.0]


def test_insert_partitioned_appends_by_last_column(spark, scratch):
    spark.sql(f"CREATE TABLE part_t (word string, dt string) USING parquet PARTITIONED BY (dt) "
              f"LOCATION '{scratch}/part_t'")
    files.insert_partitioned(spark.createDataFrame([("a", "20260101"), ("b", "20260102")], "word string, dt string"),
                             "part_t")
    files.insert_partitioned(spark.createDataFrame([("c", "20260101")], "word string, dt string"), "part_t")
    got = sorted((r.word, r.dt) for r in spark.table("part_t").collect())
    assert got == [("a", "20260101"), ("b", "20260102"), ("c", "20260101")]


def test_batch_sql_and_folders_add_up_to_running_totals(spark, tiny):
    per_batch = logs.stream_batch_sql_counts(spark, tiny)
    totals = per_batch.groupBy(F.col("word").alias("term")).agg(F.sum("count").alias("count"))
    running = logs.stream_running_term_counts(spark, tiny)
    assert totals.exceptAll(running).count() == 0 and running.exceptAll(totals).count() == 0
    folders = logs.stream_batch_folders(spark, tiny).groupBy("term").agg(F.sum("count").alias("count"))
    assert folders.exceptAll(running).count() == 0


def test_heavy_hitters_close_to_exact(spark, small):
    approx = logs.term_label_counts_approx(spark, small, k=5)
    valid = log_ops.valid_logs(log_ops.classify(log_ops.distinct_messages(
        spark.read.parquet(f"{small}/log_messages.parquet"))))
    exact = log_ops.message_terms(valid, extra=("label",)).groupBy("label", "term").agg(
        F.count(F.lit(1)).alias("exact"))
    joined = approx.join(exact, ["label", "term"]).collect()
    assert joined and all(abs(r.approx_count - r.exact) <= 0.01 * r.exact + 1 for r in joined)
    best = exact.groupBy("label").agg(F.max("exact").alias("m"))
    top1 = approx.where("rank = 1").join(exact, ["label", "term"]).join(best, "label")
    assert top1.where("exact != m").count() == 0


def _stage_in_turns(spark, tiny, scratch, parts):
    # Three arrivals; messages are split at random, so later files carry older (late) messages
    # and some redelivered copies land in a different file from their first delivery.
    staged = _split_messages(spark, tiny, f"{scratch}/staged", parts)
    bus = f"{scratch}/bus"
    os.makedirs(bus)
    schema = spark.read.parquet(f"{tiny}/log_messages.parquet").schema
    for i, part in enumerate(staged):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(f"{part}/{name}", f"{bus}/m{i}-{name}")
        yield bus, schema


def test_libsvm_sql_table_and_csv_round_trips(spark, scratch):
    with open(f"{scratch}/points.libsvm", "w") as f:
        f.write("1 1:0.5 3:2.0\n0 2:1.0\n")
    pts = files.read_libsvm(spark, f"{scratch}/points.libsvm", num_features=4).collect()
    assert [(p.label, p.features.toArray().tolist()) for p in pts] == [
        (1.0, [0.5, 0.0, 2.0, 0.0]), (0.0, [0.0, 1.0, 0.0, 0.0])]
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id long, v string")
    b = spark.createDataFrame([(1, 10.0)], "id long, w double")
    got = files.sql_query(spark, "SELECT a.v, b.w FROM (SELECT * FROM a WHERE id < 5) a JOIN b USING (id)", a=a, b=b)
    assert [tuple(r) for r in got.collect()] == [("x", 10.0)]
    files.save_table(a, "round_trip_t")
    files.save_table(a, "round_trip_t", mode="append")
    assert spark.table("round_trip_t").count() == 4
    files.save_table(a, "round_trip_t")
    assert spark.table("round_trip_t").count() == 2
    files.write_csv(a, f"{scratch}/csv")
    back = files.read_delimited(spark, f"{scratch}/csv", ",", "id long, v string")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "x"), (2, "y")]


def test_kafka_options():
    from granary.streaming.bus import kafka_options
    opts = kafka_options("h1:9092,h2:9092", ["t1", "t2"], max_offsets_per_trigger=1000)
    assert opts["subscribe"] == "t1,t2" and opts["maxOffsetsPerTrigger"] == "1000"
    assert opts["kafka.bootstrap.servers"] == "h1:9092,h2:9092"


def test_only_whole_json_objects_are_valid(spark):
    from granary.operators.logs import classify
    # Made-up messages, most of them broken on purpose.
    good = ['{"word":"a_1"}', '{"word":"a_1"}\n', '\t{"word":"a_1"} ', '{}', '{"label":"x","n":[1,{"m":2}]}']
    bad = ['{"word":"a_1"} junk }', '{"word":"a"}{"word":"b"}', '{"word":"a"}}', "{'word':'a_1'}", '{"word":"a","n":NaN}',
           '{"word":"a"},"end":1}', '{"word":"a"', 'null', '[1]', '5', 'text', '"{}"', '{"word":"a"},"x":{"y":1}']
    rows = [("t", 0, i, v, None) for i, v in enumerate(good + bad + ["", " \n", None])]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string, kafka_ts timestamp")
    got = {r.kafka_offset: r.status for r in classify(df).collect()}
    assert [got[i] for i in range(len(rows))] == ([None] * len(good) + ["MALFORMED_JSON"] * len(bad) + ["EMPTY_MESSAGE"] * 3)


def test_written_values_keep_nulls_and_spaces(spark, scratch):
    df = spark.createDataFrame([(1, None, " z ")], "id int, a string, b string")
    files.write_lines(df, f"{scratch}/lines")
    assert files.read_lines(spark, f"{scratch}/lines").first()[0] == "1\t\t z "
    files.write_csv(df.select("id", "b"), f"{scratch}/csv")
    assert files.read_lines(spark, f"{scratch}/csv").first()[0] == "1, z "


def test_streams_read_tables_of_many_files(spark, tiny, scratch):
    from granary.plans import logs
    spark.read.parquet(f"{tiny}/log_messages.parquet").repartition(4).write.parquet(f"{scratch}/log_messages.parquet")
    for query in (logs.keyword_log_ingest, logs.stream_running_term_counts, logs.stream_producer_hourly_counts):
        one, many = (sorted(map(str, query(spark, d).collect())) for d in (tiny, scratch))
        assert one and one == many
