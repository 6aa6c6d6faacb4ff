"""Keyword-log queries: streaming ingest with dead letters, streaming counts and batch reports.

The streaming queries run their job over the ``log_messages`` table read as a
file stream, until all available data is processed, under a fresh folder in
the session's shared checkpoint folder, and return the table the job wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from granary.operators.logs import (DEAD_COLUMNS, IDENTITY, LOG_COLUMNS, classify, dead_letters,
                                    distinct_messages, lost_offsets, message_terms, term_weights,
                                    valid_logs)
from granary.session import scratch_path
from granary.sources.tables import Tables
from granary.streaming import jobs
from granary.streaming.bus import kafka_messages
from granary.streaming.received import BusStore, ingest_bus
from granary.streaming.sinks import read_if_exists, read_latest_snapshot
from granary.streaming.windows import WindowCounts

# --- SQL statements of the same results -------------------------------------

_CLASSIFIED_CTE = """
m AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM log_messages),
c AS (SELECT *,
        CASE WHEN value IS NULL OR regexp_full_match(value, '[ \\t\\n\\r\\f\\x0B]*') THEN 'EMPTY_MESSAGE'
             WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN NULL
             ELSE 'MALFORMED_JSON' END AS status,
        strftime(kafka_ts AT TIME ZONE 'UTC', '%Y%m%d') AS dt
      FROM m),
v AS (SELECT *, json_extract_string(value, '$.word') AS word,
             CASE WHEN json_extract_string(value, '$.word') IS NOT NULL
                  THEN json_extract_string(value, '$.label') END AS label
      FROM c WHERE status IS NULL)"""

_TERMS_CTE = """,
pieces AS (SELECT topic, kafka_partition, kafka_offset, label, kafka_ts,
                  unnest(list_filter(string_split(word, ','), lambda p: p <> '')) AS piece
           FROM v WHERE word IS NOT NULL),
terms AS (SELECT *, trim(CASE WHEN strpos(piece, '_') > 0
                              THEN substr(piece, 1, length(piece) - strpos(reverse(piece), '_'))
                              ELSE piece END) AS term
          FROM pieces)"""

KEYWORD_LOG_INGEST_SQL = "WITH " + _CLASSIFIED_CTE + """
SELECT topic, kafka_partition, kafka_offset, word, label, dt FROM v"""

KEYWORD_DEAD_LETTERS_SQL = "WITH " + _CLASSIFIED_CTE + """
SELECT topic, kafka_partition, kafka_offset, value AS errorlog, status AS exceptiontype, dt
FROM c WHERE status IS NOT NULL"""

DAILY_LABEL_VOLUME_SQL = "WITH " + _CLASSIFIED_CTE + """
SELECT dt, label, count(*) AS messages, count(DISTINCT msg_key) AS producers FROM v GROUP BY dt, label"""

STREAM_TUMBLING_TERM_COUNTS_SQL = "WITH " + _CLASSIFIED_CTE + _TERMS_CTE + """
SELECT time_bucket(INTERVAL '5 seconds', kafka_ts) AS window_start,
       time_bucket(INTERVAL '5 seconds', kafka_ts) + INTERVAL '5 seconds' AS window_end,
       term, count(*) AS "count"
FROM terms WHERE term <> '' GROUP BY 1, 2, 3"""

STREAM_SLIDING_TERM_COUNTS_SQL = "WITH " + _CLASSIFIED_CTE + _TERMS_CTE + """,
spread AS (SELECT time_bucket(INTERVAL '10 seconds', kafka_ts) - INTERVAL (s) SECOND AS window_start, term
           FROM terms, (VALUES (0), (10), (20)) AS o(s) WHERE term <> '')
SELECT window_start, window_start + INTERVAL '30 seconds' AS window_end, term, count(*) AS "count"
FROM spread GROUP BY 1, 2, 3"""

STREAM_RUNNING_TERM_COUNTS_SQL = "WITH " + _CLASSIFIED_CTE + _TERMS_CTE + """
SELECT term, count(*) AS "count" FROM terms WHERE term <> '' GROUP BY term"""

STREAM_MESSAGE_DEDUP_SQL = """
SELECT DISTINCT ON (topic, kafka_partition, kafka_offset)
       topic, kafka_partition, kafka_offset, msg_key, value, kafka_ts
FROM log_messages"""

STREAM_PRODUCER_HOURLY_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM log_messages)
SELECT msg_key, time_bucket(INTERVAL '1 hour', kafka_ts) AS hour_start, count(*) AS messages
FROM m GROUP BY 1, 2"""

KEYWORD_TERM_WEIGHTS_SQL = "WITH " + _CLASSIFIED_CTE + """,
pieces AS (SELECT topic, kafka_partition, kafka_offset, label,
                  list_filter(string_split(word, ','), lambda p: p <> '') AS ps
           FROM v WHERE word IS NOT NULL),
one AS (SELECT topic, kafka_partition, kafka_offset, label,
               unnest(ps) AS piece, unnest(range(len(ps))) AS pos FROM pieces)
SELECT topic, kafka_partition, kafka_offset, CAST(pos AS INTEGER) AS pos,
       trim(CASE WHEN strpos(piece, '_') > 0
                 THEN substr(piece, 1, length(piece) - strpos(reverse(piece), '_'))
                 ELSE piece END) AS term,
       CASE WHEN strpos(piece, '_') > 0
             AND regexp_full_match(trim(split_part(piece, '_', -1)), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
            THEN CAST(trim(split_part(piece, '_', -1)) AS DOUBLE) END AS weight,
       label
FROM one"""

DEAD_LETTER_DAILY_RATE_SQL = "WITH " + _CLASSIFIED_CTE + """
SELECT dt, status AS exceptiontype, count(*) AS messages,
       count(*) / (SELECT count(*) FROM c c2 WHERE c2.dt = c.dt) AS share_of_day
FROM c WHERE status IS NOT NULL GROUP BY dt, status"""

BUS_TOPICS = ("keyword-log", "keyword-log-v2")

BUS_LOSS_REPORT_SQL = """
WITH o AS (
  SELECT topic, kafka_partition, kafka_offset FROM bus_records LEFT JOIN bus_positions USING (topic, kafka_partition)
  WHERE next_offset IS NULL OR kafka_offset >= next_offset
  UNION SELECT topic, kafka_partition, next_offset - 1 FROM bus_positions),
n AS (SELECT *, lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS following FROM o)
SELECT topic, kafka_partition, kafka_offset + 1 AS first_offset, following - 1 AS last_offset,
       following - kafka_offset - 1 AS lost
FROM n WHERE following > kafka_offset + 1"""

# The statement each micro-batch runs, over its terms registered as ``terms``.
BATCH_WORD_COUNT_SQL = "SELECT term AS word, count(*) AS count FROM terms GROUP BY term"


# --- helpers -----------------------------------------------------------------

def _message_schema(spark: SparkSession, base_dir: str) -> StructType:
    return Tables(spark, base_dir).log_messages.schema


def message_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``log_messages`` table of ``base_dir`` read as a file stream."""
    return jobs.table_stream(spark, base_dir, "log_messages", _message_schema(spark, base_dir))


def _batch_classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify(distinct_messages(Tables(spark, base_dir).log_messages))


# --- streaming queries -----------------------------------------------------------

def run_ingest(spark: SparkSession, base_dir: str, root: str | None = None) -> tuple[str, str]:
    """Runs the ingest job over all available messages; returns the log and dead-letter paths."""
    root = root or scratch_path(spark, "keyword-log-ingest")
    log_path, dead_path = f"{root}/logs", f"{root}/dead_letters"
    q = jobs.ingest_logs(message_stream(spark, base_dir), log_path, dead_path, f"{root}/checkpoint")
    q.awaitTermination()
    return log_path, dead_path


def keyword_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid keyword messages as the streaming ingest job wrote them to the day-partitioned log table."""
    log_path, _ = run_ingest(spark, base_dir)
    schema = valid_logs(_batch_classified(spark, base_dir)).schema
    return spark.read.schema(schema).parquet(log_path).select(*LOG_COLUMNS)


def run_bus_ingest(spark: SparkSession, base_dir: str, root: str, topics=BUS_TOPICS, servers: str | None = None) -> BusStore:
    """Stores all unread records of ``topics`` below ``root``, from the live bus at ``servers`` or else the table ``bus_records``.

    A rerun with the same ``root`` goes on where the last one stopped.
    """
    tables = Tables(spark, base_dir)
    if servers:
        # Offsets that expired before they were read are missing in the stored ranges, so they need not end the stream.
        records = kafka_messages(spark, servers, list(topics), fail_on_data_loss=False)
    else:
        records = jobs.table_stream(spark, base_dir, "bus_records", tables.bus_records.schema).where(F.col("topic").isin(*topics))
    store = BusStore(spark, root, tables.bus_positions.where(F.col("topic").isin(*topics)))
    ingest_bus(records, store, f"{root}/checkpoint").awaitTermination()
    return store


def bus_log_ingest(spark: SparkSession, base_dir: str, topics=BUS_TOPICS) -> DataFrame:
    """Every record of ``topics`` since the consumer's stored positions, as the ingest job routed it.

    Status is VALID for rows of the log table, else the code of the dead letter.
    """
    store = run_bus_ingest(spark, base_dir, scratch_path(spark, "bus-log-ingest"), topics)
    routed = classify(Tables(spark, base_dir).bus_records)
    logs = read_if_exists(spark, store.logs, valid_logs(routed).schema)
    dead = read_if_exists(spark, store.dead_letters, dead_letters(routed).schema)
    if logs is None or dead is None:  # the stream had no records
        return routed.select(*IDENTITY, "status", "word", "label", "dt").limit(0)
    nothing = F.lit(None).cast("string")
    return logs.select(*IDENTITY, F.lit("VALID").alias("status"), "word", "label", "dt").union(
        dead.select(*IDENTITY, "exceptiontype", nothing, nothing, "dt"))


def bus_loss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of bus offsets that expired or went missing before the consumer read them."""
    tables = Tables(spark, base_dir)
    return lost_offsets(tables.bus_records, tables.bus_positions)


def keyword_dead_letters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unusable keyword messages with their error code and day."""
    return dead_letters(_batch_classified(spark, base_dir)).select(*DEAD_COLUMNS)


def keyword_term_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term, weight and label of every piece of every valid message's word list."""
    return term_weights(valid_logs(_batch_classified(spark, base_dir)))


def daily_label_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages and distinct producers per day and label."""
    valid = _batch_classified(spark, base_dir).where(F.col("status").isNull())
    return (valid.groupBy("dt", "label")
                 .agg(F.count(F.lit(1)).alias("messages"),
                      F.count_distinct("msg_key").alias("producers")))


def dead_letter_daily_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and error code, the dead letters and their share of that day's distinct messages.

    A rising share flags a producer sending broken payloads; both counts come
    from one pass, grouped by day, with the day totals joined back.
    """
    classified = _batch_classified(spark, base_dir)
    per_day = classified.groupBy("dt").agg(F.count(F.lit(1)).alias("_day"))
    dead = (classified.where(F.col("status").isNotNull())
            .groupBy("dt", F.col("status").alias("exceptiontype"))
            .agg(F.count(F.lit(1)).alias("messages")))
    return (dead.join(per_day, "dt")
                .select("dt", "exceptiontype", "messages",
                        (F.col("messages") / F.col("_day")).alias("share_of_day")))


def _snapshot_query(spark: SparkSession, base_dir: str, name: str, build) -> DataFrame:
    root = scratch_path(spark, name)
    counts = build(message_stream(spark, base_dir))
    q = jobs.snapshot_stream(counts, f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return read_latest_snapshot(spark, f"{root}/out", counts.schema)


def stream_tumbling_term_counts(spark: SparkSession, base_dir: str, window: str = "5 seconds") -> DataFrame:
    """Streaming keyword-term counts per tumbling window of bus time."""
    return _snapshot_query(spark, base_dir, "tumbling-term-counts",
                           lambda s: jobs.term_counts(s, window=window))


def stream_sliding_term_counts(spark: SparkSession, base_dir: str, window: str = "30 seconds",
                               slide: str = "10 seconds") -> DataFrame:
    """Streaming keyword-term counts per sliding window of bus time.

    The stream counts slots of bus time; windows are put together from them when they are read.
    """
    slots = _snapshot_query(spark, base_dir, "sliding-term-counts",
                            lambda s: jobs.term_counts(s, window=jobs.slot_length(spark, window, slide)))
    return jobs.windows_of_slots(slots, window, slide)


def stream_sliding_term_counts_bounded(spark: SparkSession, base_dir: str, lateness: int = 3 * 86_400) -> DataFrame:
    """Sliding counts as above, with a running state of ``lateness`` seconds; later messages still count."""
    root = scratch_path(spark, "bounded-term-counts")
    store = WindowCounts(spark, root, lateness=lateness)
    ingest_bus(message_stream(spark, base_dir), store, f"{root}/checkpoint").awaitTermination()
    return store.counts()


def stream_running_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Checkpointed running total of every keyword term over the whole stream."""
    return _snapshot_query(spark, base_dir, "running-term-counts", lambda s: jobs.term_counts(s))


def stream_producer_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming count of distinct messages per producer and UTC hour of bus time."""
    return _snapshot_query(spark, base_dir, "producer-hourly-counts", jobs.producer_hourly_counts)


def stream_message_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bus message exactly once, as the streaming dedup job stored it."""
    root = scratch_path(spark, "message-dedup")
    q = jobs.dedup_messages(message_stream(spark, base_dir), f"{root}/messages", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(_message_schema(spark, base_dir)).parquet(f"{root}/messages")


def stream_batch_sql_counts(spark: SparkSession, base_dir: str, sql: str = BATCH_WORD_COUNT_SQL) -> DataFrame:
    """Word counts computed by SQL on each micro-batch, with the batch id."""
    root = scratch_path(spark, "batch-sql-counts")
    q = jobs.batch_sql(message_stream(spark, base_dir), sql, "terms", f"{root}/out", f"{root}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out").select("batch_id", "word", "count")


def stream_batch_folders(spark: SparkSession, base_dir: str, suffix: str = "parquet") -> DataFrame:
    """Term counts of each micro-batch as written to its own ``prefix-<batch>.suffix`` folder."""
    root = scratch_path(spark, "batch-folders")
    prefix = f"{root}/terms"
    q = jobs.batch_folders(message_stream(spark, base_dir), prefix, suffix, f"{root}/checkpoint",
                           show=False)
    q.awaitTermination()
    written = spark.read.parquet(f"{prefix}-*.{suffix}").withColumn("_file", F.input_file_name())
    batch = F.regexp_extract("_file", r"terms-(\d+)\." + suffix, 1).cast("long")
    return written.select(batch.alias("batch_id"), "term", "count")


def term_label_counts_approx(spark: SparkSession, base_dir: str, k: int = 20,
                             max_items: int = 10_000) -> DataFrame:
    """Approximate top-k keyword terms per label, from a mergeable frequent-items sketch.

    Each task keeps a bounded sketch per label, so a label holding most of
    the log costs no more memory than any other.
    """
    valid = valid_logs(_batch_classified(spark, base_dir))
    terms = message_terms(valid, extra=("label",))
    top = terms.groupBy("label").agg(F.expr(f"approx_top_k(term, {k}, {max_items})").alias("_top"))
    return (top.select("label", F.posexplode("_top").alias("pos", "t"))
               .select("label", F.col("t.item").alias("term"),
                       F.col("t.count").alias("approx_count"), (F.col("pos") + 1).cast("int").alias("rank")))
