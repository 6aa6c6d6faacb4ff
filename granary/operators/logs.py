"""Keyword messages from a message bus: identity, parsing, routing and term extraction.

A message is identified by (topic, kafka_partition, kafka_offset); a
redelivered copy is identical and counts once. Its ``value`` is either a JSON
object ``{"word": "term_weight,...", "label": "category"}`` (valid, whatever
keys it has), empty or blank (dead letter ``EMPTY_MESSAGE``) or anything else
(dead letter ``MALFORMED_JSON``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.keys import utc_day_key
from granary.functions.text import piece_term, piece_weight, term_pieces

IDENTITY = ["topic", "kafka_partition", "kafka_offset"]
EMPTY_MESSAGE = "EMPTY_MESSAGE"
MALFORMED_JSON = "MALFORMED_JSON"

LOG_COLUMNS = IDENTITY + ["word", "label", "dt"]
DEAD_COLUMNS = IDENTITY + ["errorlog", "exceptiontype", "dt"]


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message identity."""
    return messages.dropDuplicates(IDENTITY)


def unread_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after the ``next_offset`` of their topic and partition; all where none is stored."""
    stored = positions.groupBy("topic", "kafka_partition").agg(F.max("next_offset").alias("next_offset"))
    return (messages.join(stored, ["topic", "kafka_partition"], "left")
                    .where(F.col("next_offset").isNull() | (F.col("kafka_offset") >= F.col("next_offset")))
                    .select(*messages.columns))


def lost_offsets(messages: DataFrame, positions: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Unbroken runs of offsets without a message, from each stored position to the last message.

    Offsets are compared within blocks, and blocks by their first offset, so that one busy bus
    partition is spread over many tasks.
    """
    part = ["topic", "kafka_partition"]
    before = positions.select(*part, (F.col("next_offset") - 1).alias("kafka_offset"))
    offsets = (unread_messages(messages, positions).select(*IDENTITY).union(before).distinct()
               .withColumn("_block", F.floor(F.col("kafka_offset") / block)))
    blocks = (offsets.groupBy(*part, "_block").agg(F.min("kafka_offset").alias("_first"))
              .select(*part, "_block", F.lead("_first").over(Window.partitionBy(*part).orderBy("_block")).alias("_later")))
    within = Window.partitionBy(*part, "_block").orderBy("kafka_offset")
    following = F.coalesce(F.col("_next"), F.col("_later"))
    return (offsets.withColumn("_next", F.lead("kafka_offset").over(within)).join(blocks, [*part, "_block"])
                   .where(following > F.col("kafka_offset") + 1)
                   .select(*part, (F.col("kafka_offset") + 1).alias("first_offset"), (following - 1).alias("last_offset"),
                           (following - F.col("kafka_offset") - 1).alias("lost")))


# The fields read from a message, plus the parser's record of unparsable input.
MESSAGE_SCHEMA = "value struct<word: string, label: string>, end long, _corrupt_record string"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record",
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def classify(messages: DataFrame) -> DataFrame:
    """Adds ``status`` (null when valid, else the dead-letter code), ``word``, ``label`` and ``dt``.

    Each value is parsed once, as one member of an object that ends with the value's checksum. Only a
    whole JSON object leaves both readable: arrays, scalars, ``null``, broken text and text after the
    object do not. Word and label keep their text, key case matters, extra keys are ignored and JSON
    null reads as null.
    """
    v = F.col("value")
    whole = F.concat(F.lit('{"value":'), v, F.lit(',"end":'), F.crc32(v.cast("binary")), F.lit("}"))
    parsed = messages.select("*", F.from_json(whole, MESSAGE_SCHEMA, _PARSE_OPTIONS).alias("_p"))
    blank = v.isNull() | v.rlike("^\\s*$")
    is_object = F.coalesce(F.col("_p.value").isNotNull() & F.col("_p._corrupt_record").isNull()
                           & (F.col("_p.end") == F.crc32(v.cast("binary")))
                           & (F.size(F.json_object_keys(whole)) == 2), F.lit(False))
    status = (F.when(blank, F.lit(EMPTY_MESSAGE))
               .when(~is_object, F.lit(MALFORMED_JSON)))
    # Filters don't move below an explode. Without it, each later condition on status or word would parse the value again.
    found = F.explode(F.array(F.struct(status.alias("status"), F.col("_p.value.word").alias("word"), F.col("_p.value.label").alias("label"))))
    status, word = F.col("_found.status"), F.col("_found.word")
    return parsed.select(*messages.columns, found.alias("_found")).select(
        *messages.columns, status.alias("status"), F.when(status.isNull(), word).alias("word"),
        F.when(status.isNull() & word.isNotNull(), F.col("_found.label")).alias("label"), utc_day_key("kafka_ts").alias("dt"))


def valid_logs(classified: DataFrame) -> DataFrame:
    """The log-table rows: identity, word, label and day of every valid message."""
    return classified.where(F.col("status").isNull()).select(*LOG_COLUMNS)


def dead_letters(classified: DataFrame) -> DataFrame:
    """The dead-letter rows: identity, raw value, error code and day."""
    return (classified.where(F.col("status").isNotNull())
            .select(*IDENTITY, F.col("value").alias("errorlog"),
                    F.col("status").alias("exceptiontype"), "dt"))


def term_weights(logs: DataFrame) -> DataFrame:
    """One row per valid message and non-empty piece of its word list: term, weight, label."""
    pieces = logs.where(F.col("word").isNotNull()).select(
        *IDENTITY, "label", F.posexplode(term_pieces("word")).alias("pos", "piece"))
    return pieces.select(*IDENTITY, F.col("pos").cast("int").alias("pos"),
                         piece_term(F.col("piece")).alias("term"),
                         piece_weight(F.col("piece")).alias("weight"), "label")


def message_terms(logs: DataFrame, extra=("kafka_ts",)) -> DataFrame:
    """Non-empty terms of every valid message, one row per occurrence."""
    terms = F.transform(term_pieces("word"), piece_term)
    return logs.where(F.col("word").isNotNull()).select(*extra, F.explode(terms).alias("term")).where(F.col("term") != "")
