"""Live stream sources: a Kafka topic or a text socket, shaped like the ``log_messages`` table.

The Kafka source needs the ``spark-sql-kafka`` package on the cluster's
classpath. Either source feeds the jobs of ``granary.streaming.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_options(servers: str, topics: str | list[str], starting: str = "earliest",
                  max_offsets_per_trigger: int | None = None, fail_on_data_loss: bool = True) -> dict[str, str]:
    """Reader options for one or more topics (comma-separated or a list).

    The stream fails when offsets it still needs have expired, unless told to go on without them.
    """
    topics = topics if isinstance(topics, str) else ",".join(topics)
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topics, "startingOffsets": starting,
            "failOnDataLoss": "true" if fail_on_data_loss else "false"}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_messages(spark: SparkSession, servers: str, topics: str | list[str], **kwargs) -> DataFrame:
    """Bus messages with the columns of ``log_messages``: topic, partition, offset, key, value, time."""
    raw = spark.readStream.format("kafka").options(**kafka_options(servers, topics, **kwargs)).load()
    return raw.select("topic", F.col("partition").alias("kafka_partition"),
                      F.col("offset").alias("kafka_offset"), F.col("key").cast("string").alias("msg_key"),
                      F.col("value").cast("string").alias("value"), F.col("timestamp").alias("kafka_ts"))


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a socket with their arrival time (for tests and demos only: not replayable)."""
    raw = (spark.readStream.format("socket").option("host", host).option("port", port)
           .option("includeTimestamp", True).load())
    return raw.select("value", F.col("timestamp").alias("kafka_ts"))
