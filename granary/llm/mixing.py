"""Mixes sources to target weights by weighted fair queueing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.running import add_running_total
from granary.session import scratch_path

MOST_COPIES = 3
TIME_STEPS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Each source's target words, from rows of (_source, _size).

    Sources in code-point order, null last, weigh 1, 2, 3 and so on again. They share all words by
    weight, but none more than ``MOST_COPIES`` times its own; the excess goes to the others by weight.
    """
    by_name, by_room = Window.orderBy("_source"), Window.orderBy("_room", "_source")
    sources = (sizes.groupBy("_source").agg(F.sum("_size").alias("source_size"))
                    .withColumn("_weight", (F.row_number().over(by_name) - 1) % 3 + 1)
                    .withColumn("_most", F.lit(float(MOST_COPIES)) * F.col("source_size"))
                    .withColumn("_room", F.col("_most") / F.col("_weight")))
    everything = Window.partitionBy()
    # Filled in the order of room for each unit of weight, the sources before this one are full.
    level = ((F.sum("source_size").over(everything) - (F.sum("_most").over(by_room) - F.col("_most")))
             / (F.sum("_weight").over(everything) - (F.sum("_weight").over(by_room) - F.col("_weight"))))
    fits = F.when(F.col("_level") <= F.col("_room"), F.col("_level"))
    return (sources.withColumn("_level", level)
                   .withColumn("_level", F.coalesce(F.max(fits).over(everything), F.lit(float("inf"))))
                   .select("_source", "source_size",
                           F.least(F.col("_level") * F.col("_weight"), F.col("_most")).alias("target")))


def plan_mix(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             seed: int = 0) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``copies`` and ``finish``.

    Documents queue in their source in a shuffled order fixed by ``seed``. A copy's virtual finish time is
    the words its source has sent by then, over the source's target; all sources reach their targets
    at time 1. The mix takes copies in the order of finish times until all words are spent, each document
    0 to ``MOST_COPIES`` times; ``finish`` is the time of the first copy. A null text has no
    words and takes no budget; null sources are one source; rows that share a key queue on their own.
    Columns of ``docs`` named like the new ones are replaced.
    """
    made = ("size", "source_size", "target", "copies", "finish")
    sized = (docs.drop(*made)
                 .withColumn("size", count_words(F.col(text)))
                 # Never null, and null sorts last: code points go up to U+10FFFF only.
                 .withColumn("_source", F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1")))
                 .withColumn("_place", F.xxhash64(F.lit(seed), F.col(key), F.col(text))))
    path = scratch_path(spark, "mix-sizes")
    sized.select("_source", F.col("size").alias("_size"), "_place").write.parquet(path)
    sizes = spark.read.parquet(path)
    targets = source_targets(sizes)

    def queued(rows: DataFrame, size: str) -> DataFrame:
        rows = add_running_total(rows, "_source", "_place", F.col(size), "_sent",
                                 sizes.withColumnRenamed("_size", size))
        return (rows.join(F.broadcast(targets), "_source")
                    .withColumn("finish", F.coalesce(F.try_divide("_sent", "target"), F.lit(0.0)))
                    .withColumn("_again", F.coalesce(F.try_divide("source_size", "target"), F.lit(9.0))))

    # Words by time step: all copies that finish by time 1 fit; later ones while words are left.
    times = (queued(sizes, "_size")
             .select("_size", F.explode(F.transform(F.sequence(F.lit(0), F.lit(MOST_COPIES - 1)),
                                                    lambda n: F.col("finish") + n * F.col("_again"))).alias("time"))
             .groupBy(F.ceil(F.col("time") * TIME_STEPS - F.lit(1e-6)).alias("step")).agg(F.sum("_size").alias("words")))
    budget = sizes.agg(F.sum("_size").alias("budget"))
    last = (times.where(F.col("step") <= 2 * TIME_STEPS)
                 .withColumn("spent", F.sum("words").over(Window.orderBy("step"))).crossJoin(F.broadcast(budget))
                 .where(F.col("spent") <= F.col("budget")).agg(F.max("step")).first()[0])
    end = (max(last or 0, TIME_STEPS) + 1e-6) / TIME_STEPS
    taken = [(F.col("finish") + n * F.col("_again") <= end).cast("int") for n in range(MOST_COPIES)]
    return queued(sized, "size").withColumn("copies", sum(taken[1:], taken[0])).drop("_source", "_place", "_sent", "_again")


def mix_documents(spark: SparkSession, docs: DataFrame, **names: str) -> DataFrame:
    """The mix itself: a row of ``docs`` for each copy taken, in the order of finish times."""
    planned = plan_mix(spark, docs, **names)
    step = F.col("source_size") / F.col("target")
    copies = (planned.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
                     .withColumn("_time", F.col("finish") + F.col("_copy") * F.coalesce(step, F.lit(0.0))))
    return copies.repartitionByRange("_time").sortWithinPartitions("_time").select(*docs.columns)
