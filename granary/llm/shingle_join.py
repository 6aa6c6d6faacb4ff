"""Joins documents whose shingle sets have a Jaccard similarity of at least a threshold.

Sets are put in one global order, shingles of many documents last. Two similar sets then share a
shingle near their start, so only documents that do are compared. Comparing goes by prefix trees:
the partners of one document, sorted in the global order, are the leaves of a tree from left to right;
a partner takes over the overlap of the path it shares with the one before and is left as soon as the
shingles still to come can't reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.components import connected_components
from granary.llm.shingles import shingle_sets
from granary.session import scratch_path

PERCENT = 75
# Frequencies only order the sets: one text in SAMPLED is counted, and at most MAX_COMMON shingles
# seen COMMON times or more go last. Any order gives the same links.
SAMPLED = 4
COMMON = 4
MAX_COMMON = 500_000
BROADCAST_ROWS = 1_000_000
# In groups larger than this, sets are paired by what sets them apart from the first of the group.
LARGE_GROUP = 64


def _rows(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        columns = [column.to_pylist() for column in batch.columns]
        yield from zip(zip(*columns[:-1], strict=True), columns[-1], strict=True)


def common_shingles(texts: DataFrame) -> np.ndarray:
    """The sorted hashes of shingles that many of the sampled texts have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, hashes in shingle_sets(_rows(batches)):
            held.append(hashes)
            size += len(hashes)
            if size > 2_000_000:
                yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(np.concatenate(held), return_counts=True))], ["h", "n"])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(np.concatenate(held), return_counts=True))], ["h", "n"])

    sample = texts.where(F.pmod("text_hash", F.lit(SAMPLED)) == 0).select("text_hash", "text")
    found = (sample.mapInArrow(count, "h long, n long").groupBy("h").agg(F.sum("n").alias("n"))
                   .where(F.col("n") >= COMMON).orderBy(F.desc("n"), "h").limit(MAX_COMMON).select("h").toArrow())
    return np.sort(found["h"].to_numpy())


def in_global_order(hashes: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common) or not len(hashes):
        return hashes
    late = common[np.minimum(np.searchsorted(common, hashes), len(common) - 1)] == hashes
    return np.concatenate([hashes[~late], hashes[late]])


def set_id(hashes: np.ndarray) -> int | None:
    """One number for a set: texts with equal sets share it."""
    return int.from_bytes(blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True) if len(hashes) else None


def _write_prefixes(texts: DataFrame, common: np.ndarray, path: str) -> None:
    """Each document's set in short: its id, size and the start that any similar set must meet."""

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list = []
        for (key, text_hash), hashes in shingle_sets(_rows(batches)):
            n = len(hashes)
            start = in_global_order(hashes, common)[:n - (PERCENT * n + 99) // 100 + 1]
            out.append((key, text_hash, n, set_id(hashes), start))
            if len(out) == 2000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    def batch_of(rows: list) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        types = [pa.int64()] * 4 + [pa.list_(pa.int64())]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["key", "text_hash", "n", "set", "start"])

    (texts.select("key", "text_hash", "text")
          .mapInArrow(shorten, "key long, text_hash long, n long, set long, start array<long>").write.parquet(path))


def overlap_with(leader: np.ndarray, partners: Iterator[np.ndarray]) -> Iterator[bool]:
    """Whether each partner is similar to the leader. Partners come in the order of their tree."""
    inside = np.sort(leader)
    path, shared = np.zeros(0, np.int64), np.zeros(1, np.int64)
    for partner in partners:
        needed = -(-PERCENT * (len(inside) + len(partner)) // (100 + PERCENT))
        n = min(len(path), len(partner))
        parted = np.flatnonzero(path[:n] != partner[:n])
        depth = int(parted[0]) if len(parted) else n
        if shared[depth] + min(len(partner) - depth, len(inside)) < needed:
            path, shared = path[:depth], shared[:depth + 1]
            yield False
            continue
        rest = partner[depth:]
        hits = inside[np.minimum(np.searchsorted(inside, rest), len(inside) - 1)] == rest
        path, shared = partner, np.concatenate([shared[:depth + 1], shared[depth] + np.cumsum(hits)])
        yield bool(shared[-1] >= needed)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (a, b, set of a, set of b), sorted by a and then set of b, the links (a, b)."""
    for batch in batches:
        a, b = batch[0].to_numpy(), batch[1].to_numpy()
        sets = [[column[i].values.to_numpy() for i in range(len(a))] for column in (batch[2], batch[3])]
        runs = np.flatnonzero(np.diff(a, prepend=a[0] + 1 if len(a) else 0))
        keep = [ok for i, j in zip(runs, np.append(runs[1:], len(a)), strict=True)
                for ok in overlap_with(sets[0][i], iter(sets[1][i:j]))]
        yield pa.RecordBatch.from_arrays([pa.array(a[keep]), pa.array(b[keep])], ["a", "b"])


def _meeting(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The pairs that share as many shingles at their starts as similar sets of their sizes must."""
    ends = pairs.select("a").union(pairs.select("b")).distinct().toDF("set")
    held = (members.join(ends, "set").groupBy("set").agg(F.flatten(F.collect_list(F.expr(
        "transform(sequence(1L, shingles), i -> xxhash64(g, i))"))).alias("starts")))
    needed = f"(({PERCENT} * (n_a + n_b) + {99 + PERCENT}) div {100 + PERCENT})"
    return (pairs.join(held.toDF("a", "of_a"), "a").join(held.toDF("b", "of_b"), "b")
                 .where(f"size(array_intersect(of_a, of_b)) > {needed} - ({PERCENT} * greatest(n_a, n_b) + 99) div 100")
                 .select("a", "b"))


def _whole_sets(texts: DataFrame, classes: DataFrame, sets: DataFrame, common: np.ndarray) -> DataFrame:
    """(set, hashes in the global order) of the named sets, each read again from one text."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, hashes in shingle_sets(_rows(batches)):
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_id(hashes)], pa.int64()), pa.array([in_global_order(hashes, common)], pa.list_(pa.int64()))],
                ["set", "hashes"])

    wanted = sets.distinct().join(classes, "set").select("row.*").checkpoint()
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    same = texts["text_hash"].eqNullSafe(wanted["text_hash"]) & texts["key"].eqNullSafe(wanted["key"])
    return (texts.join(wanted, same, "left_semi").select("text_hash", "text")
                 .mapInArrow(whole, "set long, hashes array<long>").dropDuplicates(["set"]))


def _apart(texts: DataFrame, classes: DataFrame, members: DataFrame, common: np.ndarray) -> DataFrame:
    """The pairs (a, b) of large groups that no link has joined yet and that may still be similar.

    One of the two is not similar to the first set of the group. What they share beyond that set must
    then make up for it, so they meet by the shingles that it lacks. Copies of one text with many
    changes of their own have none in common and are never paired.
    """
    first = members.where("place = 1").select("g", F.col("set").alias("lead"), F.col("part").alias("lead_part"))
    inside = (members.join(first, "g").where("set != lead").groupBy("lead", "set")
                     .agg(F.first("n").alias("n"), F.first("part").alias("part"), F.first(F.expr("part != lead_part")).alias("away")))
    inside = inside.join(inside.where("away").select("lead").distinct(), "lead", "left_semi").checkpoint()
    hashes = _whole_sets(texts, classes, inside.select("set").union(inside.select("lead")), common)
    changed = (inside.join(hashes, "set").join(hashes.toDF("lead", "of_lead"), "lead")
                     .select("lead", "set", "n", "part", "away", F.array_except("hashes", "of_lead").alias("own"))
                     .withColumn("kept", F.col("n") - F.size("own")).checkpoint())

    def paired(rows: DataFrame, shared: str, *on: str) -> DataFrame:
        """Pairs of one ``lead``, and of equal ``on``, that are similar if they share ``shared`` shingles."""
        columns = ("set", "n", "part", "kept", "left")
        return (rows.where("away").select("lead", *on, *[F.col(c).alias(f"{c}_a") for c in columns])
                    .join(rows.select("lead", *on, "away", *[F.col(c).alias(f"{c}_b") for c in columns]), ["lead", *on])
                    .where("part_a != part_b AND (set_a < set_b OR NOT away)")
                    .where(f"{PERCENT} * (n_a + n_b) <= {100 + PERCENT} * ({shared})"))

    by_lead = paired(changed.withColumn("left", F.lit(0)), "least(kept_a, kept_b)")
    # Where two sets meet first in the global order, no more than the shorter rest can still follow. Frequent
    # shingles come last, so sets that have only those in common don't meet. Those behind the last place at
    # which any similar set must have met are left out.
    met = (changed.select("*", F.posexplode("own").alias("place", "h")).withColumn("left", F.size("own") - F.col("place"))
                  .where(f"left >= greatest(1, ({PERCENT} * n + 99) div 100 - kept)"))
    by_own = paired(met, "least(kept_a, kept_b) + least(left_a, left_b)", "h")
    ends = ["set_a", "set_b", "n_a", "n_b"]
    return by_lead.select(*ends).union(by_own.select(*ends)).distinct().toDF("a", "b", "n_a", "n_b")


def _links(texts: DataFrame, classes: DataFrame, pairs: DataFrame, common: np.ndarray) -> DataFrame:
    """The pairs (a, b) of sets that are similar."""
    hashes = _whole_sets(texts, classes, pairs.select("a").union(pairs.select("b")).toDF("set"), common)
    return (pairs.join(hashes.toDF("b", "of_b"), "b").join(hashes.toDF("a", "of_a"), "a")
                 .select("a", "b", "of_a", "of_b").sortWithinPartitions("a", "of_b").mapInArrow(_similar, "a long, b long"))


def _together(members: DataFrame, first: str) -> DataFrame:
    """The pairs (a, b) between members of one group but of different parts, ``first`` choosing a."""
    return (members.alias("p").where(first).join(members.alias("q"), "g").where(
        f"p.place < q.place AND p.part != q.part AND 100 * least(p.n, q.n) >= {PERCENT} * greatest(p.n, q.n)")
        .selectExpr("p.set AS a", "q.set AS b", "p.n AS n_a", "q.n AS n_b").distinct())


def _compared(texts: DataFrame, classes: DataFrame, members: DataFrame, pairs: DataFrame, common: np.ndarray, path: str) -> DataFrame:
    """The links among ``pairs``."""
    _meeting(pairs.checkpoint(), members).write.parquet(path)
    return _links(texts, classes, members.sparkSession.read.parquet(path), common).checkpoint()


def _grouped(spark: SparkSession, docs: DataFrame, key: str, text: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Each row's set of shingles, the distinct sets, and the components (set, component) of those with links."""
    texts = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(F.col(text)).alias("text_hash"),
                        F.col(text).alias("text"))
    common = common_shingles(texts)
    path = scratch_path(spark, "shingles")
    _write_prefixes(texts, common, f"{path}/prefixes")
    sets = spark.read.parquet(f"{path}/prefixes")
    classes = (sets.where("set IS NOT NULL").groupBy("set")
                   .agg(F.min("key").alias("first_key"), F.max(F.struct("key", "text_hash")).alias("row")))

    # Sets that start with a common shingle are candidates. Shingles that gather the same sets make one group.
    same = Window.partitionBy("h")
    starts = (sets.where("set IS NOT NULL").select("set", "n", "start").dropDuplicates(["set"])
                  .select("set", "n", F.explode("start").alias("h"))
                  .withColumn("_n", F.count(F.lit(1)).over(same)).where("_n > 1")
                  .withColumn("_sum", F.sum(F.shiftright(F.xxhash64("set"), 20)).over(same)))
    members = (starts.groupBy("_n", "_sum", "set", "n").agg(F.count(F.lit(1)).alias("shingles"))
                     .withColumn("g", F.xxhash64("_n", "_sum"))
                     .withColumn("_met", F.sum(F.col("_n") * F.col("shingles")).over(Window.partitionBy("set"))))
    # The set that meets the most others leads its groups: of near copies, what they were copied from.
    (members.withColumn("place", F.row_number().over(Window.partitionBy("g").orderBy(F.desc("_met"), "set")))
            .select("g", "set", "n", "shingles", "place", "_n").write.parquet(f"{path}/members"))
    members = spark.read.parquet(f"{path}/members")

    # Every set is compared with the first of its groups, which joins most copies. Then the pairs
    # follow that no link has joined yet: all of them in small groups, those that can be similar in large ones.
    pairs = _together(members.withColumn("part", F.col("set")), "p.place = 1")
    links = _compared(texts, classes, members, pairs, common, f"{path}/pairs-1")
    part_of = connected_components(links)
    rest = members.join(part_of, members["set"] == part_of["node"], "left").withColumn("part", F.coalesce("component", "set"))
    pairs = _together(rest.where(F.col("_n") <= LARGE_GROUP), "p.place > 1").union(
        _apart(texts, classes, rest.where(F.col("_n") > LARGE_GROUP), common))
    part_of = connected_components(links.union(_compared(texts, classes, members, pairs, common, f"{path}/pairs-2")))

    return sets, classes, part_of.toDF("set", "component")


def near_duplicates(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for each document.

    Documents link when their sets of five-word shingles have a Jaccard similarity of 0.75 or more;
    ``component_id`` is the smallest key that links reach. Documents without words link with nothing.
    Null keys never name a component that has another key; rows that share a key count one by one.
    """
    sets, classes, part_of = _grouped(spark, docs, key, text)
    linked = part_of.join(classes, "set")
    roots = linked.groupBy("component").agg(F.min("first_key").alias("root"))
    named = classes.join(linked.join(roots, "component").select("set", "root"), "set", "left").select(
        "set", F.coalesce("root", "first_key").alias("component_id"))
    return sets.join(named, "set", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "key").alias("component_id"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest key.

    Rows are told apart by key and text, so different texts that share a key, or have none, are judged one by
    one. A row without a key stays only if no row of its group has one. Of repeated rows one stays.
    """
    sets, _, part_of = _grouped(spark, docs, key, text)
    path = scratch_path(spark, "groups")
    (sets.join(part_of, "set", "left").select("key", "text_hash", F.coalesce("component", "set").alias("group"))
         .write.parquet(path))
    rows = spark.read.parquet(path)
    row = F.struct(F.isnull("key").alias("no_key"), "key", "text_hash")
    first = rows.where("group IS NOT NULL").groupBy("group").agg(F.min(row).alias("first"))
    copies = rows.join(first, "group").where(row != F.col("first")).select("key", F.col("text_hash").alias("_hash")).distinct()
    copies = copies.withColumnRenamed("key", "_key")
    # Rows that their key doesn't tell apart are few; only they are compared by text.
    shared = rows.groupBy("key").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col("key").alias("_key"))
    if copies.count() <= BROADCAST_ROWS:
        copies = F.broadcast(copies)
    kept = docs.join(copies, F.col(key).eqNullSafe(F.col("_key")) & (F.xxhash64(F.col(text)) == F.col("_hash")), "left_anti")
    if shared.isEmpty():
        return kept
    same = F.col(key).eqNullSafe(F.col("_key"))
    return kept.join(shared, same, "left_anti").union(kept.join(shared, same, "left_semi").dropDuplicates([key, text]))
