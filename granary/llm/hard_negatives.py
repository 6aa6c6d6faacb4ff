"""Mines hard negatives: rows of another label that score nearly as high with an anchor as its positives do.

Scores are exact integers. Vectors are scaled to whole numbers and multiplied modulo several small
primes in single precision, where every sum stays below 2**24 and so loses nothing; the Chinese
remainder theorem puts the signed scores together again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.session import scratch_path

#: Residues lie within half a prime of zero, so 64 of their products add up to less than 2**24.
PRIMES = (1021, 1019, 1013, 1009, 997, 991, 983)
PRIME_DIMENSIONS = 64
#: Scaled components are cut to this size, so that scores fit into 64 bits.
LARGEST = 2**24
#: Anchors that meet all rows in one pass, and the sizes of a block of scores.
PASS_ANCHORS = 32_768
BLOCK_ANCHORS, BLOCK_ROWS = 256, 8_192
NONE = np.iinfo(np.int64).min


def _residues(x: np.ndarray, prime: int) -> np.ndarray:
    return ((x + prime // 2) % prime - prime // 2).astype(np.float32)


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner products of all rows of two matrices of whole numbers."""
    largest = float(np.sqrt((a.astype(float) ** 2).sum(1).max(initial=0)) * np.sqrt((b.astype(float) ** 2).sum(1).max(initial=0)))
    scores, modulus = np.zeros((len(a), len(b)), np.int64), 1
    for prime in PRIMES:
        part = np.zeros((len(a), len(b)), np.int64)
        for at in range(0, a.shape[1], PRIME_DIMENSIONS):
            some = slice(at, at + PRIME_DIMENSIONS)
            part += (_residues(a[:, some], prime) @ _residues(b[:, some], prime).T).astype(np.int64)
        # What is still missing is a multiple of the primes so far; its factor is known modulo this prime.
        factor = (part - scores) % prime * pow(modulus, -1, prime) % prime
        scores += modulus * np.where(factor > prime // 2, factor - prime, factor)
        modulus *= prime
        if modulus > 2.001 * largest + 2:
            break
    return scores


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores of each row and their ids, of equal scores those that come first; NONE fills up."""
    if scores.shape[1] > k:
        last = np.partition(scores, -k, 1)[:, -k, None]
        above, equal = scores > last, scores == last
        kept = above | equal & (np.cumsum(equal, 1) <= k - above.sum(1, keepdims=True))
        columns = np.nonzero(kept)[1].reshape(-1, k)
        scores = np.take_along_axis(scores, columns, 1)
        ids = np.take_along_axis(ids, columns, 1) if ids.ndim == 2 else ids[columns]
    return scores, np.broadcast_to(ids, scores.shape)


def _matrix(values: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; shorter ones are filled up with zeros."""
    out, sizes = np.zeros((len(values), width), np.int64), values.value_lengths().to_numpy()
    out[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy()
    return out


def _top(rows: DataFrame, anchors: pa.Table, queries: np.ndarray, k: int, allowed: Callable, schema: str) -> DataFrame:
    """For each query, a row number of ``anchors``, the k highest scores among the rows that it allows.

    Every task keeps the best of its own rows, so it hands on k rows for each query at most.
    ``allowed(scores, queries, ids, labels)`` tells which of a block's rows each query may take.
    """
    ids, vectors = anchors["id"].to_numpy(), anchors["vector"].combine_chunks()
    width = int(vectors.value_lengths().to_numpy().max(initial=0))
    used = _matrix(vectors, width)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(queries), k), NONE), np.zeros((len(queries), k), np.int64)
        for batch in batches:
            for block in (batch.slice(i, BLOCK_ROWS) for i in range(0, batch.num_rows, BLOCK_ROWS)):
                block = block.sort_by("id")
                found, labels = block["id"].to_numpy(), block["label"].to_numpy()
                longest = int(block["vector"].value_lengths().to_numpy().max())
                shared = _matrix(block["vector"], max(width, longest))[:, :width]
                for at in range(0, len(queries), BLOCK_ANCHORS):
                    some = slice(at, at + BLOCK_ANCHORS)
                    own, back = np.unique(queries[some], return_inverse=True)
                    scores = exact_products(used[own], shared)[back]
                    scores[~allowed(scores, np.arange(len(queries))[some], found, labels)] = NONE
                    scores, chosen = _best(scores, found, k)
                    both = np.concatenate([best[0][some], scores], 1), np.concatenate([best[1][some], chosen], 1)
                    order = np.argsort(both[1], 1, kind="stable")
                    best[0][some], best[1][some] = _best(*(np.take_along_axis(x, order, 1) for x in both), k)
        query, place = np.nonzero(best[0] > NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(ids[queries[query]]), pa.array(best[1][query, place]), pa.array(best[0][query, place])],
            ["query", "anchor_id", "id", "score"])

    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(scan, schema).withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k))


def hard_negatives(spark: SparkSession, vectors: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label",
                   embedding: str = "embedding", scale: int = 256, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that ``anchors`` selects.

    A score is the inner product of two vectors whose components were multiplied by ``scale`` and rounded
    down. An anchor's positives are the ``positives`` other rows of its label that score highest. For each
    of them follow the ``negatives`` highest rows of other labels that score ``window`` percent of it. Ties go
    to the smaller key. Rows without key, label or vector, and those with a null or non-finite component,
    take no part; of rows that share a key, the smallest counts. Shorter vectors count as filled up with zeros.

    Anchors are sent to the rows, a bounded number in each pass over the stored rows.
    """
    x = F.col(embedding).cast("array<double>")
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    scaled = F.transform(x, lambda v: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(v * scale))).cast("long"))
    row = F.struct(F.xxhash64(label).alias("label"), scaled.alias("vector"), anchors.alias("anchor"))
    path = scratch_path(spark, "negatives")
    (vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable)
            .groupBy(F.col(key).cast("long").alias("id")).agg(F.min(row).alias("row")).select("id", "row.*").write.parquet(f"{path}/rows"))
    stored = spark.read.parquet(f"{path}/rows")
    rows, chosen = stored.select("id", "label", "vector"), stored.where("anchor").select("id", "label", "vector")
    passes = -(-chosen.count() // PASS_ANCHORS)
    schema = "query long, anchor_id long, id long, score long"
    for n in range(passes):
        some = chosen.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == n).toArrow().combine_chunks()
        ids, labels = some["id"].to_numpy(), some["label"].to_numpy()

        def alike(scores, queries, found, others, ids=ids, labels=labels):
            return (labels[queries, None] == others) & (ids[queries, None] != found)

        best = _top(rows, some, np.arange(len(ids)), positives, alike, schema).orderBy("query", "rank").toArrow()
        of, high = best["query"].to_numpy(), best["score"].to_numpy()

        def near(scores, queries, found, others, labels=labels[of], high=high):
            # Dividing rounds towards the inside of the window, where whole scores lie.
            least, most = -(-window[0] * high // 100), window[1] * high // 100
            return (labels[queries, None] != others) & (scores >= least[queries, None]) & (scores <= most[queries, None])

        pairs = spark.createDataFrame(pa.table({"query": pa.array(np.arange(len(of))), "positive_id": best["id"], "positive_score": best["score"]}))
        (_top(rows, some, of, negatives, near, schema).join(F.broadcast(pairs), "query")
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(f"{path}/found"))
    if not passes:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return spark.read.parquet(f"{path}/found")
