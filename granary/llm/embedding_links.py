"""Links vectors of high cosine similarity, comparing leading principal components first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm.components import connected_components
from granary.session import scratch_path

COSINE = 0.9
# Axes and tiles are laid out on at most about this many vectors; every vector is compared.
LAYOUT_ROWS = 20_000
TILE_ROWS = 8_000
BLOCK_ROWS = 1_000
MAX_TILES = 4_096
LEADING = 12
STEPS = (12, 24, 48)


class Layout:
    """Principal axes and a tree that cuts their space into tiles of about equal size.

    Any axes and tiles give the same links; these make most comparisons short.
    """

    def __init__(self, sample: np.ndarray, rows: int):
        values, axes = np.linalg.eigh(sample.T @ sample)
        self.axes = axes[:, np.argsort(-values)]
        leading = (sample @ self.axes)[:, :LEADING]
        self.low, self.high = [], []
        wanted = min(MAX_TILES, -(-rows // TILE_ROWS))
        far = np.full(leading.shape[1], np.inf)
        self._cut(leading, -far, far, wanted)
        self.low, self.high = np.array(self.low), np.array(self.high)

    def _cut(self, points: np.ndarray, low: np.ndarray, high: np.ndarray, tiles: int) -> None:
        if tiles > 1 and len(points) > 1:
            axis = int(np.argmax(points.var(0)))
            at = float(np.quantile(points[:, axis], (tiles // 2) / tiles))
            left = points[:, axis] < at
            if left.any():
                below, above = high.copy(), low.copy()
                below[axis] = above[axis] = at
                self._cut(points[left], low, below, tiles // 2)
                self._cut(points[~left], above, high, tiles - tiles // 2)
                return
        self.low.append(low)
        self.high.append(high)

    def tiles_near(self, points: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each point's own tile, and all tiles within the reach of a link."""
        leading = points[:, :LEADING]
        reach = 2 - 2 * COSINE + 1e-9
        own, near = np.zeros(len(points), np.int64), []
        for i, x in enumerate(leading):
            gap = np.maximum(0, np.maximum(self.low - x, x - self.high))
            near.append(np.flatnonzero((gap * gap).sum(1) <= reach))
            own[i] = np.flatnonzero(((self.low <= x) & (x < self.high)).all(1))[0]
        return own, near


def similar_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of unit vectors ``a`` and ``b`` on principal axes whose cosine is ``COSINE`` or more.

    Products of leading components are summed first. What the others can add is at most the product
    of their norms; a pair ends where even that falls short.
    """
    done, total, pairs = 0, None, None
    for until in (*[s for s in STEPS if s < a.shape[1]], a.shape[1]):
        if pairs is None:
            part = a[:, done:until] @ b[:, done:until].T
            total = part if total is None else total + part
        else:
            total = total + np.einsum("ij,ij->i", a[pairs[0], done:until], b[pairs[1], done:until])
        done = until
        rest_a, rest_b = (np.sqrt(np.maximum(0, (x[:, done:] ** 2).sum(1))) for x in (a, b))
        if pairs is None:
            alive = total + np.outer(rest_a, rest_b) >= COSINE - 1e-12
            if done == a.shape[1] or alive.mean() < 0.05:
                pairs = np.nonzero(alive)
                total = total[pairs]
        else:
            alive = total + rest_a[pairs[0]] * rest_b[pairs[1]] >= COSINE - 1e-12
            pairs, total = (pairs[0][alive], pairs[1][alive]), total[alive]
    return pairs


def _forest(part: np.ndarray, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``part``, the smallest row known to be reached from each row, with the links from ``x`` to ``y`` added."""
    while len(x):
        one, two = part[x], part[y]
        apart = one != two
        x, y, one, two = x[apart], y[apart], one[apart], two[apart]
        part = part.copy()
        np.minimum.at(part, np.maximum(one, two), np.minimum(one, two))
        while (part != part[part]).any():
            part = part[part]
    return part


def _compare(layout: Layout):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links between the two tiles of a group: links of each vector, and a forest that spans them."""
        points = np.stack(group["embedding"]).astype(float)
        points = points / np.linalg.norm(points, axis=1, keepdims=True)
        turned = points @ layout.axes
        tile, copies = group["tile"].to_numpy(), group["copies"].to_numpy()
        one, two = np.flatnonzero(tile == tile.min()), np.flatnonzero(tile == tile.max())
        within = group["a"].iloc[0] == group["b"].iloc[0]
        links, part = np.zeros(len(group), np.int64), np.arange(len(group))
        if within or tile.min() != tile.max():
            for at in range(0, len(one), BLOCK_ROWS):
                rows, others = one[at:at + BLOCK_ROWS], two[at:] if within else two
                x, y = similar_pairs(turned[rows], turned[others])
                x, y = rows[x], others[y]
                real = (np.einsum("ij,ij->i", points[x], points[y]) >= COSINE) & (x < y if within else True)
                x, y = x[real], y[real]
                links += (np.bincount(x, copies[y], len(group)) + np.bincount(y, copies[x], len(group))).astype(np.int64)
                part = _forest(part, x, y)
        ids = group["rep"].to_numpy()
        out = pd.DataFrame({"rep": ids, "links": links, "other": ids[part]})
        return out[links > 0]

    return compare


def embedding_links(spark: SparkSession, vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(key, n_links, component_id, kept) for each vector: linked are those with a cosine of 0.9 or more.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest key that links
    reach, and one vector of each component is ``kept``. Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing; nor do vectors of different lengths.
    """
    values = F.col("embedding")
    usable = F.coalesce(F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) & (
        F.exists(values, lambda x: x != 0))
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.col(embedding).cast("array<double>").alias("embedding"))
    rows = rows.withColumn("same", F.when(usable, F.concat(F.hex(F.xxhash64(values)), F.hex(F.hash(values)))))
    path = scratch_path(spark, "vectors")
    # Equal vectors are compared once.
    (rows.where("same IS NOT NULL").groupBy("same")
         .agg(F.min("key").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding"))
         .write.parquet(path))
    classes = spark.read.parquet(path)

    found = []
    for size, n in classes.groupBy(F.size("embedding").alias("d")).count().collect():
        some = classes.where(F.size("embedding") == size)
        sample = (some.where(F.pmod(F.xxhash64("same"), F.lit(max(1, n // LAYOUT_ROWS))) == 0)
                      .select("embedding").limit(2 * LAYOUT_ROWS).toPandas()["embedding"])
        points = np.stack(sample) if len(sample) else np.eye(size)
        layout = Layout(points / np.linalg.norm(points, axis=1, keepdims=True), n)
        found.append(_tile_pairs(some, layout).groupBy("a", "b").applyInPandas(_compare(layout), "rep long, links long, other long"))
    if found:
        out = found[0]
        for more in found[1:]:
            out = out.union(more)
        out.write.parquet(f"{path}-links")
        links = spark.read.parquet(f"{path}-links")
    else:
        links = spark.createDataFrame([], "rep long, links long, other long")
    parts = connected_components(links, "rep", "other")
    named = (classes.select("same", "rep", "copies").join(links.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
                    .join(parts, F.col("rep") == F.col("node"), "left")
                    .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                            F.coalesce("component", "rep").alias("component_id")))
    return (rows.select("key", "same").join(named, "same", "left")
                .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                        F.coalesce("component_id", "key").alias("component_id"))
                .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def _tile_pairs(classes: DataFrame, layout: Layout) -> DataFrame:
    """Each vector once for every pair of tiles (a, b) in which it may find a link. A group holds the vectors
    of two tiles at most, and every pair of vectors within reach meets in exactly one."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                points = np.stack([v.values.to_numpy() for v in part["embedding"]])
                own, near = layout.tiles_near((points / np.linalg.norm(points, axis=1, keepdims=True)) @ layout.axes)
                row = np.repeat(np.arange(len(own)), [len(x) for x in near])
                other, mine = np.concatenate(near), own[row]
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(mine, other)), pa.array(np.maximum(mine, other)), pa.array(mine), *taken.columns],
                    ["a", "b", "tile", "rep", "copies", "embedding"])

    return classes.select("rep", "copies", "embedding").mapInArrow(
        spread, "a long, b long, tile long, rep long, copies long, embedding array<double>")
