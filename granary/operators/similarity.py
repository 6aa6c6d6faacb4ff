"""Longest-common-subsequence similarity of strings: ``2 * LCS(a, b) / (len a + len b)``.

Lengths count Unicode code points; case and spaces count as written. The
LCS length uses the bit-parallel recurrence (Allison-Dix, Hyyro): one
bit per character of ``a``, and per character of ``b`` two additions and a
few bitwise operations on Python integers, so a pair costs O(len b) big-int
steps rather than a len a x len b table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.operators.joins import spread_partitions

#: Strings in a list of a cross product; fewer, down to the second number, where all cores need it.
BLOCK = 2048
SMALL_BLOCK = 64
#: Pairs that a task returns at once.
OUTPUT_PAIRS = 200_000


def _masks(a: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    return masks


def lcs_length(a: str, b: str, masks: dict[str, int] | None = None) -> int:
    """Length of the longest common subsequence of code points of ``a`` and ``b``."""
    if not a or not b:
        return 0
    m = masks if masks is not None else _masks(a)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & m.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def lcs_score_value(a: str | None, b: str | None) -> float | None:
    """The similarity of one pair; None when either is None or both are empty."""
    if a is None or b is None or (not a and not b):
        return None
    return 2.0 * lcs_length(a, b) / (len(a) + len(b))


def _encode_many(bs: list[str]) -> tuple:
    """Code points of many strings, longest first, laid out for ``_lcs_one_to_many``."""
    lens_all = np.fromiter((len(y) for y in bs), dtype=np.int64, count=len(bs))
    order = np.argsort(-lens_all, kind="stable")
    lens = lens_all[order]
    width = int(lens[0]) if len(bs) else 0
    flat = np.frombuffer("".join([bs[k] for k in order]).encode("utf-32-le"), dtype="<u4")
    rows = np.repeat(np.arange(len(bs)), lens)
    cols = np.arange(flat.size) - np.repeat(np.cumsum(lens) - lens, lens)
    active = np.searchsorted(-lens, -np.arange(width) - 1, side="right")
    return order, width, flat, rows, cols, active


def _lcs_one_to_many(a: str, bs: list[str], encoded: tuple | None = None) -> np.ndarray:
    """LCS lengths of ``a`` (at most 63 code points) against many strings, as uint64 bit vectors.

    The strings are visited longest first, so step j only updates the
    strings longer than j: the work is the total length of ``bs``.
    ``encoded`` is ``_encode_many(bs)`` when the caller reuses it across calls.
    """
    la = len(a)
    if la == 0 or not bs:
        return np.zeros(len(bs), dtype=np.int64)
    order, width, flat, rows, cols, active = encoded if encoded is not None else _encode_many(bs)
    codes_a = np.frombuffer(a.encode("utf-32-le"), dtype="<u4")
    uniq, inv = np.unique(codes_a, return_inverse=True)
    masks = np.zeros(len(uniq), dtype=np.uint64)
    np.bitwise_or.at(masks, inv, np.left_shift(np.uint64(1), np.arange(la, dtype=np.uint64)))
    idx = np.minimum(np.searchsorted(uniq, flat), len(uniq) - 1)
    hits = np.where(uniq[idx] == flat, masks[idx], np.uint64(0))
    m = np.zeros((max(width, 1), len(bs)), dtype=np.uint64)
    m[cols, rows] = hits
    full = np.uint64((1 << la) - 1)
    v = np.full(len(bs), full, dtype=np.uint64)
    for j in range(width):
        k = active[j]
        if k == 0:
            break
        vk = v[:k]
        u = vk & m[j, :k]
        v[:k] = ((vk + u) | (vk - u)) & full
    out = np.empty(len(bs), dtype=np.int64)
    out[order] = la - np.bitwise_count(v).astype(np.int64)
    return out


def _runs(values: list) -> int:
    return sum(1 for i in range(1, len(values)) if values[i] != values[i - 1]) + 1 if values else 0


def _score_batch(a: pd.Series, b: pd.Series) -> pd.Series:
    """Scores a batch of pairs.

    A cross product delivers runs of pairs that share one string (the left
    or the right one, whichever side is streamed). The score is symmetric, so
    the repeated string takes the bit side and each run is scored as vectors.
    """
    left, right = a.tolist(), b.tolist()
    if _runs(right) < _runs(left):
        left, right = right, left
    out = np.full(len(left), np.nan)
    cached_ys, cached_encoding = None, None
    i = 0
    while i < len(left):
        j = i + 1
        while j < len(left) and left[j] == left[i]:
            j += 1
        x = left[i]
        if x is not None:
            ks = [k for k in range(i, j) if right[k] is not None and (x or right[k])]
            if len(x) <= 63 and len(ks) >= 8:
                ys = [right[k] for k in ks]
                # Runs of a cross product repeat the same other side: encode it once.
                if ys != cached_ys:
                    cached_ys, cached_encoding = ys, _encode_many(ys)
                lcs = _lcs_one_to_many(x, ys, cached_encoding)
                lens = np.fromiter((len(y) for y in ys), dtype=np.int64, count=len(ys))
                out[ks] = 2.0 * lcs / (len(x) + lens)
            else:
                masks = _masks(x)
                for k in ks:
                    out[k] = 2.0 * lcs_length(x, right[k], masks) / (len(x) + len(right[k]))
        i = j
    return pd.Series(out, dtype="float64")


def lcs_score(a, b) -> Column:
    """Column of LCS similarity of two string columns (null for a null side or two empty strings)."""
    udf = F.pandas_udf(_score_batch, "double")
    return udf(F.col(a) if isinstance(a, str) else a, F.col(b) if isinstance(b, str) else b)


def score_pairs(pairs: DataFrame, a: str = "item_a", b: str = "item_b") -> DataFrame:
    """One row per distinct (a, b) pair, nulls included, with its ``score``."""
    return pairs.select(a, b).distinct().withColumn("score", lcs_score(a, b))


def _lcs_block(xs: list[str], ys: list[str]) -> np.ndarray:
    """LCS lengths of all ``ys`` (rows) with all ``xs`` (columns).

    Each x of up to 64 code points is one machine word, so a character of a y takes four operations on the
    words of all xs. Bits above an x stay set, so the cleared bits of a word are the length.
    """
    out = np.zeros((len(ys), len(xs)), dtype=np.int64)
    lengths = np.array([len(x) for x in xs])
    for low, bits, word in ((0, 32, np.uint32), (32, 64, np.uint64)):
        at = np.flatnonzero((lengths > low) & (lengths <= bits))
        if not len(at):
            continue
        masks: dict[str, np.ndarray] = {}
        for i, column in enumerate(at):
            for ch, mask in _masks(xs[column]).items():
                masks.setdefault(ch, np.zeros(len(at), dtype=word))[i] = mask
        v, u, total = (np.empty(len(at), dtype=word) for _ in range(3))
        for row, y in enumerate(ys):
            v.fill(np.iinfo(word).max)
            for ch in y:
                if (mask := masks.get(ch)) is not None:
                    np.bitwise_and(v, mask, out=u)
                    np.add(v, u, out=total)
                    np.bitwise_xor(v, u, out=v)
                    np.bitwise_or(v, total, out=v)
            out[row, at] = bits - np.bitwise_count(v).astype(np.int64)
    long = np.flatnonzero(lengths > 64)
    if len(long):
        short = [row for row, y in enumerate(ys) if len(y) <= 64]
        if short:
            out[np.ix_(short, long)] = _lcs_block([ys[row] for row in short], [xs[column] for column in long]).T
        for column in long:
            masks_of_x = _masks(xs[column])
            for row in set(range(len(ys))).difference(short):
                out[row, column] = lcs_length(xs[column], ys[row], masks_of_x)
    return out


def _blocks(names: DataFrame, column: str, blocks: int) -> DataFrame:
    """The strings in ``blocks`` lists of about the same length."""
    return names.groupBy(F.pmod(F.xxhash64(column), F.lit(blocks)).alias("_block")).agg(F.collect_list(column).alias(column)).select(column)


def similarity_join(left: DataFrame, right: DataFrame, a: str = "item_a", b: str = "item_b",
                    min_score: float = 0.0, max_broadcast_rows: int = 200_000,
                    tasks_per_core: int = 4) -> DataFrame:
    """Every pairing of a distinct non-null left string with a distinct non-null right string
    scoring at least ``min_score``.

    Every pair must be scored, so this is a cross product, but of lists of up to ``BLOCK`` strings:
    each string is sent to Python once for each list that it meets, not once for each pair. The smaller
    side is broadcast when it has at most ``max_broadcast_rows`` strings. The pairs of lists are spread
    evenly over the session's shuffle partitions, and at least ``tasks_per_core`` tasks per core.
    """
    ls = left.select(a).where(F.col(a).isNotNull()).distinct()
    rs = right.select(b).where(F.col(b).isNotNull()).distinct()
    n_left, n_right = ls.count(), rs.count()
    tasks = spread_partitions(left.sparkSession, tasks_per_core)
    left_blocks = max(1, math.ceil(n_left / BLOCK))
    right_blocks = max(1, math.ceil(n_right / BLOCK), min(math.ceil(tasks / left_blocks), math.ceil(n_right / SMALL_BLOCK)))
    ls, rs = _blocks(ls, a, left_blocks), _blocks(rs, b, right_blocks)
    if min(n_left, n_right) <= max_broadcast_rows:
        ls, rs = (ls, F.broadcast(rs)) if n_right <= n_left else (F.broadcast(ls), rs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                names_a, names_b = batch[a][row].values, batch[b][row].values
                xs, ys = names_a.to_pylist(), names_b.to_pylist()
                lengths, step = _lcs_block(xs, ys), max(1, OUTPUT_PAIRS // len(xs))
                sizes_a, sizes_b = (np.array([len(name) for name in side]) for side in (xs, ys))
                for start in range(0, len(ys), step):
                    total = sizes_a + sizes_b[start:start + step, None]
                    scores = 2.0 * lengths[start:start + step] / np.maximum(total, 1)
                    other, one = np.nonzero((total > 0) & (scores >= min_score))
                    yield pa.RecordBatch.from_arrays(
                        [names_a.take(pa.array(one)), names_b.take(pa.array(start + other)), pa.array(scores[other, one])], [a, b, "score"])

    return ls.crossJoin(rs).repartition(tasks).mapInArrow(score, f"`{a}` string, `{b}` string, score double")
