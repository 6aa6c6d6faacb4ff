"""Packs documents into training sequences by multiway number differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.tokenizing import WordEncoder, encoded_groups, shared_encoder

GROUP_TOKENS = 1_000_000
PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                "ids binary")
NAMES = [column.split()[0] for column in PIECE_SCHEMA.split(", ")]


def difference_partition(sizes: np.ndarray, bins: int) -> np.ndarray:
    """Bin of each item by Karmarkar-Karp multiway differencing: near-equal bin sums.

    A partial partition holds up to ``bins`` subset sums less the smallest one. The two
    with the widest spread merge, the larger sums of one with the smaller of the other,
    until one partition is left.
    """
    n = len(sizes)
    order = np.argsort(-sizes, kind="stable")
    if n <= bins:
        out = np.empty(n, np.int64)
        out[order] = np.arange(n)
        return out
    # While a partition has empty bins it has the widest spread, so the first merges
    # put the largest items into bins of their own.
    parent = np.full(bins + 2 * n, -1, np.int64)  # of nodes: items, then merged subsets
    top = order[:bins]
    sums = sizes[top] - sizes[top[-1]]
    heap: list = [(-int(sums[0]), 0, sums, top)]
    heap += [(-int(sizes[i]), j + 1, None, i) for j, i in enumerate(order[bins:].tolist())]
    heapq.heapify(heap)
    made, tick = n, n + 1
    while len(heap) > 1:
        _, _, a, nodes = heapq.heappop(heap)
        _, _, b, other = heapq.heappop(heap)
        if a is None and b is None:
            a, nodes = np.asarray([sizes[nodes]]), np.asarray([nodes])
        if a is None:
            a, nodes, b, other = b, other, a, nodes
        if b is None:
            b, other = np.asarray([sizes[other]]), np.asarray([other])
        both = len(a) + len(b) - bins
        b, other = b[::-1], other[::-1]  # ascending
        if both > 0:
            keep = len(a) - both
            fresh = np.arange(made, made + both)
            if made + both > len(parent):
                parent = np.concatenate([parent, np.full(len(parent) + both, -1, np.int64)])
            parent[nodes[keep:]] = fresh
            parent[other[:both]] = fresh
            made += both
            a = np.concatenate([a[:keep], a[keep:] + b[:both], b[both:]])
            nodes = np.concatenate([nodes[:keep], fresh, other[both:]])
        else:
            a, nodes = np.concatenate([a, b]), np.concatenate([nodes, other])
        rank = np.argsort(-a, kind="stable")
        a, nodes = a[rank], nodes[rank]
        if len(a) == bins:
            a = a - a[-1]
        heapq.heappush(heap, (-int(a[0]), tick, a, nodes))
        tick += 1
    nodes = heap[0][3]
    bin_of = np.full(made, -1, np.int64)
    bin_of[nodes] = np.arange(len(nodes))
    up = parent[:made]
    for node in range(made - 1, -1, -1):
        if up[node] >= 0:
            bin_of[node] = bin_of[up[node]]
    return bin_of[:n]


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, ...]:
    """Pieces (document, start, length, window) of documents with these many tokens each.

    Whole windows are cut off long documents first; the rests share near-equal windows. A
    window more is tried for as long as the fullest exceeds ``capacity``.
    """
    full = lengths // capacity
    docs = np.repeat(np.arange(len(lengths)), full)
    starts = (np.arange(len(docs)) - np.repeat(np.cumsum(full) - full, full)) * capacity
    rest = np.flatnonzero(lengths % capacity)
    sizes = lengths[rest] % capacity
    windows = -(-int(sizes.sum()) // capacity)
    while len(rest):
        window = difference_partition(sizes, windows)
        if np.bincount(window, sizes).max() <= capacity:
            break
        windows += 1
    else:
        window = np.zeros(0, np.int64)
    return (np.concatenate([docs, rest]), np.concatenate([starts, full[rest] * capacity]),
            np.concatenate([np.full(len(docs), capacity), sizes]),
            np.concatenate([np.arange(len(docs)), len(docs) + window]))


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 2,
                   key: str = "doc_id", text: str = "text", keep_words: bool = True) -> DataFrame:
    """Sequences of at most ``capacity`` tokens: a row for each piece of a document in them.

    Each partition packs the documents it holds in groups of about ``GROUP_TOKENS`` tokens, so
    nothing is shuffled and memory is bounded. ``end_id`` closes each document; a null text
    counts as empty. Rows that share a key are packed each on its own. ``ids`` holds a piece's
    token ids as ``uint32`` bytes; ``sequence_id`` is unique, and pieces lie in a sequence
    without gaps from ``offset`` 0. With ``keep_words``, workers keep the words they know between tasks,
    which saves time and costs some hundred MB each.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        rows = (row for b in batches for row in zip(b[0].to_pylist(), b[1].to_pylist(), strict=True))
        keys, ids, counts, held = [], [], [], 0

        def sequences():
            flat, lengths = np.concatenate(ids), np.concatenate(counts)
            doc, start, length, window = pack_lengths(lengths, capacity)
            order = np.argsort(window, kind="stable")
            doc, start, length, window = doc[order], start[order], length[order], window[order]
            before = np.cumsum(length) - length
            opens = np.diff(window, prepend=-1) > 0
            offset = before - np.maximum.accumulate(np.where(opens, before, 0))
            at = (np.cumsum(lengths) - lengths)[doc] + start
            flat = flat[np.repeat(at - before, length) + np.arange(len(flat))]
            cuts = pa.py_buffer(np.append(0, 4 * np.cumsum(length)).astype("<i4").tobytes())
            pieces = pa.BinaryArray.from_buffers(pa.binary(), len(doc),
                                                 [None, cuts, pa.py_buffer(flat.astype("<u4").tobytes())])
            columns = [pa.array(keys, pa.int64()).take(pa.array(doc)), *map(pa.array, (
                start, length, lengths[doc], first + window, offset)), pieces]
            return pa.RecordBatch.from_arrays(columns, NAMES), int(window[-1]) + 1

        encoder = (shared_encoder if keep_words else WordEncoder)(tokenizer_json)
        for group_keys, group_ids, group_counts in encoded_groups(rows, encoder, end_id):
            keys += group_keys
            ids.append(group_ids)
            counts.append(group_counts)
            held += len(group_ids)
            if held >= GROUP_TOKENS:
                batch, used = sequences()
                yield batch
                first += used
                keys, ids, counts, held = [], [], [], 0
        if keys:
            yield sequences()[0]

    return docs.select(F.col(key).cast("long"), F.col(text)).mapInArrow(pack, PIECE_SCHEMA)
