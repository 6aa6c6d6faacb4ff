"""Token ids of a corpus as directly addressable codes, written and read with Spark.

A store is a Parquet table of segments in ascending document order. A segment's ids are cut
into 8-bit chunks: level 0 holds the lowest chunk of every id, and a bitmap says which ids
go on at the next level. A rank directory over each bitmap gives an id's place there, so any
token is read in one step per level, without decoding its neighbours.

Codes of a segment: ``int32`` number of levels, then per level ``int64`` entries, the chunks
(``uint8``), the bitmap (``uint64`` words) and its directory (``uint32``: set bits before
each word); all little-endian.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.tokenizing import encoded_groups, shared_encoder

SEGMENT_TOKENS = 1 << 20
SEGMENT_SCHEMA = ("part int, seq int, part_start long, n_tokens long, doc_ids array<long>, "
                  "counts array<long>, codes binary")
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def pack_codes(ids: np.ndarray) -> bytes:
    """The directly addressable codes of unsigned 32-bit ids."""
    rest, levels = ids.astype(np.uint32), []
    while True:
        longer = rest > 255
        bits = np.packbits(longer, bitorder="little")
        words = np.zeros(-(-len(rest) // 64) * 8, np.uint8)
        words[:len(bits)] = bits
        words = words.view("<u8")
        ones = np.bitwise_count(words).astype(np.int64)
        levels.append(b"".join((np.int64(len(rest)).tobytes(), rest.astype(np.uint8).tobytes(),
                                words.tobytes(), (np.cumsum(ones) - ones).astype("<u4").tobytes())))
        rest = rest[longer] >> 8
        if not len(rest):
            return np.int32(len(levels)).tobytes() + b"".join(levels)


def _levels(codes: bytes) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    at, out = 4, []
    for _ in range(int(np.frombuffer(codes, "<i4", 1)[0])):
        n = int(np.frombuffer(codes, "<i8", 1, at)[0])
        words = -(-n // 64)
        chunks = np.frombuffer(codes, np.uint8, n, at + 8)
        bitmap = np.frombuffer(codes, "<u8", words, at + 8 + n)
        ranks = np.frombuffer(codes, "<u4", words, at + 8 + n + 8 * words)
        out.append((chunks, bitmap, ranks))
        at += 8 + n + 12 * words
    return out


def unpack_codes(codes: bytes) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for chunks, bitmap, _ in reversed(_levels(codes)):
        longer = np.unpackbits(bitmap.view(np.uint8), count=len(chunks), bitorder="little").view(bool)
        here = chunks.astype(np.uint32)
        here[longer] |= ids << 8
        ids = here
    return ids


def codes_at(codes: bytes, places: np.ndarray) -> np.ndarray:
    """The ids at ``places`` of a segment, read through the rank directories alone."""
    places = np.asarray(places, np.int64)
    ids, going = np.zeros(len(places), np.uint32), np.arange(len(places))
    for depth, (chunks, bitmap, ranks) in enumerate(_levels(codes)):
        ids[going] |= chunks[places].astype(np.uint32) << np.uint32(8 * depth)
        word, bit = bitmap[places >> 6], (places & 63).astype(np.uint64)
        longer = (word >> bit & np.uint64(1)).astype(bool)
        before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        places = (ranks[places >> 6] + before.astype(np.int64))[longer]
        going = going[longer]
    return ids


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 2,
                 key: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text and writes the store to ``path``.

    ``end_id`` closes each document. A null text counts as empty, null keys come first, and
    rows that share a key stay separate documents. Other columns of ``docs`` are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seq, part_start = TaskContext.get().partitionId(), 0, 0
        rows = (row for b in batches for row in zip(b[0].to_pylist(), b[1].to_pylist(), strict=True))
        keys, ids, counts, held = [], [], [], 0

        def segment():
            return pa.RecordBatch.from_pylist(
                [{"part": part, "seq": seq, "part_start": part_start, "n_tokens": held, "doc_ids": keys,
                  "counts": np.concatenate(counts), "codes": pack_codes(np.concatenate(ids))}], schema)

        for group_keys, group_ids, group_counts in encoded_groups(rows, shared_encoder(tokenizer_json), end_id):
            keys += group_keys
            ids.append(group_ids)
            counts.append(group_counts)
            held += len(group_ids)
            if held >= SEGMENT_TOKENS:
                yield segment()
                seq, part_start = seq + 1, part_start + held
                keys, ids, counts, held = [], [], [], 0
        if keys:
            yield segment()

    schema = pa.schema([("part", pa.int32()), ("seq", pa.int32()), ("part_start", pa.int64()),
                        ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("counts", pa.list_(pa.int64())), ("codes", pa.binary())])
    (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
         .repartitionByRange(F.col("key"), F.length("text")).sortWithinPartitions("key", F.length("text"), "text")
         .mapInArrow(encode, SEGMENT_SCHEMA).write.parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The store's segments with ``start``, the number of tokens before each."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each task that wrote: few enough for one window and a broadcast.
    parts = (segments.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
                     .select("part", (F.sum("_n").over(Window.orderBy("part")) - F.col("_n")).alias("_before")))
    return (segments.join(F.broadcast(parts), "part")
                    .withColumn("start", F.col("_before") + F.col("part_start")).drop("_before"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """A row for each document: key, tokens before it, its tokens and their ids (``uint32`` bytes)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                keys, counts, codes, start = (batch[i][row] for i in range(4))
                n = counts.values.to_numpy()
                ends = np.cumsum(n)
                ids = pa.py_buffer(unpack_codes(codes.as_py()).astype("<u4").tobytes())
                offsets = pa.py_buffer(np.append(0, 4 * ends).astype(np.int64).tobytes())
                ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(n), [None, offsets, ids])
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(start.as_py() + ends - n), pa.array(n), ids.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return read_segments(spark, path).select("doc_ids", "counts", "codes", "start").mapInArrow(decode, DOCUMENT_SCHEMA)


def tokens_at(spark: SparkSession, path: str, places: DataFrame, place: str = "place") -> DataFrame:
    """The token id at each position of the whole corpus named in ``places``: (place, token).

    Only the segments that hold a position are read further, and only the named ids decoded.
    Positions outside the corpus and null positions have no row.
    """

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, codes, wanted = batch[0][row].as_py(), batch[1][row].as_py(), batch[2][row].values
                found = codes_at(codes, wanted.to_numpy() - start)
                yield pa.RecordBatch.from_arrays([wanted, pa.array(found.astype(np.int64))], ["place", "token"])

    segments = read_segments(spark, path)
    def block(c):
        return F.floor(c / F.lit(SEGMENT_TOKENS))

    spans = segments.select("part", "seq", "start", "n_tokens",
                            F.explode(F.sequence(block(F.col("start")), block(F.col("start") + F.col("n_tokens") - 1)))
                            .alias("block"))
    wanted = places.select(F.col(place).cast("long").alias("place")).withColumn("block", block(F.col("place")))
    held = (wanted.join(spans, "block")
                  .where((F.col("place") >= F.col("start")) & (F.col("place") < F.col("start") + F.col("n_tokens")))
                  .groupBy("part", "seq").agg(F.collect_list("place").alias("places")))
    return (held.join(segments.select("part", "seq", "start", "codes"), ["part", "seq"])
                .select("start", "codes", "places").mapInArrow(look_up, "place long, token long"))
