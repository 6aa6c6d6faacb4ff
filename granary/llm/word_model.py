"""Scores texts with a log-bilinear language model, trained in numpy by noise-contrastive estimation.

The model predicts units: each of the most frequent words is one, all others are grouped by their last
two bytes. A unit's weights are multiplied by the sum of its context's vectors, each scaled by position,
and a softmax over all units makes the products probabilities. A grouped word then has its share of its
group, by counts over the whole corpus. So every word, seen or not, has a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.session import scratch_path

#: The counts of this many words are sent to every task; those of rarer words are joined.
FREQUENT = 200_000
OWN_UNITS, GROUPS = 160, 95
CONTEXT, WIDTH = 4, 16
#: Tokens of a training step, and the units drawn as its noise.
STEP_TOKENS, NOISE = 2_048, 48
RATE = 0.15
#: Training starts on about this many documents. Then all of them follow, in parts whose weights are averaged.
FIRST_DOCS = 1_000
GROUP_TOKENS = 250_000
END = b""


def _groups(texts: Iterable[bytes | None]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """The tokens of some whole texts in a row, and how many each text has."""
    tokens: list[bytes] = []
    sizes: list[int] = []
    for text in texts:
        words = (text or b"").lower().split()
        tokens += words
        tokens.append(END)
        sizes.append(len(words) + 1)
        if len(tokens) > GROUP_TOKENS:
            yield tokens, np.array(sizes)
            tokens, sizes = [], []
    if sizes:
        yield tokens, np.array(sizes)


def count_tokens(texts: DataFrame) -> DataFrame:
    """(word, n) over the whole column ``text``; the end of a text counts as an empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for tokens, _ in _groups(batch["text"].to_pylist()):
                seen.update(tokens)
                if len(seen) > 1_000_000:
                    yield _table(word=pa.array(seen.keys(), pa.binary()), n=pa.array(seen.values(), pa.int64()))
                    seen.clear()
        yield _table(word=pa.array(seen.keys(), pa.binary()), n=pa.array(seen.values(), pa.int64()))

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _table(**columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


class Vocabulary:
    """The unit of every word, and the counts of frequent ones."""

    def __init__(self, counts: DataFrame):
        # Levels of frequency are few, so the words to send are found without sorting all of them.
        level, taken, least = F.floor(F.log2("n") * 64), 0, np.inf
        for found in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
            taken += found["count"]
            if taken > FREQUENT:
                break
            least = found.level
        top = counts.where(level >= F.lit(float(least))).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
        words, n = top["word"].to_pylist(), top["n"].to_numpy()
        self.total, self.size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
        own = words[:OWN_UNITS]
        rest = counts.join(F.broadcast(counts.sparkSession.createDataFrame([(w,) for w in own], "word binary")), "word", "left_anti")
        groups = rest.groupBy(F.substring("word", -2, 2).alias("end")).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"))
        largest = groups.orderBy(F.desc("n"), "end").limit(GROUPS).collect()
        self.groups = {bytes(g.end): len(own) + i for i, g in enumerate(largest)}
        self.other = len(own) + len(largest)
        seen = [*n[:len(own)].tolist(), *(g.n for g in largest)]
        known = [*[1] * len(own), *(g.words for g in largest)]
        self.seen = np.array([*seen, self.total - sum(seen)], float)
        # A group has room for its words, each counted once more than seen, and for one never seen.
        self.room = np.array([*self.seen[:-1] + known + 1, self.seen[-1] + self.size - sum(known) + 1])
        self.room[:len(own)] = 1
        self.ids = {word: i for i, word in enumerate(words)}
        self.unit = np.array([*range(len(own)), *map(self.group_of, words[len(own):]), -1], np.int32)
        self.log_count = np.append(np.log10(n + 1.0), 0)
        self.log_share = np.append(self.log_count[:-1], 0)
        self.log_share[:len(own)] = 0
        self.end = int(self.unit[self.ids[END]]) if END in self.ids else self.other

    def group_of(self, word: bytes) -> int:
        return self.groups.get(word[-2:], self.other)

    def encode(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the tokens, -1 for rare ones, the units of all, and the places of the rare ones."""
        ids = np.fromiter(map(self.ids.get, tokens, repeat(-1)), np.int32, len(tokens))
        units, rare = self.unit[ids], np.flatnonzero(ids < 0)
        units[rare] = [self.group_of(tokens[i]) for i in rare.tolist()]
        return ids, units, rare


def _sums(index: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of ``rows`` for each of n indices."""
    order = np.argsort(index.astype(np.uint16), kind="stable")  # short integers are sorted by their digits
    first = np.flatnonzero(np.diff(index[order], prepend=-1))
    out = np.zeros((n, rows.shape[1]), np.float32)
    out[index[order[first]]] = np.add.reduceat(rows[order], first, 0)
    return out


class LogBilinear:
    """Weights of a model over ``n`` units: context vectors, their scale by position, output vectors with a bias."""

    def __init__(self, seen: np.ndarray, end: int):
        r, n = np.random.default_rng(1), len(seen)
        self.end = end
        self.share = (seen + 1) / (seen + 1).sum()
        self.weights = [r.normal(0, 0.1, (n, WIDTH)).astype(np.float32), np.ones((CONTEXT, WIDTH), np.float32),
                        np.concatenate([r.normal(0, 0.1, (n, WIDTH)), np.log(self.share)[:, None]], 1).astype(np.float32)]

    def contexts(self, units: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The units before each token of its text; the end's, where the text has none."""
        place = np.arange(len(units)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return np.stack([np.where(place >= i, np.roll(units, i), self.end) for i in range(1, CONTEXT + 1)])

    def _summary(self, before: np.ndarray) -> np.ndarray:
        vectors, scales, _ = self.weights
        out = np.ones((before.shape[1], WIDTH + 1), np.float32)
        out[:, :-1] = sum(vectors[x] * scale for x, scale in zip(before, scales, strict=True))
        return out

    def train(self, groups: Iterable[tuple[np.ndarray, np.ndarray]]) -> int:
        """Learns from (units, sizes) of texts; the number of tokens."""
        r, steps, n = np.random.default_rng(2), [np.full_like(w, 0.01) for w in self.weights], 0
        cut = np.cumsum(self.share)
        for units, sizes in groups:
            contexts, order = self.contexts(units, sizes), r.permutation(len(units))
            n += len(units)
            for at in range(0, len(order), STEP_TOKENS):
                some = order[at:at + STEP_TOKENS]
                noise = np.minimum(np.searchsorted(cut, r.random(NOISE)), len(cut) - 1)
                for weight, past, pull in zip(self.weights, steps, self._pull(units[some], contexts[:, some], noise), strict=True):
                    past += pull * pull
                    weight += RATE * pull / np.sqrt(past)
        return n

    def _pull(self, target: np.ndarray, before: np.ndarray, noise: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The slope of the weights: real tokens are to be told from noise, which is the same for the whole step."""
        vectors, scales, outputs = self.weights
        summary = self._summary(before)
        odds = np.log(NOISE * self.share).astype(np.float32)
        real = 1 / (1 + np.exp(np.einsum("ij,ij->i", summary, outputs[target]) - odds[target]))
        false = -1 / (1 + np.exp(odds[noise] - summary @ outputs[noise].T))
        back = (real[:, None] * outputs[target] + false @ outputs[noise])[:, :-1]
        of_scales = np.stack([np.einsum("ij,ij->j", back, vectors[x]) for x in before])
        of_vectors = _sums(before.ravel(), (scales[:, None] * back).reshape(-1, WIDTH), len(vectors))
        of_outputs = _sums(np.append(target, noise), np.concatenate([real[:, None] * summary, false.T @ summary]), len(outputs))
        return tuple(x / len(target) for x in (of_vectors, of_scales, of_outputs))

    def log10_of(self, units: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The normalised log10 probability of each unit after those before it."""
        contexts, out = self.contexts(units, sizes), np.empty(len(units))
        for at in range(0, len(units), 2_048):
            some = slice(at, at + 2_048)
            scores = self._summary(contexts[:, some]) @ self.weights[2].T
            chosen = scores[np.arange(len(scores)), units[some]]
            most = scores.max(1, keepdims=True)
            scores -= most
            out[some] = chosen - most[:, 0] - np.log(np.exp(scores, out=scores).sum(1))
        return out / np.log(10)


def _average(texts: DataFrame, vocabulary: Vocabulary, model: LogBilinear) -> None:
    """Trains ``model`` on all texts: each task on its own, then their weights are averaged by tokens."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = ((vocabulary.encode(tokens)[1], sizes) for batch in batches for tokens, sizes in _groups(batch["text"].to_pylist()))
        if n := model.train(groups):
            values = np.concatenate([w.ravel() for w in model.weights]).astype(float)
            yield _table(place=pa.array(np.arange(len(values))), total=pa.array(values * n), n=pa.array(np.full(len(values), n)))

    mean = (texts.mapInArrow(learn, "place long, total double, n long").groupBy("place")
                 .agg((F.sum("total") / F.sum("n")).alias("value")).orderBy("place").toArrow()["value"].to_numpy())
    if len(mean):
        sizes = np.cumsum([w.size for w in model.weights])
        model.weights = [x.reshape(w.shape).astype(np.float32)
                         for x, w in zip(np.split(mean, sizes[:-1]), model.weights, strict=True)]


def score_texts(spark: SparkSession, docs: DataFrame, learned: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Scores of all rows by a model that learned from those where ``learned`` holds.

    Tokens are the words between ASCII white space, with A-Z in lower case, and an end; a null text has the end
    alone. Returned are ``key``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (the log10 probability by single words, each counted once more than seen) and ``score`` (that of the model).
    Rows that share a key, or have none, are scored one by one. Without a row to learn from, all scores are 0.
    """
    path = scratch_path(spark, "word-model")
    training = docs.where(learned).select(F.col(text).cast("binary").alias("text"))
    count_tokens(training).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    vocabulary = Vocabulary(counts)
    model = LogBilinear(vocabulary.seen, vocabulary.end)
    every = max(1, training.count() // FIRST_DOCS)
    first = training.where(F.pmod(F.xxhash64("text"), F.lit(every)) == 0).toArrow()["text"].to_pylist()
    model.train((vocabulary.encode(tokens)[1], sizes) for tokens, sizes in _groups(first))
    _average(training, vocabulary, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for tokens, sizes in _groups(batch["text"].to_pylist()):
                ids, units, rare = vocabulary.encode(tokens)
                starts = np.cumsum(sizes) - sizes
                logs = model.log10_of(units, sizes) + vocabulary.log_share[ids] - np.log10(vocabulary.room)[units]
                cuts = np.searchsorted(rare, np.append(starts, len(tokens))).tolist()
                words = [list(Counter(tokens[i] for i in rare[a:b].tolist()).items()) for a, b in zip(cuts, cuts[1:], strict=False)]
                yield _table(
                    row=batch["row"].slice(done, len(sizes)), key=batch["key"].slice(done, len(sizes)), n_tokens=pa.array(sizes),
                    frequent=pa.array(np.add.reduceat((ids >= 0).astype(np.int64), starts)),
                    base=pa.array(np.add.reduceat(vocabulary.log_count[ids], starts)), score=pa.array(np.add.reduceat(logs, starts)),
                    rare=pa.array(words, pa.map_(pa.binary(), pa.int64())))
                done += len(sizes)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    rows.mapInArrow(score, f"row long, key {docs.schema[key].dataType.simpleString()}, n_tokens long, frequent long, base double, "
                           "score double, rare map<binary, long>").write.parquet(f"{path}/scored")
    scored = spark.read.parquet(f"{path}/scored")
    # Words without a count add nothing: they are seen 0 times, and log10(0 + 1) is 0.
    rare = (scored.select("row", F.explode("rare").alias("word", "times")).join(counts, "word").groupBy("row")
                  .agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more"), F.sum("times").alias("known")))
    more, room = F.coalesce("more", F.lit(0.0)), float(np.log10(vocabulary.total + vocabulary.size + 1))
    return scored.join(rare, "row", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("frequent") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * room).alias("base_score"), (F.col("score") + more).alias("score"))
