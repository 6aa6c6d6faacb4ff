"""A generalised additive quality model with pairwise interactions."""

from __future__ import annotations

from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("log_words", "chars_per_word", "distinct_words", "repeated_neighbours", "distinct_lines", "words_per_line",
            "upper_case", "digits", "stops", "commas", "exclamations", "bars", "other_symbols", "non_ascii", "distinct_starts")
# Labelled rows that the model is fitted on, at most about this many.
TRAIN_ROWS = 60_000
BINS = 32
PAIR_BINS = 8
PAIRS = 6
CYCLES = 150
RATE = 0.15
RIDGE = 2.0
GOOD = 0.7


def _share(counts: np.ndarray, chars: str) -> float:
    return float(counts[[ord(c) for c in chars]].sum())


def text_features(text: str | None) -> list[float]:
    """The model's inputs: shares and averages over the whole text, zeros for an empty one."""
    words = (text or "").split()
    if not words:
        return [0.0] * len(FEATURES)
    data = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    lines = [line for line in text.split("\n") if line]
    n, size = len(words), len(data)
    return [
        float(np.log(n)), size / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n, len(set(lines)) / max(len(lines), 1),
        n / max(len(lines), 1), float(counts[65:91].sum()) / size, float(counts[48:58].sum()) / size,
        _share(counts, ".?") / n, _share(counts, ",;") / n, _share(counts, "!") / n, _share(counts, "|") / n,
        _share(counts, "#$%&*+<=>@[]^_`{}~\\") / n, float(counts[128:].sum()) / size,
        len(set(zip(words, words[1:], words[2:], strict=False))) / n]


def features_of(text: Column) -> Column:
    """``text_features`` of each whole text, as an array."""

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], index=texts.index, dtype=object)

    return features(text)


class AdditiveModel:
    """Lookup tables for single features and for pairs of them, fitted by cyclic boosting."""

    def __init__(self, rows: np.ndarray, good: np.ndarray):
        steps = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(x, steps)) for x in rows.T]
        bins = self._bins(rows)
        rate = (good.sum() + 1) / (len(good) + 2)
        self.base = float(np.log(rate / (1 - rate)))
        self.single = np.zeros((len(self.edges), BINS))
        self.pairs: list[tuple[int, int]] = []
        self.double = np.zeros((0, PAIR_BINS, PAIR_BINS))
        total = np.full(len(good), self.base)
        for _ in range(CYCLES):
            for f in range(len(self.edges)):
                step = RATE * self._tree(bins[:, f], *self._pull(total, good))
                self.single[f] += step
                total += step[bins[:, f]]
        coarse = bins * PAIR_BINS // BINS
        slope, weight = self._pull(total, good)
        gains = {(a, b): self._cross(coarse[:, a], coarse[:, b], slope, weight)[1]
                 for a in range(len(self.edges)) for b in range(a)}
        self.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
        self.double = np.zeros((len(self.pairs), PAIR_BINS, PAIR_BINS))
        for _ in range(CYCLES // 3):
            for p, (a, b) in enumerate(self.pairs):
                step = RATE * self._cross(coarse[:, a], coarse[:, b], *self._pull(total, good))[0]
                self.double[p] += step
                total += step[coarse[:, a], coarse[:, b]]

    def _bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x, "right") for e, x in zip(self.edges, rows.T, strict=True)], 1)

    @staticmethod
    def _pull(total: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return good - chance, chance * (1 - chance)

    @staticmethod
    def _tree(bins: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """A tree of three leaves over one feature: the value of each bin."""
        g, h = (np.append(0, np.cumsum(np.bincount(bins, x, BINS))) for x in (slope, weight))
        low, high = np.triu_indices(BINS + 1)
        parts = [(g[low], h[low]), (g[high] - g[low], h[high] - h[low]), (g[-1] - g[high], h[-1] - h[high])]
        best = int(np.argmax(sum(a * a / (b + RIDGE) for a, b in parts)))
        leaves = [a[best] / (b[best] + RIDGE) for a, b in parts]
        return np.repeat(leaves, [low[best], high[best] - low[best], BINS - high[best]])

    @staticmethod
    def _cross(a: np.ndarray, b: np.ndarray, slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
        """A tree that cuts both features once: the value of each pair of bins, and its gain."""
        cell = a * PAIR_BINS + b
        g, h = (np.pad(np.bincount(cell, x, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS).cumsum(0).cumsum(1), ((1, 0), (1, 0)))
                for x in (slope, weight))
        parts = [(x, x[:, -1:] - x, x[-1:] - x, x[-1, -1] - x[:, -1:] - x[-1:] + x) for x in (g, h)]
        gain = sum(x * x / (y + RIDGE) for x, y in zip(*parts, strict=True))
        i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
        leaves = [x[i, j] / (y[i, j] + RIDGE) for x, y in zip(*parts, strict=True)]
        values = np.repeat(np.repeat(np.reshape(leaves, (2, 2)), [i, PAIR_BINS - i], 0), [j, PAIR_BINS - j], 1)
        return values, float(gain[i, j])

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance that each row of features is good: one table value added for each term."""
        bins = self._bins(rows)
        coarse = bins * PAIR_BINS // BINS
        total = self.base + self.single[np.arange(bins.shape[1]), bins].sum(1)
        for table, (a, b) in zip(self.double, self.pairs, strict=True):
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def training_rows(labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """About ``TRAIN_ROWS`` of the labels, picked by a hash of their keys; all, if there are fewer."""
    share = min(1.0, TRAIN_ROWS / max(labels.count(), 1))
    return labels.where(F.pmod(F.xxhash64(F.lit("fit"), F.col(key)), F.lit(1_000_000)) < share * 1_000_000)


def fit_quality(rows: DataFrame, features: str = "features", good: str = "quality") -> AdditiveModel:
    """The model of ``rows``, a bounded sample of labelled texts. Without any row, every text scores 1/2."""
    data = rows.select(F.col(features).alias("x"), F.col(good).cast("double").alias("y")).orderBy("x", "y").toPandas()
    table = np.stack(data["x"]).astype(float) if len(data) else np.zeros((1, len(FEATURES)))
    return AdditiveModel(table, data["y"].to_numpy() if len(data) else np.array([0.5]))


def score_quality(model: AdditiveModel, features: Column) -> Column:
    """0 to 1 for each row of features; higher is likelier good."""

    @F.pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(batch).astype(float)) if len(batch) else np.zeros(0), index=batch.index)

    return score(features)
