"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from granary.session import scratch_path

ORDER = 4
DISCOUNT = 0.75
# What every task receives is bounded: of each order, a language's most frequent n-grams make its model.
# All languages get the same number: an equal share of MAX_GRAMS and of the table's MAX_CELLS, but
# LEAST_GRAMS in any case.
MAX_GRAMS = 400_000
MAX_CELLS = 16_000_000
LEAST_GRAMS = 1_000
REJECTED_SHARE = 0.005
GROUP_CHARS = 1_000_000
UNKNOWN = "und"


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in a row, lower case, each run of other characters as one space;
    and where each text starts. Every text starts and ends with a space."""
    chars = np.frombuffer("".join(f" {t} " for t in texts).lower().encode("utf-32-le", "replace"), np.uint32)
    lengths = np.fromiter((len(t.lower()) + 2 for t in texts), np.int64, len(texts))
    starts = np.cumsum(lengths) - lengths
    letter = _is_letter()[chars]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[starts] = True
    before = np.cumsum(keep) - keep
    return np.where(letter, chars, np.uint32(32))[keep], before[starts]


def _hashes(grams: np.ndarray) -> np.ndarray:
    """One number for each row of up to four code points, without collisions; letters beyond
    the Basic Multilingual Plane count as one letter."""
    out = np.zeros(len(grams), np.uint64)
    for column in grams.T:
        out = out << np.uint64(16) | np.minimum(column, np.uint32(0xFFFF))
    return out


def _windows(chars: np.ndarray, starts: np.ndarray, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``order`` characters and the text of each; none spans two texts."""
    runs = np.lib.stride_tricks.sliding_window_view(chars, order) if len(chars) >= order else np.zeros((0, order), np.uint32)
    text = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(chars))))
    whole = text[:len(runs)] == text[order - 1:order - 1 + len(runs)]
    return runs[whole], text[:len(runs)][whole]


def _groups(rows) -> Iterator[tuple[list, list[str]]]:
    keys, texts, chars = [], [], 0
    for key, text in rows:
        keys.append(key)
        texts.append(text or "")
        chars += len(texts[-1])
        if chars >= GROUP_CHARS:
            yield keys, texts
            keys, texts, chars = [], [], 0
    if keys:
        yield keys, texts


def count_grams(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """How often each run of ``ORDER`` characters occurs in each language: (lang, gram, n).

    Rows without a language are left out. Tasks add up their own counts before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        rows = (row for b in batches for row in zip(b[0].to_pylist(), b[1].to_pylist(), strict=True))
        for langs, texts in _groups(rows):
            for name in set(langs):
                runs, _ = _windows(*_letters([t for t, at in zip(texts, langs, strict=True) if at == name]))
                keys, n = np.unique(_hashes(runs), return_counts=True)
                if name in sums:
                    keys, group = np.unique(np.concatenate([sums[name][0], keys]), return_inverse=True)
                    n = np.bincount(group, np.concatenate([sums[name][1], n])).astype(np.int64)
                sums[name] = keys, n
        for name, (keys, n) in sums.items():
            text = keys.astype(">u8").tobytes().decode("utf-16-be")
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(n), pa.string()),
                 pa.array([text[i:i + ORDER] for i in range(0, len(text), ORDER)], pa.string()), pa.array(n)],
                ["lang", "gram", "n"])

    return (docs.where(F.col(lang).isNotNull()).select(F.col(lang), F.col(text))
                .mapInArrow(count, "lang string, gram string, n long")
                .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def choose_grams(counts: DataFrame, most: int) -> DataFrame:
    """The ``most`` most frequent n-grams, about, of each language and order: (lang, gram, n, total).

    ``counts`` has the runs of ``ORDER`` characters. Shorter ones count in how many contexts they occur,
    not how often. ``total`` is the count of all n-grams with the same history, chosen or not.
    """
    chosen = []
    for order in range(ORDER, 0, -1):
        sizes = counts.groupBy("lang", "n").agg(F.count(F.lit(1)).alias("kinds")).withColumn(
            "above", F.sum("kinds").over(Window.partitionBy("lang").orderBy(F.desc("n"))) - F.col("kinds"))
        # Of the n-grams with the least count that still has room, a hash tells which ones fit.
        least = sizes.where(F.col("above") < most).groupBy("lang").agg(
            F.min(F.struct("n", ((most - F.col("above")) / F.col("kinds")).alias("room"))).alias("least"))
        history = counts.groupBy("lang", F.substring("gram", 1, order - 1).alias("history")).agg(F.sum("n").alias("total"))
        kept = counts.join(F.broadcast(least), "lang").where(
            (F.col("n") > F.col("least.n"))
            | (F.col("n") == F.col("least.n")) & (F.pmod(F.xxhash64("gram"), F.lit(1_000_000)) < F.col("least.room") * 1_000_000))
        chosen.append(kept.withColumn("history", F.substring("gram", 1, order - 1)).join(history, ["lang", "history"])
                          .select("lang", "gram", "n", "total"))
        counts = counts.groupBy("lang", F.substring("gram", 2, order).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    return reduce(DataFrame.union, chosen)


def _by(groups: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    return np.stack([np.bincount(groups, v, n) for v in values.T], 1)


class LanguageModels:
    """Kneser-Ney models of several languages in shared sorted hash arrays.

    For each order there are two arrays: n-grams with their log-probability in every language,
    and histories with the log-weight that falls to the next lower order. An n-gram that only
    some languages know has its full interpolated probability in all of them.
    """

    def __init__(self, counts: pd.DataFrame):
        self.langs = sorted(counts["lang"].unique())
        self.limits = np.full(len(self.langs), np.inf)
        self.orders: list[tuple[np.ndarray, ...]] = []
        sizes = counts["gram"].str.len()
        for order in range(1, ORDER + 1):
            self._add(counts[sizes == order], order)

    def _add(self, counts: pd.DataFrame, order: int) -> None:
        """Adds the n-grams of the next higher order."""
        runs = np.ascontiguousarray(counts["gram"].to_numpy(f"U{order}")).view(np.uint32).reshape(-1, order)
        keys, first, row = np.unique(_hashes(runs), return_index=True, return_inverse=True)
        runs, lang = runs[first], np.searchsorted(self.langs, counts["lang"].to_numpy(str))
        history, at = np.unique(_hashes(runs[:, :-1]), return_inverse=True)
        own, total = np.zeros((len(keys), len(self.langs))), np.zeros((len(history), len(self.langs)))
        own[row, lang] = counts["n"].to_numpy() - DISCOUNT
        total[at[row], lang] = counts["total"].to_numpy()
        # What the discount and n-grams left out take from a history falls to the next lower order.
        rest = np.where(total > 0, (total - _by(at, own, len(history))) / np.maximum(total, 1), 1.0)
        lower = np.zeros(own.shape)
        if order == 1:
            lower += np.log(1 / (len(keys) + 1))
        else:
            for which, logs in self._evidence(runs[:, 1:]):
                lower[which] += logs
        chances = own / np.maximum(total, 1)[at] + rest[at] * np.exp(lower)
        self.orders.append((keys, np.log(chances).astype(np.float32), history, np.log(rest).astype(np.float32)))

    def _evidence(self, runs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Log-probabilities to add up, and the runs each belongs to: that of the longest known end of a
        run, and the weights of the histories passed on the way there."""
        left = np.arange(len(runs))
        for keys, logs, histories, rests in reversed(self.orders):
            if not len(runs):
                return
            hashes = _hashes(runs)
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            known = keys[at] == hashes
            yield left[known], logs[at[known]]
            runs, left = runs[~known], left[~known]
            hashes = _hashes(runs[:, :-1])
            at = np.minimum(np.searchsorted(histories, hashes), len(histories) - 1)
            seen = histories[at] == hashes
            yield left[seen], rests[at[seen]]
            runs = runs[:, 1:]
        yield left, np.full((len(left), len(self.langs)), np.log(1 / (len(self.orders[0][0]) + 1)))

    def cross_entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Nats for each character of each text in every language, and its characters (0: no letter)."""
        chars, starts = _letters(texts)
        runs, text = _windows(chars, starts)
        sums = np.zeros((len(texts), len(self.langs)))
        n = np.bincount(text, minlength=len(texts))
        for which, logs in self._evidence(runs):
            sums += _by(text[which], logs, len(texts))
        lengths = np.diff(np.append(starts, len(chars)))
        return -sums / np.maximum(n, 1)[:, None], np.where(lengths > 2, np.maximum(n, 1), 0)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModels | None:
    """Models of every language in ``docs``, counted over all of its rows; None without any labelled row.

    A language's limit is the cross-entropy that ``REJECTED_SHARE`` of its own texts exceed, measured
    on all of its rows.
    """
    path = scratch_path(docs.sparkSession, "grams")
    count_grams(docs, text, lang).write.parquet(path)
    counts = docs.sparkSession.read.parquet(path)
    n_langs = counts.select("lang").distinct().count()
    if not n_langs:
        return None
    most = max(LEAST_GRAMS, min(MAX_GRAMS // n_langs, MAX_CELLS // n_langs ** 2))
    models = LanguageModels(choose_grams(counts, most).toPandas())
    labelled = docs.where(F.col(lang).isNotNull())
    # Not filtered by the language found: Spark would then identify each text twice.
    fits = F.when(F.col("found.lang") == F.col("lang"), F.col("found.cross_entropy"))
    own = (labelled.select(F.col(lang).alias("lang"), identify(models, F.col(text)).alias("found")).groupBy("lang")
                   .agg(F.percentile_approx(fits, 1 - REJECTED_SHARE, 10_000).alias("limit")).where("limit IS NOT NULL").toPandas())
    for name, limit in zip(own["lang"], own["limit"], strict=True):
        models.limits[models.langs.index(name)] = limit
    return models


def identify(models: LanguageModels | None, text: Column) -> Column:
    """The language of a whole text as a struct (lang, score, cross_entropy, rejected).

    ``score`` is the chosen language's share over at most 20 characters' worth of evidence;
    ``rejected`` marks a text that fits even its nearest language worse than nearly all texts of that
    language do. Null texts and texts without a letter are ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double, cross_entropy double, rejected boolean")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [pd.DataFrame({"lang": pd.Series(dtype=str), "score": pd.Series(dtype=float),
                                   "cross_entropy": pd.Series(dtype=float), "rejected": pd.Series(dtype=bool)})]
            for _, texts in _groups(zip(batch, batch, strict=True)):
                if models is None:
                    parts.append(pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0, "cross_entropy": None, "rejected": True}))
                    continue
                nats, n = models.cross_entropies(texts)
                best = nats.argmin(1)
                least = nats[np.arange(len(best)), best]
                share = 1 / np.exp((least[:, None] - nats) * np.minimum(n, 20)[:, None]).sum(1)
                parts.append(pd.DataFrame({
                    "lang": np.where(n > 0, np.asarray(models.langs, object)[best], UNKNOWN),
                    "score": np.where(n > 0, share, 0.0), "cross_entropy": np.where(n > 0, least, np.nan),
                    "rejected": (n == 0) | (least > models.limits[best])}))
            yield pd.concat(parts[1:] or parts, ignore_index=True)

    return find(text)
