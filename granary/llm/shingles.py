"""Hashes of word shingles, computed over many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(int(_BASE), -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of each text in a row, and how many each text has.

    Words are runs of other characters than ASCII white space, with A-Z in lower case. A text of fewer
    than ``WORDS`` words has one shingle, all of it; a text without words has none.
    """
    data = [t.encode("utf-8", "replace").lower() for t in texts]
    chars = np.frombuffer(b"\n" + b"\n".join(data) + b"\n", np.uint8)
    space = _SPACE[chars]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    # A word's hash is a difference of running sums, moved back to the start of the data.
    sums = np.append(np.uint64(0), np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(chars))))
    words = _mixed((sums[ends] - sums[starts]) * _powers(_BACK, len(chars))[starts])
    sizes = np.fromiter(map(len, data), np.int64, len(data)) + 1
    first = np.searchsorted(starts, np.cumsum(sizes) - sizes + 1)
    n_words = np.diff(np.append(first, len(words)))

    def joined(at: np.ndarray, n: int) -> np.ndarray:
        out = np.full(len(at), n, np.uint64)
        for i in range(n):
            out = _mixed(out * _BASE + words[at + i])
        return out

    counts = np.where(n_words >= WORDS, n_words - WORDS + 1, np.minimum(n_words, 1))
    before = np.cumsum(counts) - counts
    at = np.repeat(first - before, counts) + np.arange(int(counts.sum()))
    hashes = np.zeros(len(at), np.uint64)
    long = np.repeat(n_words >= WORDS, counts)
    hashes[long] = joined(at[long], WORDS)
    for n in range(1, WORDS):
        short = np.flatnonzero(n_words == n)
        hashes[before[short]] = joined(first[short], n)
    return hashes.view(np.int64), counts


def shingle_sets(rows, group_chars: int = 1_000_000) -> Iterator[tuple[object, np.ndarray]]:
    """(key, sorted distinct hashes) for each (key, text); a null text has an empty set."""
    keys, texts, chars = [], [], 0

    def done():
        hashes, counts = shingle_hashes(texts)
        return zip(keys, map(np.unique, np.split(hashes, np.cumsum(counts)[:-1])), strict=True)

    for key, text in rows:
        keys.append(key)
        texts.append(text or "")
        chars += len(texts[-1])
        if chars >= group_chars:
            yield from done()
            keys, texts, chars = [], [], 0
    if texts:
        yield from done()
