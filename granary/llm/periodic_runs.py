"""Finds stretches of text that repeat with a fixed period, such as a line that a crawler copied over and over.

A suffix automaton holds every passage of a text. Its links form a tree in which the path from the
root to a prefix names all passages that end there. Words are taken one by one: the path of each new
prefix is coloured with its end, so a piece of one colour holds the passages that last ended in the
same place. If that place is no further back than the longest of them is long, the two copies meet and
make a square; neighbouring squares of one period are one run. The colours live on the preferred paths
of a link-cut tree, which keeps the number of pieces small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The shortest run, in words. A run also holds its period twice.
MIN_WORDS = 12
RUNS_TYPE = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


class SuffixAutomaton:
    """States with their longest passage (``length``) and suffix link; ``ends`` has the state of each prefix."""

    def __init__(self, words: list):
        self.length, self.link, following = [0], [-1], [{}]
        self.ends, last = [], 0
        length, link = self.length, self.link
        for word in words:
            state, at = len(length), last
            length.append(length[last] + 1)
            following.append({})
            while at >= 0 and word not in following[at]:
                following[at][word] = state
                at = link[at]
            if at < 0:
                link.append(0)
            else:
                onward = following[at][word]
                if length[onward] == length[at] + 1:
                    link.append(onward)
                else:
                    copy = state + 1
                    length.append(length[at] + 1)
                    following.append(following[onward].copy())
                    link += [copy, link[onward]]
                    link[onward] = copy
                    while at >= 0 and following[at].get(word) == onward:
                        following[at][word] = copy
                        at = link[at]
            self.ends.append(state)
            last = state


class ColouredPaths:
    """A fixed rooted tree whose root paths are coloured one after the other.

    Every preferred path has one colour. It is kept in a splay tree, upper nodes to the left, whose top
    knows the colour.
    """

    def __init__(self, parents: list[int]):
        self.above = parents[:]  # within a path the node above in its splay tree, at its top the node above the path
        self.left, self.right = [-1] * len(parents), [-1] * len(parents)
        self.colour = [-1] * len(parents)

    def _lift(self, x: int) -> None:
        """Makes ``x`` the top of its path's splay tree."""
        above, left, right = self.above, self.left, self.right
        while (up := above[x]) >= 0 and (left[up] == x or right[up] == x):
            top = above[up]
            in_path = top >= 0 and (left[top] == up or right[top] == up)
            if in_path and (left[top] == up) == (left[up] == x):
                self._turn(up, top)
                self._turn(x, up)
            else:
                self._turn(x, up)
                if in_path:
                    self._turn(x, top)

    def _turn(self, x: int, up: int) -> None:
        """Swaps ``x`` with ``up``, the node above it in the same splay tree."""
        above, left, right = self.above, self.left, self.right
        top = above[up]
        if left[up] == x:
            moved = left[up] = right[x]
            right[x] = up
        else:
            moved = right[up] = left[x]
            left[x] = up
        if moved >= 0:
            above[moved] = up
        above[x], above[up] = top, x
        if top >= 0:
            if left[top] == up:
                left[top] = x
            elif right[top] == up:
                right[top] = x
        self.colour[x] = self.colour[up]

    def recolour(self, x: int, colour: int) -> Iterator[tuple[int, int]]:
        """Gives the path from ``x`` to the root one colour; the old colours, each with its lowest node."""
        lower = -1
        while x >= 0:
            self._lift(x)
            if self.colour[x] >= 0:
                yield self.colour[x], x
            cut = self.right[x]
            if cut >= 0:
                self.colour[cut] = self.colour[x]
            self.right[x] = lower
            lower, x = x, self.above[x]
        self.colour[lower] = colour


def runs_of(words: list, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """Every (start, length, period) of the whole list, by start and period."""
    automaton = SuffixAutomaton(words)
    paths, ends = ColouredPaths(automaton.link), {}
    for end, state in enumerate(automaton.ends):
        for before, lowest in paths.recolour(state, end):
            period, shared = end - before, automaton.length[lowest]
            if shared >= period:
                ends[before - shared + 1, period] = end
    return sorted((start, end - start + 1, period) for (start, period), end in ends.items() if end - start + 1 >= min_words)


def repeating_stretches(words: list, min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """Stretches [from, to) that hold every run of ``min_words`` words or more, usually none.

    All words of a run lie in windows of half that length that the run holds at least twice. Only
    such words are kept, until each stretch is made of windows that it repeats itself.
    """
    size = min_words // 2
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    todo, found = [(0, len(words))], []
    while todo:
        start, end = todo.pop()
        n = end - start - size + 1
        if end - start < min_words:
            continue
        windows = hashes[start:start + n].copy()
        for i in range(1, size):
            windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[start + i:start + i + n]
        order = np.argsort(windows, kind="stable")
        same = windows[order[1:]] == windows[order[:-1]]
        if not same.any():
            continue
        steps = np.zeros(end - start + 1, np.int64)
        again = np.zeros(n, bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        steps[:n] += again
        steps[size:] -= again
        inside = np.diff(np.concatenate([[0], np.cumsum(steps[:-1]) > 0, [0]]).astype(np.int8))
        parts = list(zip((np.flatnonzero(inside == 1) + start).tolist(), (np.flatnonzero(inside == -1) + start).tolist(), strict=True))
        (found if parts == [(start, end)] else todo).extend(parts)
    return sorted(found)


def collapse(text: bytes | None, min_words: int = MIN_WORDS) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """A text's number of words, its runs, and the text with one period left of each, joined by single spaces."""
    words = (text or b"").split()
    runs = [(start + at, length, period) for start, end in repeating_stretches(words, min_words)
            for at, length, period in runs_of(words[start:end], min_words)]
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        return len(words), runs, b" ".join([words[i] for i in np.flatnonzero(kept).tolist()])
    return len(words), runs, b" ".join(words)


def periodic_runs(text: Column, min_words: int = MIN_WORDS) -> Column:
    """The runs of a whole text as a struct (n_words, runs, collapsed).

    Words are separated by ASCII white space and compared as written. A run is a longest stretch of at
    least ``min_words`` words, and of two periods, in which words one period apart are equal; ``period``
    is its smallest. ``runs`` has (start, length, period) by start and period, counted in words from 0.
    ``collapsed`` is the text with only the first period of every run. A null text has no words.
    """

    @F.arrow_udf(RUNS_TYPE)
    def find(texts: pa.Array) -> pa.Array:
        n_words, runs, collapsed = [], [], []
        for value in texts:
            n, found, rest = collapse(value.as_py(), min_words)
            n_words.append(n)
            runs.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            collapsed.append(rest)
        span = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(runs, pa.list_(span)), pa.array(collapsed, pa.binary()).cast(pa.string())],
            ["n_words", "runs", "collapsed"])

    return find(text.cast("binary"))
