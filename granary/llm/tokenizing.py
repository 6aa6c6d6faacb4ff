"""Fast encoding of whole texts with a ``tokenizers`` file: each distinct word is encoded once.

A byte-level or word BPE tokenizer never merges across a space that separates two
words, so a text's ids are its words' ids in a row. Words repeat a lot: each worker
keeps the ids of the words it has met and only new words reach the tokenizer.
"""

from __future__ import annotations

import os
import re
from itertools import repeat

import numpy as np

# Where these occur, words do not stand alone: such a text is encoded as one unit.
_RUNS = ["  ", " \n", "\n ", "\n\n", "\0", "\t", "\r", "\v", "\f", "\x1c", "\x1d", "\x1e", "\x1f"]
_ALL_RUNS = [*_RUNS, "\x85", "\xa0", "\u1680", *map(chr, range(0x2000, 0x200B)), "\u2028", "\u2029", "\u202f", "\u205f",
             "\u3000"]
_STOPS = (".", ",")
MAX_WORDS = 900_000
MAX_IDS = 16_000_000


def tokenizer_text(path: str) -> str:
    """The tokenizer file's content, read where the job starts and shipped with its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes groups of texts; special-token strings in a text are ordinary text."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        # What to put between new words to find where the ids of each end.
        self.mark = next(m for m in ("\n", " \0 ") if len(self._ids("a" + m + "a")) == 3)
        self.mark_id = self._ids("a" + self.mark + "a")[1]
        self.stop_ids = {stop: self._ids("a" + stop)[1] for stop in _STOPS}
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.starts = np.zeros(1024, np.int64)
        self.lengths = np.zeros(1024, np.int64)
        self.ids = np.zeros(4096, np.uint32)
        self.used = 0

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    @staticmethod
    def _units(text: str) -> list[str]:
        """The text's words and line ends; \\0 marks a word that no space precedes, \\0\\0
        a text that must be encoded as a whole."""
        if text[:1] in ("", " ", "\n") or text[-1] in " \n":
            return ["\0\0" + text]
        for run in _RUNS if text.isascii() else _ALL_RUNS:
            if run in text:
                return ["\0\0" + text]
        return ("\0" + text.replace("\n", " \n \0")).split(" ")

    def _learn(self, units: list[str]) -> None:
        """Encodes new units and gives them slots. A stop or comma after a letter is an id of its own,
        so words that differ only there are encoded once."""
        ended = [u for u in units if u[-1:] in _STOPS and u[-2:-1].isalpha() and u[:2] != "\0\0"]
        if ended:
            stems = [u[:-1] for u in ended]
            rest = set(units).difference(ended).union(stems).difference(self.slots)
            if rest:
                self._learn(list(rest))
            slots = np.fromiter(map(self.slots.__getitem__, stems), np.int64, len(stems))
            ids, lengths = self._gather(slots)
            stops = np.fromiter((self.stop_ids[u[-1]] for u in ended), np.uint32, len(ended))
            self._store(ended, lengths + 1, np.insert(ids, np.cumsum(lengths), stops))
            return
        plain = [u for u in units if u[:2] != "\0\0" and u != "\n"]
        alone = [u for u in units if u[:2] == "\0\0" or u == "\n"]
        coded = [np.asarray(self._ids(u.removeprefix("\0\0")), np.uint32) for u in alone]
        lengths = [np.fromiter(map(len, coded), np.int64, len(coded))]
        texts = [u[1:] if u[:1] == "\0" else " " + u for u in plain]
        for at in range(0, len(texts), 500):
            ids = np.asarray(self._ids(self.mark.join(texts[at:at + 500])), np.uint32)
            marked = ids == self.mark_id
            ends = np.append(np.flatnonzero(marked), len(ids))
            assert len(ends) == len(texts[at:at + 500]), "a word holds the mark"
            lengths.append(np.diff(ends, prepend=-1) - 1)
            coded.append(ids[~marked])
        self._store(alone + plain, np.concatenate(lengths), np.concatenate(coded))

    def _store(self, units: list[str], lengths: np.ndarray, flat: np.ndarray) -> None:
        first = len(self.slots)
        self.starts = _room(self.starts, first, len(units))
        self.lengths = _room(self.lengths, first, len(units))
        self.ids = _room(self.ids, self.used, len(flat))
        self.starts[first:first + len(units)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first:first + len(units)] = lengths
        self.ids[self.used:self.used + len(flat)] = flat
        self.used += len(flat)
        self.slots.update(zip(units, range(first, first + len(units)), strict=True))

    def _gather(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of units in a row, and each one's number of ids."""
        lengths = self.lengths[slots]
        where = np.repeat(self.starts[slots] - np.cumsum(lengths) + lengths, lengths)
        return self.ids[where + np.arange(len(where))], lengths

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row (uint32) and each text's number of ids."""
        known, used = len(self.slots), self.used
        units: list[str] = []
        ends = []
        for text in texts:
            units += self._units(text)
            ends.append(len(units))
        slots = np.fromiter(map(self.slots.get, units, repeat(-1)), np.int64, len(units))
        new = np.flatnonzero(slots < 0)
        if len(new):
            missing = [units[i] for i in new.tolist()]
            self._learn(list(dict.fromkeys(missing)))
            slots[new] = np.fromiter(map(self.slots.__getitem__, missing), np.int64, len(missing))
        ids, lengths = self._gather(slots)
        until = np.cumsum(lengths)
        if len(self.slots) > MAX_WORDS or self.used > MAX_IDS:  # full: the first words met stay
            if known:
                for unit in [*self.slots][known:]:
                    del self.slots[unit]
                self.used = used
            else:  # one group alone is too much
                self._clear()
        text_ends = until[np.asarray(ends, np.int64) - 1] if texts else np.zeros(0, np.int64)
        return ids, np.diff(text_ends, prepend=0)


def _room(array: np.ndarray, used: int, more: int) -> np.ndarray:
    if used + more <= len(array):
        return array
    wider = np.zeros(max(2 * len(array), used + more), array.dtype)
    wider[:used] = array[:used]
    return wider


_encoders: dict[int, WordEncoder] = {}


def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process and tokenizer, kept between tasks."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def encoded_groups(ids_and_texts, encoder: WordEncoder, end_id: int, group_chars: int = 2_000_000):
    """Yields (keys, ids, counts) for groups of about ``group_chars`` characters, ``end_id``
    appended to each text. A null text counts as empty."""
    keys, texts, chars = [], [], 0

    def done():
        ids, counts = encoder.encode(texts)
        return keys, np.insert(ids, np.cumsum(counts), end_id), counts + 1

    for key, text in ids_and_texts:
        keys.append(key)
        texts.append(text or "")
        chars += len(texts[-1])
        if chars >= group_chars or len(texts) >= 20_000:
            yield done()
            keys, texts, chars = [], [], 0
    if texts:
        yield done()
