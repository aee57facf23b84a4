"""Byte-pair merges of many words at once.

A tokenizer merges the symbols of one word after another, most of them in many
small steps. Here thousands of words of about the same length lie side by side
in an array, and each step merges one pair in every word.
"""

from __future__ import annotations

import numpy as np

NEVER = np.iinfo(np.int32).max
WORDS_AT_ONCE = 2_000
SLOT_BITS = 20


def _byte_characters() -> list[str]:
    """The characters that stand for the 256 bytes in byte-level vocabularies: printable ones for themselves, the rest from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordMerges:
    """The merges of a byte-level vocabulary; `model` is the part `model` of the tokenizer's file."""

    def __init__(self, model: dict) -> None:
        ids, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self._gap = len(ids)  # stands where there is no symbol
        # One row for bytes inside a word, one for the last byte.
        self._symbols = np.array([[ids.get(c + end, self._gap) for c in _byte_characters()] for end in ("", suffix)], np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self._keys = np.array([ids[a] * (self._gap + 1) + ids[b] for a, b in pairs], np.int64)
        # Hash tables from a pair to its rank: each holds the pairs that found their slot taken in the one before.
        self._tables, left = [], np.arange(len(pairs))
        while len(left):
            slots, first = np.unique(self._slot(self._keys[left], len(self._tables)), return_index=True)
            table = np.zeros(1 << SLOT_BITS, np.int32)
            table[slots] = left[first]
            self._tables.append(table)
            left = np.delete(left, first)

    @staticmethod
    def _slot(key: np.ndarray, table: int) -> np.ndarray:
        return (key * (0x1E3779B97F4A7C15 + 2 * table) >> (63 - SLOT_BITS)) & ((1 << SLOT_BITS) - 1)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How early each pair of symbols is merged; NEVER if it is not."""
        key = left * (self._gap + 1) + right
        rank = np.full(key.shape, NEVER, np.int32)
        for number, table in enumerate(self._tables):
            at = table[self._slot(key, number)]
            np.copyto(rank, at, where=self._keys[at] == key)
        return rank

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word (little-endian unsigned 32-bit). Words are not empty and hold no space."""
        octets = np.frombuffer(" ".join([*words, ""]).encode(), np.uint8)
        ends = np.flatnonzero(octets == 32)
        starts = np.concatenate([[0], ends + 1])[:-1]
        by_length, found = np.argsort(ends - starts, kind="stable"), [b""] * len(words)
        for at in range(0, len(words), WORDS_AT_ONCE):
            own = by_length[at : at + WORDS_AT_ONCE]
            symbols = self._merge(octets, starts[own], ends[own])
            there = symbols != self._gap
            ids, stops = symbols[there].astype("<u4").tobytes(), (4 * there.sum(axis=1).cumsum()).tolist()
            for word, start, stop in zip(own.tolist(), [0, *stops], stops, strict=False):
                found[word] = ids[start:stop]
        return found

    def _merge(self, octets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One row of symbols per word, merged as far as they go, with gaps between them and at both sides."""
        width = int((ends - starts).max()) + 2
        place = starts[:, None] + np.arange(-1, width - 1)
        symbols = self._symbols[(place == ends[:, None] - 1).astype(np.int8), octets[np.minimum(place, len(octets) - 1)]]
        symbols[(place < starts[:, None]) | (place >= ends[:, None])] = self._gap
        rank = np.full(symbols.shape, NEVER, np.int32)
        rank[:, :-1] = self._rank(symbols[:, :-1], symbols[:, 1:])
        # Each symbol's neighbours, as places in the flat arrays.
        flat, ranks = symbols.reshape(-1), rank.reshape(-1)
        after, before = np.arange(1, flat.size + 1), np.arange(-1, flat.size - 1)
        rows = np.arange(len(symbols))
        while True:
            left = rows * width + rank[rows].argmin(axis=1)
            left = left[ranks[left] < NEVER]
            if not len(left):
                return symbols
            rows, right, previous = left // width, after[left], before[left]
            following = after[right]
            flat[left], flat[right] = self._merged[ranks[left]], self._gap
            after[left], before[following] = following, left
            ranks[right] = NEVER
            ranks[left] = self._rank(flat[left], flat[following])
            ranks[previous] = self._rank(flat[previous], flat[left])
