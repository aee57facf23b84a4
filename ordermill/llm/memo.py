"""A bounded memo for encoders that work word by word.

Natural text repeats its words, so a task that encodes each distinct word once
does a fraction of the work. Frequent words survive when the memo is full:
entries live in a young and an old generation, and a word that is used again
moves back to the young one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable


class WordMemo:
    """Maps words to encoded values, keeping at most about twice `size` of them."""

    def __init__(self, encode: Callable[[list[str]], Iterable], size: int = 300_000, longest: int = 64):
        self._encode, self._size, self._longest = encode, size, longest
        self._young: dict = {}
        self._old: dict = {}

    def lookup(self, words_of_texts: list[list[str]]) -> Callable[[str], object]:
        """A function from each word of these texts to its encoded value."""
        if len(self._young) > self._size:
            self._old, self._young = self._young, {}
        young, old = self._young, self._old
        missing = set().union(*words_of_texts).difference(young)
        if old:
            needed, missing = missing, missing.difference(old)
            again = needed - missing
            young.update(zip(again, map(old.__getitem__, again), strict=True))
        missing = list(missing)
        found = dict(zip(missing, self._encode(missing), strict=True)) if missing else {}
        long_words = {w: found.pop(w) for w in missing if len(w) > self._longest}
        young.update(found)
        if not long_words:
            return young.__getitem__
        # Very long words are used for this batch only, so that the memo's size stays bounded in bytes.
        return lambda word: long_words[word] if word in long_words else young[word]
