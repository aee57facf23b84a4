"""SentencePiece encoding and decoding with merge-type (BPE) vocabularies.

Encoding keeps an agenda of adjacent symbol pairs ordered by the score of the
piece they make, merges the best pair (the leftmost of equals), and puts the
pairs that this makes new on the agenda. Pieces never span the start of a word
in these vocabularies, so a text's ids are those of its words, and each distinct
word is merged once. Every new word is checked against the sentencepiece library
in the same Arrow batch, which fails the job if the two ever differ.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.memo import WordMemo

SPACE_MARK = "▁"
TEXTS_AT_ONCE = 200
SHORT, NEVER = 40, float("inf")


class MergeEncoder:
    """Encodes words with a merge-type vocabulary; `model` is the serialized model."""

    def __init__(self, model: bytes) -> None:
        os.environ.setdefault("PROTOCOL_BUFFERS_PYTHON_IMPLEMENTATION", "python")
        import sentencepiece

        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        special = {i for i in range(len(pieces)) if self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_byte(i)}
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special}
        self.ranks = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(re.search(f"[^{SPACE_MARK}]{SPACE_MARK}", p) for p in self.ids):
            raise ValueError("The vocabulary has pieces that span words")
        self.memo = WordMemo(self._checked)

    def encode_word(self, word: str) -> list[int]:
        """The ids of a word that follows a space; leading spaces of `word` are further spaces."""
        symbols = list(SPACE_MARK + word.replace(" ", SPACE_MARK))
        ids: list[int] = []
        for symbol in self._merged(symbols) if len(symbols) <= SHORT else self._merged_by_heap(symbols):
            known = self.ids.get(symbol)
            ids += [known] if known is not None else [self.bytes[b] for b in symbol.encode()]
        return ids

    def _merged(self, symbols: list[str]) -> list[str]:
        """Merge a short word; the agenda is a plain list of the pairs' ranks, in the order of the symbols."""
        rank = self.ranks.get
        agenda = [rank(a + b, NEVER) for a, b in zip(symbols, symbols[1:], strict=False)]
        while agenda and (best := min(agenda)) != NEVER:
            i = agenda.index(best)
            pair = symbols[i] + symbols[i + 1]
            symbols[i : i + 2] = [pair]
            del agenda[i]
            if i:
                agenda[i - 1] = rank(symbols[i - 1] + pair, NEVER)
            if i < len(agenda):
                agenda[i] = rank(pair + symbols[i + 1], NEVER)
        return symbols

    def _merged_by_heap(self, symbols: list[str | None]) -> list[str]:
        """Merge a long word; the agenda is a heap, which takes time in proportion to n log n."""
        n, ranks = len(symbols), self.ranks
        agenda = [
            (rank, i, i + 1, pair)
            for i in range(n - 1)
            if (rank := ranks.get(pair := symbols[i] + symbols[i + 1])) is not None
        ]
        heapq.heapify(agenda)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if symbols[left] is None or symbols[right] is None or symbols[left] + symbols[right] != pair:
                continue  # one of the two has merged with another symbol meanwhile
            symbols[left], symbols[right] = pair, None
            after[left] = nxt = after[right]
            if nxt < n:
                before[nxt] = left
                if (rank := ranks.get(new := pair + symbols[nxt])) is not None:
                    heapq.heappush(agenda, (rank, left, nxt, new))
            if (previous := before[left]) >= 0 and (rank := ranks.get(new := symbols[previous] + pair)) is not None:
                heapq.heappush(agenda, (rank, previous, left, new))
        return [s for s in symbols if s is not None]

    def _checked(self, words: list[str]) -> list[bytes]:
        own = [self.encode_word(w) for w in words]
        theirs = self.library.encode([w or " " for w in words], num_threads=1)
        for word, ids, expected in zip(words, own, theirs, strict=True):
            if word and ids != expected:
                raise ValueError(f"The ids of {word[:80]!r} differ from the library's")
        return [np.array(ids, "<i4").tobytes() for ids in own]

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        words = [_words(t) for t in texts]
        ids_of = self.memo.lookup(words)
        return [b"".join(map(ids_of, own)) for own in words]


def _words(text: str) -> list[str]:
    """Split before each run of spaces; the run's first space, and the one put before every text, are left out."""
    if not text:
        return []
    text = text.replace(SPACE_MARK, " ")
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [part[1:] for part in re.findall(" +[^ ]*", " " + text)]
    return text.split(" ")


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> MergeEncoder:
    return MergeEncoder(model)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every whole text to ids and decode the ids again.

    Reads `doc_id` and `text`; a NULL text counts as empty, and an empty text
    has no ids. Returns `doc_id`, `ids` (array of int, without begin or end ids)
    and `decoded` (string), one row per input row. An empty table gives an empty
    result.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                encoded = encoder.encode_texts([t or "" for t in part.column(1).to_pylist()])
                ids = [np.frombuffer(e, "<i4") for e in encoded]
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                decoded = encoder.library.decode([i.tolist() for i in ids], num_threads=1)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), lists, pa.array(decoded, pa.string())], names=["doc_id", "ids", "decoded"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, ids array<int>, decoded string"
    )
