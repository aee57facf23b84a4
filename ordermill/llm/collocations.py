"""Phrases whose words occur together far more often than apart, counted over any amount of text.

Most word sequences occur once, so counting them all would need as much room as
the text. A first pass therefore keeps Misra-Gries summaries: every word sequence
has a 48-bit key, the key's first bits name its hash partition, and a partition
keeps more counters than its mass (the occurrences in it) divided by the wanted
count. Whenever a summary is full, all counters lose what the least of them
holds. That can happen fewer times than the wanted count, so every sequence that
is frequent enough survives. Summaries of parts of the text merge into one of the
whole. Words and pairs of words are summarised first; longer sequences only where
all of their pairs survived. A last pass counts exactly what is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.sources.workspace import materialize

# Bytes of text that a task summarises at once, and that share a hash partition.
CHUNK_BYTES = 4 * 2**20
KEY_BITS = 48
# The set of surviving keys is sent to every task, so its size has a limit: 2^29 bits are 64 MB.
LARGEST_SET = 29
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Lower-case letters for A-Z; a line feed for what ends a piece of text, a space for what ends a word.
FOLDED = bytes(
    10 if byte in b".,;:!?\n\x0b\x0c\r" else 32 if byte == 9 else byte + 32 if 65 <= byte <= 90 else byte for byte in range(256)
)


class Words:
    """The words of some texts of one language in order, as numbers into `vocabulary`, and the piece each stands in."""

    def __init__(self, language: str, texts: list[bytes]):
        data = b"\n".join(texts).translate(FOLDED) + b"\n"
        characters = np.frombuffer(data, np.uint8)
        ends = np.flatnonzero((characters == 10) | (characters == 32)) + 1
        offsets = np.append(0, ends).astype(np.int32)
        # Each element is a word with the separator after it.
        coded = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        elements = coded.dictionary.to_pylist()
        numbers = {b"": 0}
        word = np.array([numbers.setdefault(e[:-1], len(numbers)) for e in elements])
        last = np.array([e[-1] == 10 for e in elements])
        order = coded.indices.to_numpy()
        words, ends_piece = word[order], last[order]
        pieces = np.cumsum(ends_piece) - ends_piece
        self.language, self.vocabulary = language, list(numbers)
        self.words, self.pieces = words[words > 0], pieces[words > 0]

    def keys(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1 to `longest` words: where such a sequence starts, and its key."""
        seed = xxhash.xxh64_intdigest(self.language)
        hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in self.vocabulary], np.uint64)[self.words]
        mixed = hashes
        for length in range(1, longest + 1):
            if length > 1:
                mixed = mixed[:-1] * MULTIPLIER + hashes[length - 1 :]
            starts = np.flatnonzero(self.pieces[: len(mixed)] == self.pieces[length - 1 :])
            yield starts, mixed[starts] >> np.uint64(64 - KEY_BITS)

    def phrases(self, starts: np.ndarray, length: int) -> tuple[list[bytes], np.ndarray]:
        """The distinct phrases of `length` words at these places, and how often each occurs there."""
        same = self.words[starts]
        for i in range(1, length):
            same = np.unique(same * len(self.vocabulary) + self.words[starts + i], return_inverse=True)[1]
        _, first, counts = np.unique(same, return_index=True, return_counts=True)
        rows = self.words[starts[first][:, None] + np.arange(length)].tolist()
        return [b" ".join([self.vocabulary[w] for w in row]) for row in rows], counts


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Words]]:
    """The words of a task's documents by language, some megabytes of text at a time."""
    texts: dict[str, list[bytes]] = {}
    size = 0
    for batch in batches:
        for language, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            texts.setdefault(language, []).append(text.as_py())
            size += len(texts[language][-1])
            if size >= CHUNK_BYTES:
                yield [Words(*t) for t in texts.items()]
                texts, size = {}, 0
    if texts:
        yield [Words(*t) for t in texts.items()]


class Summary:
    """A Misra-Gries summary: counters for at most `capacity` keys.

    No counter exceeds its key's true count, nor falls short of it by more than `error`.
    """

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Add the counters of another summary."""
        keys, place = np.unique(np.append(self.keys, keys), return_inverse=True)
        total = np.zeros(len(keys), np.int64)
        np.add.at(total, place, np.append(self.counts, counts))
        if len(keys) > self.capacity:
            # The largest counter that has no room; at least `capacity` others lose as much.
            lost = np.partition(total, -self.capacity - 1)[-self.capacity - 1]
            self.error += int(lost)
            keys, total = keys[total > lost], total[total > lost] - lost
        self.keys, self.counts = keys, total


class Survivors:
    """A set of keys by their first bits: it may hold a few more keys than were put in, but never lacks one."""

    def __init__(self, bits: int):
        self.bits, self.flags = bits, np.zeros(2 ** (bits - 3), np.uint8)

    def has(self, keys: np.ndarray) -> np.ndarray:
        places = keys >> np.uint64(KEY_BITS - self.bits)
        return (self.flags[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _possible(words: Words, lengths: range, survivors: Survivors | None) -> Iterator[np.ndarray]:
    """The keys of all word sequences of these lengths whose pairs of neighbouring words have all survived."""
    pairs = np.zeros(len(words.words), bool)
    for length, (starts, keys) in enumerate(words.keys(lengths[-1]), 1):
        if survivors and length == 2:
            pairs[starts[survivors.has(keys)]] = True
        if length in lengths:
            if survivors:
                keys = keys[np.logical_and.reduce([pairs[starts + i] for i in range(length - 1)])]
            yield keys


def _counted(parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order and how often each occurs."""
    keys = np.concatenate(parts)
    parts.clear()
    keys.sort()
    bounds = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    return keys[bounds], np.diff(bounds, append=len(keys))


def _summaries(docs: DataFrame, lengths: range, partition_bits: int, survivors: Broadcast | None) -> DataFrame:
    """Summaries of parts of the text: one row per part and hash partition, with every key's exact count in that part."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            keys, counts = _counted([k for words in chunk for k in _possible(words, lengths, survivors and survivors.value)])
            del chunk
            parts = keys >> np.uint64(KEY_BITS - partition_bits)
            bounds = np.flatnonzero(np.diff(parts, prepend=-1, append=-1).astype(bool)) if len(keys) else np.zeros(1, int)
            packed = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : KEY_BITS // 8]
            rows = [
                (int(parts[a]), int(counts[a:b].sum()), packed[a:b].tobytes(), counts[a:b].astype("<u4").tobytes())
                for a, b in zip(bounds[:-1], bounds[1:], strict=True)
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["part", "mass", "keys", "counts"])

    return docs.mapInArrow(summarise, "part long, mass long, keys binary, counts binary")


def _add_survivors(found: Survivors, summaries: DataFrame, least: int, partition_bits: int) -> None:
    """Put in the keys that may occur `least` times."""
    set_bits = found.bits
    own_bits = set_bits - partition_bits

    def merge(table: pa.Table) -> pa.Table:
        mass = sum(table["mass"].to_pylist())
        summary = Summary(mass // least + 1)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def add() -> None:
            if waiting:
                summary.merge(*(np.concatenate(c) for c in zip(*waiting, strict=True)))
                waiting.clear()

        for keys, counts in zip(table["keys"], table["counts"], strict=True):
            packed = np.frombuffer(keys.as_py(), np.uint8).reshape(-1, KEY_BITS // 8)
            padded = np.zeros((len(packed), 8), np.uint8)
            padded[:, : KEY_BITS // 8] = packed
            waiting.append((padded.view("<u8").ravel(), np.frombuffer(counts.as_py(), "<u4").astype(np.int64)))
            if sum(len(k) for k, _ in waiting) > summary.capacity + 100_000:
                add()
        add()
        kept = summary.keys[summary.counts + summary.error >= least]
        flags = np.zeros(2**own_bits, bool)
        flags[(kept >> np.uint64(KEY_BITS - set_bits)) & np.uint64(2**own_bits - 1)] = True
        return pa.table({"part": table["part"][:1], "flags": pa.array([np.packbits(flags, bitorder="little").tobytes()])})

    flags = found.flags.reshape(2**partition_bits, -1)
    for row in summaries.groupBy("part").applyInArrow(merge, "part long, flags binary").collect():
        flags[row["part"]] |= np.frombuffer(row["flags"], np.uint8)


def phrase_counts(docs: DataFrame, workspace: str, longest: int = 4, least: int = 30) -> DataFrame:
    """How often each phrase of up to `longest` words occurs in each language, if it does so `least` times.

    `docs` has `lang` and `text`. Letters A-Z count as lower case. The
    characters . , ; : ! ? and line breaks end a phrase; spaces and tabs
    separate words. A NULL text is empty, a NULL language is `und`. Returns
    `lang`, `phrase` (words joined by single spaces) and `occurrences`, and for
    each language one row with an empty phrase that counts all of its words.
    An empty table gives an empty result.
    """
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    partition_bits = max(3, min(20, (size // CHUNK_BYTES).bit_length()))
    # Room for a few times as many keys as can be frequent in natural text.
    set_bits = max(partition_bits + 3, min(LARGEST_SET, (size // 16).bit_length()))
    context, found = docs.sparkSession.sparkContext, Survivors(set_bits)
    # Words and pairs first, as a longer sequence is only frequent if all of its pairs are.
    _add_survivors(found, _summaries(texts, range(1, 3), partition_bits, None), least, partition_bits)
    if longest > 2:
        _add_survivors(found, _summaries(texts, range(3, longest + 1), partition_bits, context.broadcast(found)), least, partition_bits)
    survivors = context.broadcast(found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            for words in chunk:
                phrases, counts = [b""], [np.array([len(words.words)])]
                for length, (starts, keys) in enumerate(words.keys(longest), 1):
                    own, occurrences = words.phrases(starts[survivors.value.has(keys)], length)
                    phrases += own
                    counts.append(occurrences)
                columns = [pa.array([words.language] * len(phrases)), pa.array(phrases, pa.binary()), pa.array(np.concatenate(counts))]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "occurrences"])

    parts = texts.mapInArrow(count, "lang string, phrase binary, occurrences long")
    counted = parts.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("occurrences").alias("occurrences"))
    return materialize(counted.where((F.col("occurrences") >= least) | (F.col("phrase") == "")), f"{workspace}/phrase-counts")


def _joined(words: Column, first: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def collocations(docs: DataFrame, workspace: str, longest: int = 4, least: int = 30, overlap: int = 80, best: int = 2_000) -> DataFrame:
    """Each language's `best` phrases of 2 to `longest` words by how closely their words belong together.

    A phrase that occurs `a` times is cut in two at every place; with parts that
    occur `l` and `r` times, the lowest 2000000 * a / (l + r), rounded down, is
    its score (1000000 if neither part ever occurs without the other; of equal
    cuts, the first counts). Phrases go if a longer one that contains them
    occurs at least `overlap` percent as often. Ties rank by `a`, then by the
    phrase's bytes. See `phrase_counts` for what counts as a word and for NULLs.

    Returns `lang`, `rank` (from 1), `phrase`, `a`, `l`, `r`, `n` (all words of
    the language) and `score`.
    """
    counted = phrase_counts(docs, workspace, longest, least)
    frequent = counted.where("phrase != ''").select("lang", "phrase", F.split("phrase", " ").alias("words"), F.col("occurrences").alias("a"))
    phrases = frequent.where(F.size("words") > 1)

    size = F.size("words")
    # Every place of every shorter phrase within a longer one.
    inside = phrases.where(size > 2).select("lang", "a", "words", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
    inside = inside.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("start"))
    longer = inside.groupBy("lang", _joined(F.col("words"), F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    wide = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * overlap
    own = phrases.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(wide, F.lit(False)))

    cuts = own.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("first", _joined(F.col("words"), 1, F.col("k"))).withColumn("rest", _joined(F.col("words"), F.col("k") + 1, size - F.col("k")))
    for side, part in (("l", "first"), ("r", "rest")):
        cuts = cuts.join(frequent.select("lang", F.col("phrase").alias(part), F.col("a").alias(side)), ["lang", part])
    score = F.expr("(CAST(a AS decimal(20,0)) * 2000000) DIV (CAST(l AS decimal(20,0)) + r)")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = "ORDER BY score DESC, a DESC, phrase"
    # A language may hold most phrases, so each sixteenth of it is cut down first.
    near = scored.withColumn("place", F.expr(f"row_number() OVER (PARTITION BY lang, pmod(hash(phrase), 16) {order})")).where(F.col("place") <= best)
    ranked = near.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY lang {order})")).where(F.col("rank") <= best)
    totals = counted.where("phrase = ''").select("lang", F.col("occurrences").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
