"""Packing documents into training sequences: greedy best fit, then best two fit.

Only a document's length matters for where it fits, and a sequence has few
possible lengths, so the packing is planned on the number of documents of each
length. The plan has at most a few rows per length whatever the corpus size; a
join then hands its places out to the documents.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.memo import WordMemo
from ordermill.llm.word_merges import WordMerges
from ordermill.sources.workspace import materialize

ROWS_PER_BUCKET = 4_000
TEXTS_AT_ONCE = 1_000


# Latin letters, or marks: a lower-casing tokenizer splits a word of both at that point alone.
PLAIN_WORD = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]{1,64}|[.,;:!?&#%$*]{1,9}")
# Marks that end a word and stand behind a Latin letter.
MARKS_BEHIND = re.compile(r"[.,;:!?&#%$*](?<=[A-Za-zÀ-ÖØ-öø-ÿ].)[.,;:!?&#%$*]*(?![^ ])")
PROBE = "Été, maison?! 0 Straße: LAMP; 0 fields... %%% a& b#$* c"


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: bytes) -> tuple[Callable[[str | None], list[str]], WordMemo]:
    """A function from a text to its words, and their ids (little-endian unsigned 32-bit), encoded once by the tokenizers library.

    Most time goes into the tokenizer's own normalisation and splitting. Plain
    words need neither, so only the merges of its vocabulary are applied to them,
    if a probe shows that this tokenizer treats plain words so. Then marks behind
    a word count as words too, so that a word is encoded once whatever follows it.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer_json.decode())

    def whole_ids(texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in whole.encode_batch_fast(texts, add_special_tokens=False)]

    model = json.loads(tokenizer_json)["model"]
    merges = WordMerges(model) if model["type"] == "BPE" else None

    def merged(words: list[str]) -> list[bytes]:
        return merges.encode(" ".join(words).lower().split(" ")) if words else []

    def marks_apart(text: str) -> str:
        return MARKS_BEHIND.sub(r" \g<0>", text)

    plain = merges is not None and whole_ids([PROBE]) == [b"".join(merged(marks_apart(PROBE).split(" ")))]

    def words_of(text: str | None) -> list[str]:
        text = (text or "").replace("\n", " ")
        return (marks_apart(text) if plain else text).split(" ")

    def encode(words: list[str]) -> list[bytes]:
        simple = list(filter(PLAIN_WORD.fullmatch, words)) if plain else []
        found = dict(zip(simple, merged(simple), strict=True))
        rest = [w for w in words if w not in found]
        found.update(zip(rest, whole_ids(rest), strict=True))
        return list(map(found.__getitem__, words))

    # The memo lives as long as its Python worker, so its size is memory that other work lacks.
    return words_of, WordMemo(encode, size=150_000)


def encoded_texts(texts: pa.Array, words_of: Callable[[str | None], list[str]], memo: WordMemo) -> list[bytes]:
    """The ids of each text, from the two results of `word_ids`. Each different word is looked up once for all texts."""
    words = [words_of(t) for t in texts.to_pylist()]
    numbered = pa.array(list(chain.from_iterable(words)), pa.large_string()).dictionary_encode()
    different = numbered.dictionary.to_numpy(zero_copy_only=False).tolist()
    ids = pa.array(list(map(memo.lookup([different]), different)), pa.large_binary()).take(numbered.indices)
    _, offsets, octets = ids.buffers()
    ends = np.frombuffer(offsets, np.int64)[np.cumsum([0, *map(len, words)])].tolist()
    octets = memoryview(octets or b"")
    return [bytes(octets[start:end]) for start, end in pairwise(ends)]


def tokenized_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1, compress: bool = False
) -> DataFrame:
    """Encode whole texts, end each with `end_id`, and cut only those longer than `capacity` tokens.

    The tokenizer must drop white space, so that a text's ids are those of its
    words one after the other. Reads `doc_id` and `text`; a NULL text counts as
    empty and gives the end id alone. Returns `doc_id`, `piece` (from 0),
    `start` (the document's ids before it), `length` and `ids` (binary,
    little-endian unsigned 32-bit). With `compress`, `ids` are as `compressed`
    gives them, without a second Python worker to hold them all once more.
    """
    with open(tokenizer_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    stride, end = 4 * capacity, np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of, memo = word_ids(model.value)
        shorter = _shorter if compress else bytes
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(at, TEXTS_AT_ONCE)
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoded_texts(part.column(1), words_of, memo), strict=True):
                    ids += end
                    rows += [
                        (doc_id, k, i // 4, min(stride, len(ids) - i) // 4, shorter(ids[i : i + stride]))
                        for k, i in enumerate(range(0, len(ids), stride))
                    ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), arrow_types, strict=True)], names=names
                )

    names = ["doc_id", "piece", "start", "length", "ids"]
    arrow_types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary"
    )


def _shorter(octets: bytes) -> bytes:
    return pa.Codec("zstd", 1).compress(octets, asbytes=True)


def compressed(ids: Column) -> Column:
    """Token ids for their way through files and shuffles, which zstd shortens far more than Spark's default codecs."""

    @F.pandas_udf("binary")
    def shorter(ids: pd.Series) -> pd.Series:
        return pd.Series([_shorter(octets) for octets in ids], dtype=object)

    return shorter(ids)


def decompressed(ids: Column, length: Column) -> Column:
    """Undo `compressed` for pieces of `length` tokens."""

    @F.pandas_udf("binary")
    def longer(ids: pd.Series, length: pd.Series) -> pd.Series:
        codec = pa.Codec("zstd")
        return pd.Series([codec.decompress(octets, 4 * n, asbytes=True) for octets, n in zip(ids, length, strict=True)], dtype=object)

    return longer(ids, length)


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Plan sequences for `counts[length]` documents of each length.

    Each sequence is filled greedily: the longest unpacked document, then again
    and again the longest that fits. Then its smallest document gives way to
    two unpacked ones when those fill the gap with it taken out more tightly.
    A filling is repeated for as long as the documents last, so the work
    depends on the number of lengths, not of documents.

    Returns rows (length, first, last, per_sequence, sequence, offset): the
    documents of that length ranked first to last - 1 go to the sequences from
    `sequence` on, `per_sequence` of them side by side from `offset` on.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used = np.zeros(capacity + 1, np.int64)
    rows, sequence = [], 0
    while len(alive := np.flatnonzero(left)):
        # below[x]: the longest length up to x that has documents left, or 0
        below = np.zeros(capacity + 1, np.int64)
        below[alive] = alive
        below = np.maximum.accumulate(below)
        bin_, gap = {}, capacity
        length = int(alive[-1])
        while length:
            free = int(left[length]) - bin_.get(length, 0)
            if free:
                take = min(free, gap // length)
                bin_[length] = bin_.get(length, 0) + take
                gap -= take * length
                length = int(below[gap])
            else:
                length = int(below[min(length - 1, gap)])
        smallest = min(bin_)
        if gap and sum(bin_.values()) > 1:
            room = gap + smallest
            spare = left.copy()
            for n, k in bin_.items():
                spare[n] -= k
            there = np.flatnonzero(spare[: room + 1])
            if len(there):
                under = np.zeros(room + 1, np.int64)
                under[there] = there
                under = np.maximum.accumulate(under)
                partner = under[room - there]
                same = (partner == there) & (spare[there] < 2)
                partner[same] = under[np.maximum(there[same] - 1, 0)]
                total = np.where(partner > 0, there + partner, 0)
                best = int(total.argmax())
                if total[best] > smallest:
                    bin_[smallest] -= 1
                    for n in (int(there[best]), int(partner[best])):
                        bin_[n] = bin_.get(n, 0) + 1
        bin_ = {n: k for n, k in sorted(bin_.items(), reverse=True) if k}
        repeats, offset = min(int(left[n]) // k for n, k in bin_.items()), 0
        for n, k in bin_.items():
            rows.append((n, int(used[n]), int(used[n]) + k * repeats, k, sequence, offset))
            used[n] += k * repeats
            left[n] -= k * repeats
            offset += k * n
        sequence += repeats
    return rows


def pack(pieces: DataFrame, workspace: str, capacity: int = 4096) -> DataFrame:
    """Give every piece a place in a sequence of at most `capacity` tokens.

    `pieces` has `doc_id`, `piece` and `length` (1 to `capacity`); its other
    columns are kept, but `sequence_id` and `offset` are replaced. Places are
    gapless from offset 0. An empty table gives an empty result. The pieces are
    written under `workspace` once; leave out wide columns that are not needed.
    """
    spark = pieces.sparkSession
    # Rows travel whole in one column, so that no column name clashes.
    whole = pieces.drop("sequence_id", "offset").select("length", F.struct("*").alias("row"))
    pieces = materialize(whole, f"{workspace}/pieces")
    # Documents of one length are ranked in buckets, so that no length, however common, is ranked by one task.
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    buckets = spark.createDataFrame(
        [(n, 1 + c // ROWS_PER_BUCKET) for n, c in counts.items()], "length long, buckets long"
    )
    bucket = F.pmod(F.xxhash64("row.doc_id", "row.piece"), F.col("buckets"))
    dealt = pieces.join(F.broadcast(buckets), "length").withColumn("bucket", bucket).drop("buckets")
    sizes = dealt.groupBy("length", "bucket").agg(F.count("*").alias("rows"))
    before = sizes.selectExpr(
        "length", "bucket", "sum(rows) OVER (PARTITION BY length ORDER BY bucket) - rows AS ranked_before"
    )
    ranked = dealt.selectExpr(
        "*", "row_number() OVER (PARTITION BY length, bucket ORDER BY row.doc_id, row.piece) - 1 AS rank_in_bucket"
    ).join(before, ["length", "bucket"])
    place = _placer(plan_packing(counts, capacity))
    placed = ranked.withColumn("place", place("length", F.col("ranked_before") + F.col("rank_in_bucket")))
    return placed.select("row.*", F.col("place.sequence_id").alias("sequence_id"), F.col("place.offset").alias("offset"))


def by_sequence(placed: DataFrame) -> DataFrame:
    """The rows of `pack` in the order in which training reads them.

    All pieces of a sequence come one after another in the same partition, so
    their `ids` joined up are the sequence's tokens, and a file written from the
    partition holds whole sequences.
    """
    return placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")


def _placer(plan: list[tuple[int, int, int, int, int, int]]):
    """A column function from a piece's length and its rank among that length to its place."""
    table = np.array(sorted(plan) or [(0,) * 6], np.int64)
    span = int(table[:, 2].max()) + 1

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rows = table[np.searchsorted(table[:, 0] * span + table[:, 1], length * span + rank, side="right") - 1]
        at = rank.to_numpy() - rows[:, 1]
        return pd.DataFrame({"sequence_id": rows[:, 4] + at // rows[:, 3], "offset": rows[:, 5] + at % rows[:, 3] * rows[:, 0]})

    return place
