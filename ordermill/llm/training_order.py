"""Token sequences on disk in the order in which training reads them.

A keyed permutation gives every sequence its slot in the shuffled order: a
Feistel network over a power of four, walked on until it lands below the number
of sequences. So the order is random, depends on the key alone and needs no
sort by random numbers, and any slot can be traced back. Slots are dealt in
ranges to shards of fixed-stride records: record `i` of a shard starts at byte
`i * stride`, so that training reads forward and can resume at any slot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.packing import TEXTS_AT_ONCE, encoded_texts, word_ids

ROUNDS = 6


def _mix(values: np.ndarray, key: int, turn: int) -> np.ndarray:
    """A 64-bit mixing function (the finaliser of splitmix64) of the values, the key and the round."""
    x = values.astype(np.uint64) + np.uint64((key * 0x9E3779B97F4A7C15 + turn * 0xD1B54A32D192ED03) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _feistel(values: np.ndarray, bits: int, key: int, inverse: bool) -> np.ndarray:
    mask, shift = np.uint64((1 << bits) - 1), np.uint64(bits)
    left, right = values >> shift, values & mask
    for turn in range(ROUNDS)[:: -1 if inverse else 1]:
        if inverse:
            left, right = right ^ (_mix(left, key, turn) & mask), left
        else:
            left, right = right, left ^ (_mix(right, key, turn) & mask)
    return (left << shift) | right


def permuted(values: np.ndarray, total: int, key: int, inverse: bool = False) -> np.ndarray:
    """Permute numbers from 0 to `total` - 1 by a key, or undo it."""
    bits = max(1, ((total - 1).bit_length() + 1) // 2)
    with np.errstate(over="ignore"):
        out = _feistel(values.astype(np.uint64), bits, key, inverse)
        while (outside := out >= np.uint64(total)).any():
            out[outside] = _feistel(out[outside], bits, key, inverse)
    return out.astype(np.int64)


def slot_of(number: Column, total: int, key: int) -> Column:
    """`permuted` as a column."""

    @F.pandas_udf("long")
    def slots(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, key))

    return slots(number)


def token_sequences(docs: DataFrame, tokenizer_path: str, length: int, end_id: int = 1) -> DataFrame:
    """Join the documents of each task, each ended by `end_id`, and cut them into sequences of `length` tokens.

    Returns `part`, `number` (from 0 within the part), `ids` (binary,
    little-endian unsigned 16-bit; a vocabulary with greater ids is an error) and
    `ids_crc32`. The last sequence of a part is filled up with `end_id`. The
    column `text` is read; a NULL text counts as empty.
    """
    with open(tokenizer_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (words_of, memo), part = word_ids(model.value), TaskContext.get().partitionId()
        # Ids are gathered as the encoder gives them, in 32 bits each, and shortened many at a time.
        end, stride, left, number = np.array([end_id], "<u4").tobytes(), 4 * length, bytearray(), 0

        def cut(octets: bytes) -> pa.RecordBatch:
            nonlocal number
            ids = np.frombuffer(octets, "<u4")[: len(octets) // stride * length]
            if ids.max(initial=0) > 0xFFFF:
                raise ValueError(f"token id {ids.max()} does not fit the shards' 16-bit records")
            rows = [row.tobytes() for row in ids.astype("<u2").reshape(-1, length)]
            numbers = np.arange(number, number + len(rows))
            number += len(rows)
            sums = pa.array([zlib.crc32(row) for row in rows], pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), part, np.int32)), pa.array(numbers), pa.array(rows, pa.binary()), sums],
                names=["part", "number", "ids", "ids_crc32"],
            )

        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for ids in encoded_texts(batch.slice(at, TEXTS_AT_ONCE).column(0), words_of, memo):
                    left += ids
                    left += end
                    if len(left) >= 64 * stride:
                        yield cut(bytes(left))
                        del left[: len(left) // stride * stride]
        if left:
            yield cut(bytes(left) + end * (-len(left) // 4 % length))

    return docs.select(F.col("text").cast("string")).mapInArrow(encode, "part int, number long, ids binary, ids_crc32 long")


def write_in_training_order(
    docs: DataFrame, tokenizer_path: str, workspace: str, length: int = 2048, per_shard: int = 8192, key: int = 2024
) -> DataFrame:
    """Write all sequences as shards in a keyed random order and return where each one lies.

    Shard `s` is the folder `shards/shard=s` under `workspace` and holds slots
    `s * per_shard` onwards, one record of `2 * length` bytes and a line feed
    each. Returns `slot`, `shard`, `position` (byte offset in the shard),
    `ids_crc32` and `part` and `number` (which sequence it is). An empty table
    gives an empty result.
    """
    folder = f"{workspace}/sequences"
    token_sequences(docs, tokenizer_path, length).write.option("compression", "zstd").parquet(folder)
    sequences = docs.sparkSession.read.parquet(folder)
    parts = sequences.groupBy("part").agg(F.count("*").alias("rows"))
    total = parts.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    before = parts.selectExpr("part", "sum(rows) OVER (ORDER BY part) - rows AS rows_before")
    # One row of two numbers per task that encoded documents, so its size is that of the task list.
    placed = (
        sequences.join(F.broadcast(before), "part")
        .withColumn("slot", slot_of(F.col("rows_before") + F.col("number"), max(1, total), key))
        .withColumn("shard", F.floor(F.col("slot") / per_shard).cast("int"))
    )
    (
        placed.select("shard", "slot", "ids").repartitionById(max(1, -(-total // per_shard)), "shard")
        .sortWithinPartitions("shard", "slot").select("shard", F.col("ids").cast("string").alias("value"))
        .write.partitionBy("shard").option("lineSep", "\n").text(f"{workspace}/shards")
    )
    position = (F.col("slot") % per_shard) * (2 * length + 1)
    return placed.select("slot", "shard", position.alias("position"), "ids_crc32", "part", "number")
