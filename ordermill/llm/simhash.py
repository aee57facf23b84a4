"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint has one bit per hash bit of its word shingles: the
bit's majority over all shingles. Near copies differ in few bits, so documents
link when their fingerprints differ in at most `radius` bits.

Exact copies share a fingerprint, so only distinct fingerprints are compared.
They are dealt into shards that any two close fingerprints share: the 64 bits
fall into `radius + 4` blocks, two fingerprints within the radius agree on at
least 4 of them, and each choice of 4 blocks is a shard key. What remains free
within a shard is at most 22 bits for a radius of 2, so a shard has a fixed
largest size however large the corpus or a group of near copies is. Each shard
becomes a BK-tree (children keyed by their distance to the parent), and a search
follows only the edges that can hold a value within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.components import connected_components
from ordermill.sources.workspace import materialize

SHARED_BLOCKS = 4
HASHES_AT_ONCE = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The signed 64-bit SimHash of a UTF-8 text; 0 without words.

    A-Z count as a-z; words are runs of anything but ASCII white space. A text
    with fewer words than a shingle counts as one shingle.
    """
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i : i + n] for i in range(min(shingle_words, len(words)))), strict=True))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(s, seed) for s in shingles), np.dtype("<u8"), n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        octets = hashes[i : i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint_of(text: Column, shingle_words: int = 3, seed: int = 42) -> Column:
    """`fingerprint` as a column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words, seed) for t in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def differing_bits(a: int, b: int) -> int:
    """Hamming distance of two 64-bit values, signed or not."""
    return ((a ^ b) & (2**64 - 1)).bit_count()


class BKTree:
    """64-bit values in a tree whose edges carry the Hamming distance between parent and child."""

    def __init__(self) -> None:
        self._root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        if self._root is None:
            self._root = (value, {})
            return
        node = self._root
        while (distance := differing_bits(node[0], value)) in node[1]:
            node = node[1][distance]
        if distance:
            node[1][distance] = (value, {})

    def within(self, value: int, radius: int) -> list[int]:
        """All values at most `radius` bits away."""
        found, todo = [], [self._root] if self._root else []
        while todo:
            there, children = todo.pop()
            distance = differing_bits(there, value)
            if distance <= radius:
                found.append(there)
            for edge, child in children.items():
                if distance - radius <= edge <= distance + radius:
                    todo.append(child)
        return found


def spanning_links(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect all values within the radius of each other, at most one fewer than there are values."""
    tree, parent, links = BKTree(), {}, []

    def top(v: int) -> int:
        while parent[v] != v:
            parent[v] = v = parent[parent[v]]
        return v

    for value in values:
        if value in parent:
            continue
        parent[value] = value
        for near in tree.within(value, radius):
            if (a := top(near)) != (b := top(value)):
                parent[a] = b
                links.append((near, value))
        tree.add(value)
    return links


def _shard_masks(radius: int) -> list[int]:
    """Signed masks that keep each choice of 4 of `radius + 4` blocks of bits."""
    edges = [round(64 * i / (radius + SHARED_BLOCKS)) for i in range(radius + SHARED_BLOCKS + 1)]
    blocks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [sum(kept) for kept in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links (`a`, `b`) that connect all `fingerprint` values within `radius` bits of each other."""
    masks = _shard_masks(radius)
    dealt = distinct.select(
        "fingerprint", F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks))).alias("choice", "kept")
    )
    shards = dealt.groupBy("choice", "kept").agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for members in batch.column(0).to_pylist() for link in spanning_links(sorted(members), radius)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], names=["a", "b"]
            )

    return shards.select("members").mapInArrow(search, "a long, b long").distinct()


def near_duplicate_groups(
    docs: DataFrame, workspace: str, shingle_words: int = 3, radius: int = 2, seed: int = 42
) -> DataFrame:
    """Group the documents whose fingerprints are linked, directly or through others.

    Reads `doc_id` and `text` of `docs`; other columns play no part. Returns one
    row per input row: `doc_id`, `fingerprint` (long) and `component_id`, the
    smallest doc_id of the group. Texts that are NULL or without words have
    fingerprint 0 and so form one group, with any text whose fingerprint is
    that close to 0. Rows without a doc_id take part but never name a group; a
    group of such rows alone has a NULL component_id. An empty table gives an
    empty result. Intermediate tables are written under `workspace`.
    """
    prints = materialize(
        docs.select("doc_id", fingerprint_of(F.col("text"), shingle_words, seed).alias("fingerprint")), f"{workspace}/fingerprints"
    )
    distinct = materialize(
        prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), f"{workspace}/distinct"
    )
    roots = connected_components(fingerprint_links(distinct, radius), f"{workspace}/components")
    rooted = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_per_group(docs: DataFrame, workspace: str, shingle_words: int = 3, radius: int = 2, seed: int = 42) -> DataFrame:
    """The rows and columns of `docs`, but of each group of near copies only one row.

    That is the row with the smallest doc_id, one without an id only if no row
    of the group has one. Rows are told apart by id and text, so rows that share
    an id are each judged by their own text, and of repeated rows one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    whole = docs.select(F.struct("*").alias("row"), "text", key.alias("doc_id"))
    groups = materialize(near_duplicate_groups(whole, workspace, shingle_words, radius, seed), f"{workspace}/groups")
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    kept = whole.select("row", "doc_id").join(copies, "doc_id", "left_anti")
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        firsts = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(firsts)
    return kept.select("row.*")
