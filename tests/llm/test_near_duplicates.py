from __future__ import annotations

import random
import re

import xxhash

from conftest import prose
from ordermill.llm import simhash
from ordermill.llm.components import connected_components


def slow_fingerprint(text: str | None) -> int:
    """The definition, bit by bit."""
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints: list[tuple[int, int]], radius: int) -> dict[int, int]:
    """The smallest id reachable from each id, by comparing all pairs."""
    root = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= radius and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


def test_fingerprint_follows_its_definition():
    for text in [None, "", " \n", "One", "one TWO", "ÄÖ Ä b", prose(1, 400), "a b c " * 50, "x y z\x0bq"]:
        assert simhash.fingerprint(text and text.encode()) & (2**64 - 1) == slow_fingerprint(text)


def test_links_connect_all_fingerprints_within_the_radius(spark, scratch):
    rng = random.Random(5)
    seeds = [rng.getrandbits(64) for _ in range(40)]
    values = set(seeds)
    for seed in seeds:
        for _ in range(5):
            near = seed
            for bit in rng.sample(range(64), rng.randint(1, 4)):
                near ^= 1 << bit
            values.add(near)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), 2)
    found = {r.node: r.root for r in connected_components(links, scratch).collect()}
    expected = slow_groups([(v, v & (2**64 - 1)) for v in signed], 2)
    assert {v: found.get(v, v) for v in signed} == expected
    assert len(set(expected.values())) > 40


def test_chain_is_one_component(spark, scratch):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links, scratch).collect()}
    assert found == {**dict.fromkeys(range(1, 61), 0), 101: 100}


def test_groups_of_odd_documents(odd_docs, no_docs, scratch):
    rows = simhash.near_duplicate_groups(odd_docs, f"{scratch}/a").collect()
    assert len(rows) == odd_docs.count()
    groups = sorted((r.doc_id, r.component_id) for r in rows if r.doc_id is not None)
    assert groups == [(0, 0), (0, 0), (1, 1), (2, 1), (3, 1), (5, 5), (6, 6), (7, 7)]
    assert [r.component_id for r in rows if r.doc_id is None] == [None]
    assert simhash.near_duplicate_groups(no_docs, f"{scratch}/b").count() == 0


def test_one_row_of_each_group_stays(spark, odd_docs, no_docs, scratch):
    kept = simhash.keep_one_per_group(odd_docs, f"{scratch}/a")
    assert kept.columns == odd_docs.columns
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in kept.collect()) == [-1, 0, 1, 5, 6, 7]
    assert simhash.keep_one_per_group(no_docs, f"{scratch}/b").count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark, scratch):
    rows = [(1, prose(1)), (2, prose(1)), (2, prose(2)), (3, prose(2)), (None, prose(3)), (None, prose(3)), (None, prose(1))]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string"), scratch).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(1, prose(1)), (2, prose(2)), (None, prose(3))}
    assert len(kept) == 3
