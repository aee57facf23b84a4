from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import collocations

WORDS = "river stone lamp garden winter copper field morning letter bridge orange silent paper window forest cloud".split()


def plain_collocations(rows, least, overlap, best):
    """The same result by counting everything in one dictionary."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]", piece) if w]
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    phrases = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    result = {}
    for (lang, *words), a in phrases.items():
        if any(
            100 * b >= overlap * a
            for (other, *longer), b in phrases.items()
            if other == lang and len(longer) > len(words) and any(longer[i : i + len(words)] == words for i in range(len(longer)))
        ):
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, *words[:k]], counts[lang, *words[k:]]
            cuts.append((2_000_000 * a // (left + right), k, left, right))
        score, _, left, right = min(cuts)
        result.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in result.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:best], 1)
    }


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    rows = []
    for i in range(240):
        words = [WORDS[int(w)] for w in rng.zipf(1.4, 80) % len(WORDS)] + [f"id{i}x{j}" for j in range(20)]
        for _ in range(3):
            words.insert(int(rng.integers(len(words))), "New  York\tCity" if i % 3 else "École Münster")
        marks = [" ", " ", " ", " ", ", ", ".", "\n", "  "]
        rows.append(("en" if i % 3 else ("de", None, "und")[i // 3 % 3], "".join(w + marks[int(m)] for w, m in zip(words, rng.integers(0, 8, len(words)), strict=True))))
    return rows + [("en", "the same passage again and again")] * 150 + [("en", None), ("en", ""), (None, " . \t"), ("fr", "one")]


@pytest.mark.parametrize("chunk", [4 * 2**20, 3_000])
def test_result_equals_a_plain_count(spark, scratch, texts, monkeypatch, chunk):
    monkeypatch.setattr(collocations, "CHUNK_BYTES", chunk)
    docs = spark.createDataFrame([(*t, i, "x") for i, t in enumerate(texts)], "lang string, text string, a int, phrase string").repartition(3)
    got = {tuple(r) for r in collocations.collocations(docs, scratch, least=12, best=60).collect()}
    expected = plain_collocations(texts, 12, 80, 60)
    assert len(expected) > 100 and any(p[2] == "new york city" for p in expected)
    assert got == expected


def test_summaries_keep_every_frequent_key():
    rng = np.random.default_rng(1)
    parts = [np.minimum(rng.zipf(1.3, 5_000), 100_000).astype(np.uint64) for _ in range(40)]
    truth = Counter(np.concatenate(parts).tolist())
    least = 50
    summary = collocations.Summary(sum(truth.values()) // least + 1)
    for part in parts:
        summary.merge(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.capacity
    kept = dict(zip(summary.keys.tolist(), summary.counts.tolist(), strict=True))
    assert 0 < summary.error < least
    assert all(c <= truth[k] <= c + summary.error for k, c in kept.items())
    assert all(k in kept for k, c in truth.items() if c >= least)


def test_empty_and_odd_tables(spark, scratch, odd_docs, no_docs):
    assert collocations.collocations(no_docs.selectExpr("text", "text AS lang"), f"{scratch}/a").count() == 0
    found = collocations.collocations(odd_docs.selectExpr("text", "'xx' AS lang"), f"{scratch}/b", least=2).collect()
    assert found and {r.lang for r in found} == {"xx"}
