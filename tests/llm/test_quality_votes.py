from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from conftest import ODD_ROWS, prose
from pyspark.sql import functions as F

from ordermill.llm import quality_votes


def slow_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


# Made up: repeated lines and passages, symbols, overlapping repeats.
TEXTS = [
    prose(1) + " " + prose(1), "a b c " * 40, "x\nx\n\n x\ny\nx", "#1 ** $%&|<> \U0001f600", "w " * 9, prose(2, 12) + "\n" + prose(2, 12) + "\r\n" + prose(3),
    *(t for _, t, _ in ODD_ROWS),
]


def test_measures_equal_a_plain_count(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for r in quality_votes.measured(docs).collect():
        assert tuple(r.measures)[:5] == slow_measures(TEXTS[r.doc_id]), TEXTS[r.doc_id][:80]


def test_votes_separate_junk_from_prose(spark, scratch):
    good = [(i, prose(i, 80 + i)) for i in range(300)]
    bad = [(1000 + i, ("## BUY %% NOW || $$$ " + prose(i, 2).upper() + " ") * 12) for i in range(60)]
    kept = quality_votes.keep_good(spark.createDataFrame(good + bad, "doc_id long, text string"), scratch).collect()
    assert sorted(r.doc_id for r in kept) == [i for i, _ in good]


@pytest.mark.parametrize("n_bad", [10, 50, 200])
def test_verdict_does_not_depend_on_the_share_of_junk(spark, n_bad):
    # Made-up measures of 1,000 texts; the bad ones are full of symbols and otherwise like the good ones.
    rows = [(i, (100, 500, 40 if i < n_bad else 0, 0, 0, 10, 70)) for i in range(1_000)]
    fields = ", ".join(f"{m}: long" for m in quality_votes.MEASURES)
    docs = spark.createDataFrame(rows, f"doc_id long, measures struct<{fields}>")
    quality = quality_votes.fit_votes(docs).posterior(quality_votes.votes())
    kept = docs.where(quality >= 0.5).collect()
    assert sorted(r.doc_id for r in kept) == list(range(n_bad, 1_000))


@pytest.mark.parametrize("share_good", [0.6, 0.8, 0.95])
def test_known_accuracies_are_found_again(share_good):
    # Made-up votes of seven rules that are right this often on good and on bad texts and abstain a tenth of the time.
    if_good, if_bad = (0.98, 0.95, 0.9, 0.97, 0.99, 0.93, 0.96), (0.7, 0.5, 0.6, 0.3, 0.8, 0.4, 0.55)
    draw, counts = random.Random(11), Counter()
    for _ in range(40_000):
        good = draw.random() < share_good
        right = [draw.random() < p for p in (if_good if good else if_bad)]
        counts[tuple(-1 if draw.random() < 0.1 else int(r == good) for r in right)] += 1
    model = quality_votes.estimate(list(counts.items()), 7, rounds=100)
    assert model.prior == pytest.approx(share_good, abs=0.05)
    assert model.right_if_good == pytest.approx(if_good, abs=0.05)
    assert model.right_if_bad == pytest.approx(if_bad, abs=0.05)


def test_verdict_follows_the_estimated_accuracies(spark):
    # Made up: rule 0 speaks against a fifth of all texts that the other rules, which mostly agree, find good.
    draw, counts = random.Random(7), Counter()
    for _ in range(20_000):
        good = draw.random() < 0.8
        others = [int((draw.random() < (0.99 if good else 0.8)) == good) for _ in range(6)]
        counts[int(draw.random() < 0.8), *others] += 1
    model = quality_votes.estimate(list(counts.items()), 7, rounds=100)
    start = quality_votes.estimate([], 7)
    row = spark.createDataFrame([([0, 1, 1, 1, 1, 1, 1],)], "votes array<int>")
    fitted, unfitted = row.select(model.posterior(F.col("votes")), start.posterior(F.col("votes"))).first()
    assert fitted >= 0.5 > unfitted


@pytest.mark.parametrize("sizes", [(50, 50), (20, 80), (150, 10)])
def test_rare_kinds_of_junk_are_found_beside_frequent_ones(spark, sizes):
    # Made-up measures: some texts are full of symbols, others written in capitals, the rest is good.
    kinds = [(40, 10)] * sizes[0] + [(0, 400)] * sizes[1] + [(0, 10)] * (1_000 - sum(sizes))
    rows = [(i, (100, 500, symbols, 0, 0, capitals, 70)) for i, (symbols, capitals) in enumerate(kinds)]
    fields = ", ".join(f"{m}: long" for m in quality_votes.MEASURES)
    docs = spark.createDataFrame(rows, f"doc_id long, measures struct<{fields}>")
    quality = quality_votes.fit_votes(docs).posterior(quality_votes.votes())
    assert sorted(r.doc_id for r in docs.where(quality >= 0.5).collect()) == list(range(sum(sizes), 1_000))


def test_long_texts_may_use_their_words_again(spark):
    # Made up: 30,000 words drawn from 2,000, and as many drawn from 20.
    draw = random.Random(5)
    texts = [(n, " ".join(f"word{draw.randrange(n)}" for _ in range(30_000))) for n in (2_000, 20)]
    rule = list(quality_votes._rules()).index("vocabulary")
    judged = quality_votes.measured(spark.createDataFrame(texts, "n_used int, text string")).select("n_used", quality_votes.votes()[rule])
    assert dict(map(tuple, judged.collect())) == {2_000: 1, 20: 0}


def test_odd_documents(odd_docs, no_docs, scratch):
    kept = quality_votes.keep_good(odd_docs, f"{scratch}/a")
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} <= {0, None, 6}
    judged = quality_votes.judge(odd_docs.select("doc_id", "text"), f"{scratch}/b").collect()
    assert len(judged) == len(ODD_ROWS) and all(r.base_failed and not r.kept for r in judged if r.doc_id in (1, 2, 3, 5))
    assert quality_votes.keep_good(no_docs, f"{scratch}/c").count() == 0
