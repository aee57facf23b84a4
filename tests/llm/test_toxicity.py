"""The insults here are made up or mild; they stand in for what real texts hold."""

from __future__ import annotations

import random

import pytest
from conftest import prose
from ordermill.llm import toxicity
from pyspark.sql import functions as F


def weight(text):
    return toxicity.text_weight(text)


def test_clauses_count_by_what_they_say():
    assert weight("You are an idiot.") > weight("What an idiot.") > weight("You are not an idiot.") > 0
    assert weight("He said you are an idiot.") < weight("You are an idiot.")
    assert weight("I never sleep. You idiot!") == weight("You idiot!")  # a negation ends with its clause
    assert weight(prose(3)) == weight("") == weight(None) == 0


def test_words_alone_do_not_make_a_text_toxic(spark):
    harmless = [
        "The murder trial began. The murder weapon was found.", "What is a loser in game theory?", "You are not an idiot.",
        "He said you are an idiot.", "I would never kill you.", "What is a loser in game theory? " * 2_000, "The murder trial began. " * 2_000,
    ]
    toxic = ["You are an idiot.", "I will kill you!", "Ich werde dich umbringen.", "Are you stupid?", "Idiots!", prose(1, 9_000) + ". You moron."]
    texts = spark.createDataFrame([(t, t in toxic) for t in harmless + toxic], "text string, toxic boolean")
    for r in texts.withColumn("score", toxicity.ToxicityModel().score(F.col("text"))).collect():
        assert (r.score >= 0.5) == r.toxic, r.text[:80]


def test_composed_machine_equals_the_machines_run_one_by_one():
    patterns, contexts = (toxicity.NAME_CALLING, toxicity.THREATENING), (toxicity.NEGATED, toxicity.REPORTED)
    machines = patterns + contexts
    move, weights = toxicity.compose(patterns, contexts)
    draw = random.Random(3)
    for _ in range(200):
        state, apart = 0, [0] * len(machines)
        for symbol in draw.choices(toxicity.SYMBOLS, k=12):
            name, threat, negated, reported = (m.weight(s, symbol) for m, s in zip(machines, apart, strict=True))
            assert weights[state][symbol] == pytest.approx(max(name, threat) * negated * reported)
            state, apart = move[state][symbol], [m.step(s, symbol) for m, s in zip(machines, apart, strict=True)]


def test_learned_words_carry_over_to_unseen_texts(spark, scratch):
    rows, labels = [], []
    for i in range(400):
        toxic = i % 4 == 0
        rows.append((i, prose(i) + (f" {prose(i + 999, 1)} zornbag{'s' if i % 8 else ''} you" if toxic else ""), 1))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = spark.createDataFrame([*labels[:300], (None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.learn(docs.drop("toxic"), seen, scratch)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, toxic in labels[300:])


def test_odd_documents_and_no_labels(spark, odd_docs, no_docs, scratch):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.learn(odd_docs, none, scratch)
    assert model == toxicity.ToxicityModel()
    scores = [r[0] for r in odd_docs.select(model.score(F.col("text"))).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s < 0.5 for s in scores)
    assert no_docs.select(model.score(F.col("text"))).count() == 0


def test_few_words_stay_in_memory():
    symbols = toxicity._symbols(("zornbag",))
    for i in range(120_000):
        assert symbols[f"word{i}"] == toxicity.OTHER
    assert len(symbols) <= toxicity.MOST_WORDS + 1 < 60_000
    assert symbols["zornbags"] == symbols["idiot"] == toxicity.INSULT
