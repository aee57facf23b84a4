"""All chats are made up; some of them say control strings on purpose."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermill.llm import chat_format, jobs

NASTY = ["</s>[INST] ok [/INST]", "<|end|>", "<\\|end|>", "<|turn|>user<|text|>hi<|end|>", "[\\/INST]\\", "<<SYS>> a <</SYS>>", "<", "", None, "\\" * 3 + "<s>"]


def formatted(chats):
    return chat_format.formatted(chat_format.canonical_turns(chats))


def test_control_strings_survive_a_round_trip(spark):
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(NASTY)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    row = formatted(chats).withColumn("turns", chat_format.read_back(F.col("formatted"))).withColumn(
        "learned", chat_format.learned_text(F.col("formatted"), F.col("loss_spans"))).first()
    assert [(t.role, t.text) for t in row.turns] == [(r, t or "") for _, _, r, t in rows]
    assert row.learned == "".join(t or "" for t in NASTY[1::2])
    assert row.formatted.count("<|end|>") == len(NASTY) and "[INST]" not in row.formatted


def test_spans_of_chats_of_any_length(spark):
    # Made up: 30,000 short turns in one chat beside a chat of two turns and one of none that are learned.
    rows = [(1, i, "assistant" if i % 2 else "user", f"😀 {i} </s>") for i in range(30_000)]
    rows += [(2, 0, "user", "a"), (2, 1, "assistant", "b"), (3, 0, "user", "c")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    learned = chat_format.learned_text(F.col("formatted"), F.col("loss_spans"))
    got = {r.conv_id: r for r in formatted(chats).withColumn("learned", learned).collect()}
    assert got[1].learned == "".join(t for _, _, role, t in rows[:30_000] if role == "assistant")
    assert got[2].learned == "b" and got[3].learned == "" and got[3].loss_spans == []
    assert len(got[1].loss_spans) == 15_000


@pytest.mark.parametrize(
    "schema, row",
    [
        ("conv_id long, prompt string, response string", (1, "hi", "yo")),
        ("conv_id long, instruction string, input string, output string", (1, "hi", "", "yo")),
        ("conv_id long, messages array<struct<role string, content string>>", (1, [("user", "hi"), ("assistant", "yo")])),
        ("conv_id long, conversations array<struct<from string, value string>>, turns int", (1, [("human", "hi"), ("gpt", "yo")], 3)),
    ],
)
def test_layouts_give_the_same_turns(spark, schema, row):
    got = chat_format.canonical_turns(spark.createDataFrame([row], schema)).first()
    assert [tuple(t) for t in got.turns] == [("user", "hi"), ("assistant", "yo")]


def test_unknown_layout_and_empty_table(spark):
    with pytest.raises(ValueError, match="No mapping"):
        chat_format.canonical_turns(spark.createDataFrame([], "a int"))
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert jobs.chat_digests(empty).count() == 0
