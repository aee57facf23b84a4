"""Chat data of different layouts as canonical turns and as training text with a loss mask.

Datasets store conversations in many shapes. A dataset's shape is recognised by
a fingerprint, the hash of its nested field paths, which selects a declarative
mapping to canonical turns: `conv_id` and `turns`, an array of role and text.

The template marks each turn with control strings. Where a text itself holds a
control string, a backslash goes in after its first character (and one more
where there are some already), which is undone when the text is read back.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, BODY, STOP = "<|turn|>", "<|text|>", "<|end|>"
# What follows the first character of a control string: this template's and those of common chat formats.
_REST = r"(?:\|[a-z_]{1,20}\|>|/?s>|/?SYS>>|/?INST\])"
ESCAPE, UNESCAPE = rf"([<\[])(\\*)(?={_REST})", rf"([<\[])(\\*)\\(?={_REST})"
TURN = r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>"
LEARNED_ROLE = "assistant"
SPAN = T.StructType().add("start", "integer").add("length", "integer")


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """The paths of all leaf fields, such as `messages[].role`, sorted."""
    if isinstance(schema, T.StructType):
        return sorted(p for f in schema for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name))
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths: list[str]) -> str:
    """The hash of a layout's field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _pair(prompt: str, answer: str) -> str:
    return f"array(struct('user' AS role, {prompt} AS text), struct('assistant' AS role, {answer} AS text))"


def _instruction(answer: str) -> str:
    return _pair("concat_ws('\\n\\n', instruction, nullif(input, ''))", answer)


# Field paths of each known layout, and the SQL expression that gives its turns.
LAYOUTS = {
    ("conv_id", "prompt", "response"): _pair("prompt", "response"),
    ("conv_id", "prompt", "completion"): _pair("prompt", "completion"),
    ("conv_id", "question", "answer"): _pair("question", "answer"),
    ("conv_id", "instruction", "output"): _pair("instruction", "output"),
    ("conv_id", "instruction", "input", "output"): _instruction("output"),
    ("conv_id", "instruction", "input", "response"): _instruction("response"),
    ("conv_id", "messages[].role", "messages[].content"): "transform(messages, m -> struct(m.role AS role, m.content AS text))",
    ("conv_id", "conversations[].from", "conversations[].value"): "transform(conversations, m -> struct("
    "CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END AS role, m.value AS text))",
    ("conv_id", "turn", "role", "text"): "transform(array_sort(collect_list(struct(turn, role, text))), t -> struct(t.role AS role, t.text AS text))",
}
MAPPINGS = {fingerprint(list(paths)): (set(paths), turns) for paths, turns in LAYOUTS.items()}
ONE_ROW_PER_TURN = fingerprint(["conv_id", "turn", "role", "text"])


def canonical_turns(chats: DataFrame) -> DataFrame:
    """Conversations of any known layout as `conv_id` and `turns` (array of role and text).

    The layout is that of the whole schema; where further columns stand beside a
    known layout, the largest one that the schema contains is taken and they are
    left out. Roles and texts that are NULL count as empty. In the layout with
    one row per turn, turns are ordered by `turn`, then role and text, and
    repeated rows stay. Raises ValueError for an unknown layout. An empty table
    gives an empty result.
    """
    paths = field_paths(chats.schema)
    layout = fingerprint(paths)
    if layout not in MAPPINGS:
        within = [key for key, (known, _) in MAPPINGS.items() if known <= set(paths)]
        if not within:
            raise ValueError(f"No mapping for a layout with the fields {', '.join(paths)}")
        layout = max(within, key=lambda key: (len(MAPPINGS[key][0]), key))
    turns = F.expr(MAPPINGS[layout][1])
    mapped = chats.groupBy("conv_id").agg(turns.alias("turns")) if layout == ONE_ROW_PER_TURN else chats.select("conv_id", turns.alias("turns"))
    filled = F.transform(
        F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")),
        lambda t: F.struct(*(F.coalesce(t[c].cast("string"), F.lit("")).alias(c) for c in ("role", "text"))),
    )
    return mapped.select("conv_id", filled.alias("turns"))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPE, r"$1$2\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, UNESCAPE, "$1$2")


def formatted(chats: DataFrame) -> DataFrame:
    """Add `formatted`, the training text, and `loss_spans`, where the model's own words stand in it.

    `chats` has `conv_id` and `turns`. A span has `start` (from 0) and `length`
    in code points; there is one per assistant turn, over its text alone.
    """
    parts = F.transform(
        "turns", lambda t: F.struct(t.role.alias("role"), F.concat(F.lit(START), escaped(t.role), F.lit(BODY)).alias("head"), escaped(t.text).alias("text"))
    )
    sizes = F.transform(
        "_parts",
        lambda p: F.struct(F.length(p["head"]).alias("head"), F.length(p["text"]).alias("text"), (p["role"] == LEARNED_ROLE).alias("learned")),
    )
    return (
        chats.withColumn("_parts", parts)
        .withColumn("formatted", F.array_join(F.transform("_parts", lambda p: F.concat(p["head"], p["text"], F.lit(STOP))), ""))
        .withColumn("loss_spans", _learned_spans(sizes))
        .drop("_parts")
    )


@F.arrow_udf(T.ArrayType(SPAN))
def _learned_spans(sizes: pa.Array) -> pa.Array:
    """Where the learned texts stand, from the lengths of all turns' heads and texts; one running sum serves a whole batch."""
    turns = sizes.flatten()
    head, text = (turns.field(name).to_numpy(zero_copy_only=False).astype(np.int64) for name in ("head", "text"))
    learned = turns.field("learned").to_numpy(zero_copy_only=False).astype(bool)
    first = np.concatenate([[0], np.cumsum(sizes.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(head + text + len(STOP))])
    start = ends[:-1] + head - np.repeat(ends[first[:-1]], np.diff(first))
    spans = pa.StructArray.from_arrays(
        [pa.array(start[learned], pa.int32()), pa.array(text[learned], pa.int32())], names=["start", "length"]
    )
    before = np.concatenate([[0], np.cumsum(learned)])
    return pa.ListArray.from_arrays(pa.array(before[first], pa.int32()), spans)


def read_back(text: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    roles, texts = (F.regexp_extract_all(text, F.lit(TURN), F.lit(i)) for i in (1, 2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescaped(r).alias("role"), unescaped(t).alias("text")))


@F.arrow_udf(T.ArrayType(T.StringType()))
def _slices(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts, spans, strict=True)
    return pa.array([_cut(text.as_py() or "", own.as_py() or []) for text, own in rows], pa.list_(pa.string()))


def _cut(text: str, spans: list[dict[str, int]]) -> list[str]:
    return [text[s["start"] : s["start"] + s["length"]] for s in spans]


def learned_text(text: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping, with nothing between the spans."""
    return F.array_join(F.transform(_slices(text, spans), unescaped), "")
