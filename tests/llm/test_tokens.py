from __future__ import annotations

import json
import os
import zlib

import numpy as np
import pytest
import sentencepiece
from conftest import ODD_ROWS, prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordermill.llm import packing, sentence_pieces, training_order
from ordermill.llm.word_merges import WordMerges

# Made-up texts with odd spacing, long words, control strings and characters outside the vocabulary.
TEXTS = [
    None, "", " ", "  two  spaces ", "line\nbreak\ttab", "▁mark ▁ ▁▁x", "東京タワー ü ß \U0001f469‍\U0001f4bb", "x" * 500, "ab" * 3000,
    "0 10 200 a0b", "Été, maison?! STRASSE: fields... a& x#$* ÿ; Ñandú %%% &&& q.w e,r ÷ ×a", "<s> </s> <unk> <|endoftext|>", "don't it's WE'LL", " nbsp em", "é combining", "\x00\x01", prose(9, 3000),
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3)


@pytest.fixture(scope="module")
def word_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_sentence_pieces_equal_the_library(texts, no_docs, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r.doc_id: r for r in sentence_pieces.encode_and_decode(texts, path).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "")
        assert got[i].ids == ids
        assert got[i].decoded == library.decode(ids)
    assert sentence_pieces.encode_and_decode(odd_docs, path).count() == len(ODD_ROWS)
    assert sentence_pieces.encode_and_decode(no_docs, path).count() == 0


def test_pieces_hold_the_tokenizers_ids(texts, word_model):
    tokenizer = Tokenizer.from_file(word_model)
    parts: dict[int, list] = {}
    for r in packing.tokenized_pieces(texts, word_model, capacity=256).orderBy("doc_id", "piece").collect():
        parts.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for r in parts[i] for x in np.frombuffer(r.ids, "<u4").tolist()] == ids
        assert [r.start for r in parts[i]] == list(range(0, len(ids), 256))
        assert all(r.length == 256 for r in parts[i][:-1])


def test_a_word_is_encoded_once_whatever_mark_follows(word_model):
    with open(word_model, "rb") as file:
        words_of, memo = packing.word_ids(file.read())
    text = "lamp lamp, lamp; lamp... lamp?! a.b, don't."
    words = words_of(text)
    assert set(words) == {"lamp", ",", ";", "...", "?!", "a.b", "don't", "."}
    ids = b"".join(map(memo.lookup([words]), words))
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(word_model).encode(text, add_special_tokens=False).ids


def test_merges_of_many_words_at_once_equal_the_tokenizers(word_model):
    with open(word_model, "rb") as file:
        merges = WordMerges(json.load(file)["model"])
    words = sorted({*prose(5, 2_500).split(), "a", "été", "straße", "naïveté", "...", "?!", "banana" * 9, "x" * 64})
    tokenizer = Tokenizer.from_file(word_model)
    assert merges.encode(words) == [np.array(tokenizer.encode(w, add_special_tokens=False).ids, "<u4").tobytes() for w in words]
    assert merges.encode([]) == []


def test_pieces_can_come_compressed(texts, word_model):
    plain = packing.tokenized_pieces(texts, word_model)
    short = packing.tokenized_pieces(texts, word_model, compress=True)
    # One Python worker per task encodes and compresses.
    assert "ArrowEvalPython" not in short._jdf.queryExecution().executedPlan().toString()
    back = short.withColumn("ids", packing.decompressed(F.col("ids"), F.col("length")))
    assert sorted(back.collect()) == sorted(plain.collect())


def test_ids_travel_compressed(spark, texts, word_model):
    pieces = packing.tokenized_pieces(texts, word_model)
    short = pieces.withColumn("short", packing.compressed(F.col("ids")))
    whole, small, same = short.select(
        F.sum(F.length("ids")), F.sum(F.length("short")), F.every(packing.decompressed(F.col("short"), F.col("length")) == F.col("ids"))
    ).first()
    assert same and small < 0.5 * whole


def check_places(rows, capacity):
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by_sequence)


def test_packing_is_gapless_and_tight(spark, scratch):
    rng = np.random.default_rng(1)
    lengths = [*rng.integers(1, 700, 3_000).tolist(), *[333] * 5_000, 1000, 1000]
    rows = [(i, 0, n, "kept", 5) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame([*rows, rows[0]], "doc_id long, piece int, length long, bucket string, offset int")
    placed = packing.pack(pieces, f"{scratch}/a", capacity=1000).collect()
    assert len(placed) == len(rows) + 1
    assert {r.bucket for r in placed} == {"kept"}
    used = check_places(placed, 1000)
    assert used <= 1.01 * (sum(lengths) + lengths[0]) / 1000 + 1
    assert packing.pack(pieces.limit(0), f"{scratch}/b").count() == 0


def test_a_small_document_gives_way_to_two_that_fit_better():
    # Greedy filling takes 60 and 30, which leaves 10 free; 21 and 19 in place of 30 fill the sequence.
    plan = packing.plan_packing({60: 1, 30: 1, 21: 1, 19: 1}, 100)
    assert {length for length, *_, sequence, _ in plan if sequence == 0} == {60, 21, 19}


def test_permutation_is_one_to_one_and_can_be_undone():
    for total in (1, 2, 3, 17, 4096, 10_001):
        numbers = np.arange(total)
        slots = training_order.permuted(numbers, total, key=5)
        assert sorted(slots.tolist()) == numbers.tolist()
        assert (training_order.permuted(slots, total, 5, inverse=True) == numbers).all()
    assert (training_order.permuted(np.arange(100), 100, 1) != training_order.permuted(np.arange(100), 100, 2)).any()


def test_shards_can_be_read_at_any_slot(spark, texts, no_docs, word_model, scratch):
    rows = training_order.write_in_training_order(texts, word_model, f"{scratch}/a", length=64, per_shard=20).collect()
    assert sorted(r.slot for r in rows) == list(range(len(rows)))
    shards = {}
    for r in spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*").load(f"{scratch}/a/shards").select(
        F.regexp_extract("path", r"shard=(\d+)", 1).cast("int").alias("shard"), "content"
    ).collect():
        assert r.shard not in shards
        shards[r.shard] = bytes(r.content)
    for r in rows:
        assert r.shard == r.slot // 20
        record = shards[r.shard][r.position : r.position + 128]
        assert len(record) == 128 and zlib.crc32(record) == r.ids_crc32
    ids = np.concatenate([np.frombuffer(shards[r.shard][r.position : r.position + 128], "<u2") for r in sorted(rows, key=lambda r: (r.part, r.number))])
    tokenizer = Tokenizer.from_file(word_model)
    expected = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in TEXTS)
    assert expected <= len(ids) < expected + 64 * len({r.part for r in rows})
    assert training_order.write_in_training_order(no_docs, word_model, f"{scratch}/b").count() == 0
