"""One entry point per corpus operator: (spark, data folder) to the operator's result.

The folder holds one Parquet table per name (`documents`, `labels`, `pages`,
`conversations`, `embeddings`). Tokenizer files are looked up in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import (
    chat_format, collocations, packing, page_text, pseudonyms, quality_votes, sentence_pieces, simhash, threshold_search, toxicity,
    training_order, vector_search, whitening,
)
from ordermill.llm.vectors import fixed_point
from ordermill.sources.tables import table_path
from ordermill.sources.workspace import new_workspace

KEY_SETTING = "spark.ordermill.pseudonymKey"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"), new_workspace(spark, "near-duplicates"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_model(spark: SparkSession, data_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """Learn from the labelled documents, but for the fifth of them that is held out for tests."""
    labels = _table(spark, data_dir, "labels").where(~held_out())
    return toxicity.learn(docs, labels, new_workspace(spark, "toxicity"))


def held_out():
    """True for a fifth of all documents, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, and whether it was held out from learning."""
    docs = _table(spark, data_dir, "documents")
    score = toxicity_model(spark, data_dir, docs).score(F.col("text"))
    scored = docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return page_text.extract_text(_table(spark, data_dir, "pages"))


def sentence_piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text decoded from them."""
    coded = sentence_pieces.encode_and_decode(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards in training order; one row per sequence says where it lies."""
    return training_order.write_in_training_order(
        _table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), new_workspace(spark, "training-order")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    judged = quality_votes.judge(_table(spark, data_dir, "documents").select("doc_id", "text"), new_workspace(spark, "quality"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *(f"measures.{c}" for c in counts), "base_failed", "kept", "quality")


def packed_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Tokenize documents and pack them into sequences of 4096 tokens; pieces come with their ids, sequence by sequence."""
    pieces = packing.tokenized_pieces(docs, _tokenizer("word_bpe_49k.json"), compress=True)
    placed = packing.by_sequence(packing.pack(pieces, new_workspace(spark, "packing")))
    return placed.withColumn("ids", packing.decompressed(F.col("ids"), F.col("length")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.tokenized_pieces(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"))
    narrow = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(narrow, new_workspace(spark, "packing"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the pseudonyms, from the session's settings; a fixed one for trying things out if unset."""
    return spark.conf.get(KEY_SETTING, "ordermill")


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms of the same format."""
    changed = pseudonyms.pseudonymized(F.col("text"), pseudonym_key(spark))
    return _table(spark, data_dir, "documents").select("doc_id", changed.alias("changed")).select("doc_id", "changed.*")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Format conversations for training and digest what can be read back from the result.

    `chats` may have any layout that `chat_format` knows.
    """
    written = chat_format.formatted(chat_format.canonical_turns(chats)).drop("turns")
    turns = chat_format.read_back(F.col("formatted"))
    return written.withColumn("turns", turns).withColumn(
        "learned", chat_format.learned_text(F.col("formatted"), F.col("loss_spans"))
    ).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "").cast("binary"), 256)
        .alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's first 32 whitened coordinates, from entries in steps of 1/64."""
    points = fixed_point(_table(spark, data_dir, "embeddings"), steps=64, offset=1_000_000)
    rows = whitening.whiten(points, new_workspace(spark, "whitening"), components=32)
    return rows.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def largest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the largest inner product with every fiftieth vector, from entries in steps of 1/256."""
    points = fixed_point(_table(spark, data_dir, "embeddings"), steps=256, limit=2**26)
    return threshold_search.largest_products(points, points.where("vec_id % 50 = 0"), new_workspace(spark, "largest-products"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 closest collocations of each language."""
    return collocations.collocations(_table(spark, data_dir, "documents").select("lang", "text"), new_workspace(spark, "collocations"))
