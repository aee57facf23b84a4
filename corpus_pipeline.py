"""The corpus pipeline: from raw documents to packed training sequences.

Documents pass through five stages. Each reads what the one before wrote, so a
lost executor or a stop costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import jobs, pseudonyms, quality_votes, simhash
from ordermill.sources.tables import table_path
from ordermill.sources.workspace import materialize, new_workspace


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are less likely toxic than not."""
    return docs.where(jobs.toxicity_model(spark, sf_dir, docs).score(F.col("text")) < 0.5)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality rules find good."""
    return quality_votes.keep_good(docs, new_workspace(spark, "quality"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    return simhash.keep_one_per_group(docs, new_workspace(spark, "near-duplicates"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms."""
    changed = pseudonyms.pseudonymized(F.col("text"), jobs.pseudonym_key(spark)).getField("text")
    texts = docs.withColumn("text", changed)
    return texts.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else texts


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the documents into training sequences: their tokens, and each piece's place."""
    return jobs.packed_tokens(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; each result is written and read again."""
    workspace = new_workspace(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{workspace}/{name}")
    return docs
