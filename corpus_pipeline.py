"""Prepare a text corpus for training: filter, deduplicate, mix and encode.

Each stage takes the session, the documents that the stage before kept and the data folder, and
returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm import byte_bpe, near_duplicates, quality, source_mix, toxicity
from lectern.llm.inputs import read_table
from lectern.session import new_snapshot_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score reaches 0.3, scored by a model of the labelled ones."""
    docs = docs.select(COLUMNS)
    score = quality.scorer(spark, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))
    return docs.withColumn("score", score("text")).where(F.col("score") >= 0.3).select(COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below 0.7."""
    docs = docs.select(COLUMNS)
    score = toxicity.scorer(toxicity.fit_examples(docs, read_table(spark, data_dir, "labels")))
    return docs.withColumn("found", score("text")).where(F.col("found.score") < 0.7).select(COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs.select(COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, each as often as it is taken (up to twice)."""
    docs = docs.select(COLUMNS)
    return source_mix.take_mix(docs).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``doc_id, source, n_tokens, token_ids`` of every document taken."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)
    encoder = byte_bpe.encoder(spark, byte_bpe.read_ranks(path))
    return docs.select("doc_id", "source", encoder("text").alias("token_ids")) \
        .withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("source_mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result of each is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_snapshot_path(spark, f"corpus_{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
