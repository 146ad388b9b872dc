"""Draw documents in proportion to how much they resemble a target collection.

Words and runs of two and three words are hashed to buckets. A bucket gains when it is commoner in
the target than in the corpus, and a document weighs as much as its buckets gain. Adding a random
amount with a Gumbel distribution to each weight and taking the highest sums draws documents with
chances in proportion to the exponential of their weights, without replacement.

The highest sums are found without sorting all of them: random keys divide the keys that may still
hold the last winner, all keys are counted between them, and the search goes on in the range where the
last winner lies, until it is one of the random keys. Only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.inputs import ascii_words, read_table
from lectern.operators.ordering import global_positions
from lectern.session import cut_lineage

BUCKETS = 10_000
SEED = 42
LEAST_WORDS = 20
SHARE_PERCENT = 5
#: Random keys that divide the remaining range at once.
PIVOTS = 64
SCORES = "doc_id long, n_words long, n_features long, weight long, score long"


def feature_buckets(words: list[bytes]) -> np.ndarray:
    """Buckets of all runs of one to three words; a run's hash continues that of the shorter run before it."""
    spaced = [b" " + word for word in words[1:]]
    ones = list(map(crc32, words))
    twos = list(map(crc32, spaced, ones))
    return np.array(ones + twos + list(map(crc32, spaced[1:], twos)), np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts += np.bincount(feature_buckets(ascii_words(text, digits=True)), minlength=BUCKETS)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Logarithm of how much commoner each bucket is in the target, in thousandths, rounded down."""
    all_corpus, all_target = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def luck(doc_id: int | None, seed: int = SEED) -> int:
    """A document's fixed Gumbel-distributed number, in thousandths, rounded down."""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8]
    return math.floor(-1000 * math.log(-math.log((int(digits, 16) + 0.5) / 4294967296)))


def score_documents(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every document."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = ascii_words(text, digits=True)
                found = feature_buckets(words)
                weight = int(gains[found].sum())
                rows.append((doc_id, len(words), len(found), weight, weight + luck(doc_id, seed)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, SCORES)


def sort_key() -> Column:
    """Ascending from the best: high scores first, then small ids; a null id comes before all others."""
    return F.struct((-F.col("score")).alias("score"), F.coalesce("doc_id", F.lit(-2 ** 63)).alias("id"))


def key_at(keys: DataFrame, place: int, pivots: int = PIVOTS) -> tuple[int, int]:
    """The key at ``place`` (from 1) in the ascending order of ``keys(key)``, equal keys counted each.

    Every turn reads the keys twice and keeps about one in ``pivots`` of them.
    """
    literal = lambda pair: F.struct(F.lit(pair[0]).cast("long").alias("score"), F.lit(pair[1]).cast("long").alias("id"))
    while True:
        found = keys.orderBy(F.xxhash64("key", F.lit(place))).limit(pivots).collect()
        chosen = sorted({tuple(r["key"]) for r in found})
        among = F.array(*map(literal, chosen))
        below = F.size(F.filter(among, lambda pivot: pivot < F.col("key")))
        counts = {(r["below"], r["equal"]): r["n"] for r in keys.groupBy(
            below.alias("below"), F.array_contains(among, F.col("key")).alias("equal")).agg(F.count(F.lit(1)).alias("n")).collect()}
        for at in range(len(chosen) + 1):
            between, equal = counts.get((at, False), 0), counts.get((at, True), 0)
            if place <= between:
                break
            if place <= between + equal:
                return chosen[at]
            place -= between + equal
        if at > 0:
            keys = keys.where(F.col("key") > literal(chosen[at - 1]))
        if at < len(chosen):
            keys = keys.where(F.col("key") < literal(chosen[at]))


def resample(docs: DataFrame, target: DataFrame, share_percent: int = SHARE_PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every document; ``rank`` is null for those not drawn.

    Of the documents with at least ``least_words`` words, ``share_percent`` per cent (rounded down) are
    drawn to resemble ``target(text)``. A null text has no words and weighs nothing. Repeated rows
    compete each for itself, with the same score. A rerun draws the same documents.
    """
    scored = cut_lineage(score_documents(docs, bucket_gains(bucket_counts(docs), bucket_counts(target)), seed))
    able = scored.where(F.col("n_words") >= least_words)
    drawn = able.count() * share_percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if drawn == 0:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = key_at(able.select(sort_key().alias("key")), drawn)
    reached = (F.col("n_words") >= least_words) & (
        sort_key() <= F.struct(F.lit(last[0]).cast("long").alias("score"), F.lit(last[1]).cast("long").alias("id")))
    winners = global_positions(scored.where(reached), [sort_key()], "rank")  # with all rows equal to the last winner
    return winners.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")) \
        .unionByName(scored.where(~reached).select(*columns, F.lit(None).cast("long").alias("rank")))


def run_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
