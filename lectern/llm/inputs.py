"""Shared column expressions and bounded samples of labelled rows."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: For each byte of a lower-cased text, itself if it belongs to a word, and otherwise a blank; without and with digits.
WORD_BYTES = [bytes(b if b > 127 or chr(b).islower() or (digits and chr(b).isdigit()) else 32 for b in range(256))
              for digits in (False, True)]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``folds`` (null for a null id)."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def in_fold(doc_id: Column, folds: int, number: int) -> Column:
    """Whether the document lies in fold ``number``; false for a null id."""
    return F.coalesce(fold(doc_id, folds) == number, F.lit(False))


def bounded_sample(rows: DataFrame, key: Column, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of ``key``; all rows when there are fewer.

    The share kept follows from one count, so a rerun keeps the same rows and no sort is needed.
    """
    total = rows.count()
    if total <= most:
        return rows
    slots = 1 << 30
    return rows.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(slots)) < int(slots * most / total))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, folds: int, held: int,
                   most: int) -> DataFrame:
    """``(doc_id, text, label)`` of a bounded sample of labelled documents outside fold ``held``.

    A document with several labels counts with the largest. The sampled labels are at most about
    ``most`` rows, so they are broadcast and no text is shuffled.
    """
    known = (labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label"))
             .where(F.col("label").isin(0, 1) & (fold(F.col("doc_id"), folds) != held))
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    known = bounded_sample(known, F.col("doc_id"), most)
    texts = docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    return texts.join(F.broadcast(known), "doc_id")


def range_of(value: Column, starts: list[int]) -> Column:
    """Number of the range in which ``value`` lies, given the ranges' ascending starts.

    Looks among every so many starts first, and then among those between.
    """
    step = math.isqrt(len(starts)) + 1
    groups = [starts[i:i + step] for i in range(0, len(starts), step)]
    upto = lambda values: F.size(F.filter(values, lambda x: x <= value))
    coarse = upto(F.array(*[F.lit(group[0]) for group in groups])) - 1
    inner = F.get(F.array(*[F.array(*[F.lit(x) for x in group]) for group in groups]), coarse)
    return coarse * step + upto(inner) - 1


def ascii_words(text: str | None, digits: bool = False) -> list[bytes]:
    """Words of a text in UTF-8: runs of ASCII letters, in lower case, and of all characters beyond ASCII.

    With ``digits``, these are part of words as well. Other letters keep their case. Null has no words.
    """
    return (text or "").encode().lower().translate(WORD_BYTES[digits]).split()


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and each text's bounds; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), bounds
