"""Near-duplicate texts by ProbMinHash.

The weighted shingles of a text (runs of five words, weighted by how often they occur) arrive as
Poisson processes, each at the rate of its weight; each arrival falls into a random register, which
keeps the first to come. Two texts agree in a register with a probability equal to their probability
Jaccard similarity. Arrivals are generated only until every register is taken. Where a text repeats
shingles, registers are drawn with equal weights too, so that texts which differ only in a line that
they repeat are found as surely as others. Registers are put together in bands; texts with an equal
band are candidates, and candidates are verified by the exact Jaccard similarity of their shingles.

Equal texts are compared as one. Texts joined by equal bands form a cluster of candidates, whatever
its size; clusters are cut into blocks, every pair of blocks is compared in a task of its own, and a
task returns for each text only the smallest one that it reaches there, not the pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.components import components
from lectern.llm.inputs import read_table
from lectern.session import cut_lineage

WORDS = 5
REGISTERS = 64
BANDS = 16
#: Texts of one block; a task compares two blocks.
BLOCK = 1024
#: Texts of small clusters that share a task's cell, on average.
SHARED_CELL = 128
CACHED_WORDS = 500_000
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


class WordHashes(dict):
    """Hashes of words, remembered up to a bound."""

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * _ODD[1]
    x = (x ^ x >> np.uint64(27)) * _ODD[2]
    return x ^ x >> np.uint64(31)


def shingles(words: list[str]) -> np.ndarray:
    """A hash of every run of five words; of all words if there are fewer."""
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    total = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for i in range(width):
        total = total * _ODD[0] + hashes[i:i + len(total)]
    return mix(total)


def registers(elements: np.ndarray, weights: np.ndarray, count: int = REGISTERS) -> np.ndarray:
    """The first element to arrive in each register."""
    horizon = count * (np.log(count) + 3) / weights.sum()
    while True:
        live, rates, times = elements, weights, np.zeros(len(elements))
        arrived: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        turn = np.zeros(1, np.uint64)
        while len(live):
            turn = turn + _ODD[0]
            random = mix(live + turn)
            times = times - np.log(((random >> np.uint64(11)).astype(float) + 0.5) / 2 ** 53) / rates
            soon = times <= horizon
            live, rates, times = live[soon], rates[soon], times[soon]
            arrived.append((times, mix(random[soon]) % np.uint64(count), live))
        times, places, found = (np.concatenate(x) for x in zip(*arrived))
        latest_first = np.argsort(-times, kind="stable")
        out, taken = np.zeros(count, np.uint64), np.zeros(count, bool)
        out[places[latest_first]] = found[latest_first]  # of several values for a place, the last stays
        taken[places] = True
        if taken.all():
            return out
        horizon *= 2


def text_key(words: list[str]) -> bytes:
    return xxhash.xxh3_128_digest(" ".join(words))


def sketch(words: list[str]) -> np.ndarray:
    """Hashes of the bands of registers; each hash includes the band's number.

    Without repeated shingles all weights are equal, and one set of registers serves as both.
    """
    elements, counts = np.unique(shingles(words), return_counts=True)
    equal = np.ones(len(elements))
    drawn = [registers(elements, equal)]
    if counts.max() > 1:
        drawn.append(registers(elements, 1 + np.log(counts)))
    rows = np.stack(drawn).reshape(len(drawn), BANDS, -1)
    total = np.tile(np.arange(BANDS, dtype=np.uint64), (len(drawn), 1))
    for column in np.moveaxis(rows, 2, 0):
        total = mix(total * _ODD[0] + column)
    return np.unique(total.view(np.int64))


def sketch_texts(docs: DataFrame) -> DataFrame:
    """``doc_id, key, bands``: equal keys mean equal words. A text without words has neither."""
    def run(batches):
        for batch in batches:
            keys, bands = [], []
            for text in batch.column("text").fill_null("").to_pylist():
                words = text.lower().split()
                keys.append(text_key(words) if words else None)
                bands.append(sketch(words) if words else None)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(keys, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "key", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text") \
        .mapInArrow(run, "doc_id long, key binary, bands array<long>")


def compare(cell: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """The smallest text that each text of a cell reaches by links of at least ``threshold``.

    A cell holds two blocks of a large cluster, or small clusters as a whole.
    """
    found = []
    for _, part in cell.groupby("cluster"):
        words = [(text or "").lower().split() for text in part.text]
        right = [text_key(w) == key for w, key in zip(words, part.key)]  # another text may have the same id
        keys = part.key[right].to_numpy()
        keys, first = np.unique(keys, return_index=True)
        sets = [np.unique(shingles(w)) for w, ok in zip(words, right) if ok]
        sets = [sets[i] for i in first]
        if len(sets) < 2:
            continue
        sizes = np.array([len(x) for x in sets])
        starts = np.append(0, np.cumsum(sizes)[:-1])
        every, numbers = np.unique(np.concatenate(sets), return_inverse=True)
        least, present = np.arange(len(sets)), np.zeros(len(every), bool)
        for i in range(len(sets)):
            own = numbers[starts[i]:starts[i] + sizes[i]]
            present[own] = True
            shared = np.add.reduceat(present[numbers], starts, dtype=np.int64)
            present[own] = False
            joined = np.unique(least[shared >= threshold * (sizes + sizes[i] - shared)])
            if len(joined) > 1:
                least[np.isin(least, joined)] = joined[0]
        found.append(pd.DataFrame({"a": keys, "b": keys[least]}))
    return pd.concat(found) if found else pd.DataFrame({"a": [], "b": []})


def near_duplicate_texts(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, text_key, class_id, copies_of_text, kept`` of every document of ``docs(doc_id, text)``.

    Documents of a class are joined by links of at least ``threshold``; ``class_id`` is the smallest
    id in the class, and ``kept`` marks the text with that id. Equal ``text_key`` means equal words. Words are lower-cased and split at white
    space. A null text, or one without words, is in a class of its own.
    """
    sketched = cut_lineage(sketch_texts(docs))
    distinct = cut_lineage(sketched.where(F.col("key").isNotNull()).groupBy("key").agg(
        F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")))
    filed = distinct.select("key", F.explode("bands").alias("hash"))
    groups = filed.groupBy("hash").agg(F.min("key").alias("least"), F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") > 1)
    clusters = components(filed.join(groups, "hash").select(F.col("key").alias("a"), F.col("least").alias("b")))

    # Large clusters are cut into blocks; small ones share a cell.
    clusters = clusters.toDF("key", "cluster")
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"))
    total = clusters.count()
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    members = (clusters.join(sizes, "cluster").join(distinct.select("key", "rep"), "key")
               .withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
               .withColumn("bin", F.when(F.col("blocks") > 1, F.xxhash64("cluster"))
                           .otherwise(F.pmod(F.xxhash64("cluster"), F.lit(total // SHARED_CELL + 1))))
               .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("bin", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"),
                       "cluster", "key", "rep"))
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), "text")
    links = (members.join(texts, "rep").groupBy("bin", "first", "second")
             .applyInPandas(lambda cell: compare(cell, threshold), "a binary, b binary"))
    classes = components(links).toDF("key", "class")
    named = distinct.select("key", "rep", "copies").join(classes, "key", "left") \
        .withColumn("class", F.coalesce("class", "key"))
    ids = named.groupBy("class").agg(F.min("rep").alias("class_id"))
    named = named.join(ids, "class").select("key", "class_id", "copies")
    out = sketched.select("doc_id", "key").join(named, "key", "left")
    return out.select("doc_id", F.col("key").alias("text_key"), F.coalesce("class_id", "doc_id").alias("class_id"),
                      F.coalesce("copies", F.lit(1)).cast("long").alias("copies_of_text")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: one document of each class stays."""
    @F.arrow_udf("binary")
    def key_of(texts: pa.Array) -> pa.Array:
        words = [text.lower().split() for text in texts.fill_null("").to_pylist()]
        return pa.array([text_key(w) if w else b"" for w in words], pa.binary())

    kept = near_duplicate_texts(docs, threshold).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.coalesce("text_key", F.lit(b"")).alias("kept_key")).distinct()
    keyed = docs.withColumn("own_key", key_of("text"))
    both = keyed.join(kept, keyed["doc_id"].eqNullSafe(kept["kept_id"]) & (keyed["own_key"] == kept["kept_key"]))
    return both.dropDuplicates(["kept_id", "kept_key"]).select([docs[c] for c in docs.columns])


def run_near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_texts(read_table(spark, data_dir, "documents")).drop("text_key")
