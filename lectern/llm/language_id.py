"""Language identification with one bit-sliced Bloom filter over all languages.

A gram is four bytes of lower-cased UTF-8 text between two spaces. A text of one ASCII letter is
shorter than that; it is looked up among the words of one letter. A language contains the grams that enough of its
training texts have, unless they are far more usual in another language. Slot ``i`` of the filter
holds one bit for each language, so looking up a gram (the AND of a few slots) returns every
language that contains it at once. Adding up these bits over a text gives the share of its grams
that each language contains; the share expected from false positives is taken off, and the language
with the largest share wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.inputs import fold, in_fold, read_table, utf8

UNKNOWN = "und"
GRAM_BYTES = 4
SLOT_BITS = 22
MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)
#: Bytes looked up at once, so that intermediate arrays stay small however long a text is.
BLOCK = 1 << 20


@dataclass
class LanguageFilter:
    languages: list[str]
    slots: np.ndarray            # (2**SLOT_BITS, words of 64 languages)
    false_positive: np.ndarray   # by language

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        languages = sorted(grams)
        slots = np.zeros((1 << SLOT_BITS, max(1, -(-len(languages) // 64))), np.uint64)
        for i, language in enumerate(languages):
            for at in places(grams[language]):
                slots[at, i // 64] |= np.uint64(1 << (i % 64))
        filled = [np.mean(slots[:, i // 64] >> np.uint64(i % 64) & np.uint64(1)) for i in range(len(languages))]
        return cls(languages, slots, np.array(filled) ** len(MULTIPLIERS))

    def shares(self, data: np.ndarray) -> np.ndarray:
        """Share of the text's grams that each language contains, corrected for false positives."""
        found, total = np.zeros(len(self.languages)), max(min(1, len(data)), len(data) - GRAM_BYTES + 1)
        for start in range(0, total, BLOCK):
            slots = None
            for at in places(grams_of(data[start:start + BLOCK + GRAM_BYTES - 1])):
                slots = self.slots[at] if slots is None else slots & self.slots[at]
            for i in range(len(self.languages)):
                found[i] += np.count_nonzero(slots[:, i // 64] & np.uint64(1 << (i % 64)))
        return np.clip((found / max(total, 1) - self.false_positive) / (1 - self.false_positive), 0, 1)

    def predict(self, data: np.ndarray) -> tuple[str, float]:
        """The likeliest language, and its part of the two largest shares."""
        if not self.languages:
            return UNKNOWN, 0.0
        shares = self.shares(data) + 1e-9
        best = int(np.argmax(shares))
        rest = np.delete(shares, best)
        return self.languages[best], float(shares[best] / (shares[best] + rest.max(initial=0.0)))


def spaced(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the lower-cased texts, each between two spaces, and each text's bounds."""
    plain = pc.utf8_trim_whitespace(pc.utf8_lower(texts.fill_null("").cast(pa.large_string())))
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    return utf8(pc.binary_join_element_wise(space, plain, space, nothing))


def grams_of(data: np.ndarray) -> np.ndarray:
    """Every four bytes; all bytes as one gram if there are fewer."""
    wide = np.append(data, np.zeros(max(0, GRAM_BYTES - len(data)), np.uint8)).astype(np.uint32)
    n = len(wide) - GRAM_BYTES + 1
    return wide[:n] | wide[1:n + 1] << 8 | wide[2:n + 2] << 16 | wide[3:n + 3] << 24


def letters_of(data: np.ndarray) -> np.ndarray:
    """The words of one byte, as the grams that they have when they are the whole text."""
    alone = data[1:-1][(data[:-2] == 32) & (data[2:] == 32)].astype(np.uint32)
    return alone << 8 | np.uint32(32 | 32 << 16)


def places(grams: np.ndarray):
    """The filter's slots for each gram, one array for each hash function."""
    for factor in MULTIPLIERS:
        mixed = grams * np.uint32(factor)
        yield (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - SLOT_BITS)


def fit(docs: DataFrame, sample: int = 20_000, least_share: float = 0.02, usual: float = 0.3) -> LanguageFilter:
    """Learn from ``text`` and ``lang`` of at most about ``sample`` texts of each language.

    A language contains a gram that is in at least ``least_share`` of its texts and in ``usual``
    times the largest share that any language has. The number of grams of a language is therefore
    at most the mean number in a text divided by ``least_share``, whatever the size of the corpus.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageFilter.build({})
    slots = 1 << 30
    most = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, int(slots * min(1, sample / n)))])
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(slots)) < most[F.col("lang")])

    def count(batches):
        for batch in batches:
            data, bounds = spaced(batch.column("text"))
            by_language: dict[str, list[np.ndarray]] = {}
            for language, start, end in zip(batch.column("lang").to_pylist(), bounds, bounds[1:]):
                by_language.setdefault(language, []).append(
                    np.unique(np.append(grams_of(data[start:end]), letters_of(data[start:end]))))
            for language, found in by_language.items():
                grams, texts = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(texts)],
                    ["lang", "gram", "texts"])

    counts = chosen.select("lang", "text").mapInArrow(count, "lang string, gram long, texts long")
    counts = counts.groupBy("lang", "gram").agg(F.sum("texts").alias("texts"))
    sampled = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, float(min(n, sample)))])
    shares = counts.select("lang", "gram", (F.col("texts") / sampled[F.col("lang")]).alias("share"))
    shares = shares.where(F.col("share") >= least_share)
    largest = shares.groupBy("gram").agg(F.max("share").alias("largest"))
    kept = shares.join(largest, "gram").where(F.col("share") >= usual * F.col("largest")).select("lang", "gram")
    table = kept.toPandas()
    return LanguageFilter.build({language: table.gram[table.lang == language].to_numpy(np.uint32)
                                 for language in sizes})


def identifier(spark: SparkSession, model: LanguageFilter):
    """A function from a text column to ``struct<lang, score>``; ``und`` for a text without a letter."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        data, bounds = spaced(texts)
        letters = pc.match_substring_regex(texts, r"\p{L}").to_pylist()
        found = [shared.value.predict(data[start:end]) if some else (UNKNOWN, 0.0)
                 for some, start, end in zip(letters, bounds, bounds[1:])]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()),
                                           pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return identify


def identify_languages(docs: DataFrame, folds: int = 5, held: int = 0) -> DataFrame:
    """Predicted language of every document, learned from the documents outside fold ``held``.

    Returns ``doc_id, held_out, lang_pred, score``. Predictions use nothing but the text.
    """
    model = fit(docs.where(fold(F.col("doc_id"), folds) != held))
    found = docs.select("doc_id", in_fold(F.col("doc_id"), folds, held).alias("held_out"),
                        identifier(docs.sparkSession, model)("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def run_identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return identify_languages(read_table(spark, data_dir, "documents"))
