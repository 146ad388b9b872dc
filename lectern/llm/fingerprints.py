"""Document fingerprints: the smallest hashes of a text's shingles.

A fingerprint holds the ``size`` smallest distinct 64-bit hashes of the text's runs of five words, in
order. The fingerprint of two parts together is the smallest hashes of both fingerprints, so parts
can be fingerprinted apart and merged. From fingerprints alone follow estimates of resemblance,
containment and the number of distinct shingles. Everything is a column expression of Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.inputs import range_of, read_table
from lectern.operators.ordering import group_positions

SIZE = 64
WORDS = 5


def words_of(text: Column) -> Column:
    """Hashes of the lower-cased words of a text, in order; none for null."""
    return F.transform(F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\S+"), F.lit(0)),
                       lambda word: F.xxhash64(word))


def fingerprint(words: Column, size: int = SIZE) -> Column:
    """Fingerprint of a column of word hashes. Fewer than five words make one shingle.

    ``words`` is read many times, so it should be a stored column, not an expression.
    """
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - WORDS, F.lit(0))),
                       lambda at: F.xxhash64(*[F.get(words, at + i) for i in range(WORDS)]))
    return F.when(F.size(words) > 0, smallest(F.array_distinct(runs), size)).otherwise(F.array().cast("array<long>"))


def smallest(hashes: Column, size: int = SIZE) -> Column:
    return F.slice(F.sort_array(hashes), 1, size)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """Fingerprint of two parts together."""
    return smallest(F.array_union(a, b), size)


def merge_groups(parts: DataFrame, by: str, column: str, size: int = SIZE) -> DataFrame:
    """One fingerprint for each value of ``by``, however many parts it has."""
    hashes = parts.select(by, F.explode(column).alias("hash")).distinct()
    least = group_positions(hashes, [by], ["hash"], "place").where(F.col("place") <= size)
    return least.groupBy(by).agg(F.sort_array(F.collect_list("hash")).alias(column))


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated Jaccard similarity of the shingles; exact for small texts, 1 for two empty ones."""
    both = merged(a, b, size)
    shared = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(shared / F.size(both))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 if ``a`` is empty."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as hexadecimal text, 16 digits for each hash."""
    return F.concat_ws("", F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` from the following document by ascending ``doc_id``; the first follows the last.

    Documents are sorted within ranges of ids, not in one task: the first document of each range is
    also put at the end of the range before. A null id comes first; equal ids are ordered by text.
    """
    spark = docs.sparkSession
    placed = docs.withColumn("at", F.coalesce(F.col("doc_id").cast("long"), F.lit(-2 ** 63)))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = placed.agg(F.min("at").alias("first"),
                       F.percentile_approx("at", [i / parts for i in range(1, parts)], 20 * parts).alias("cuts")).first()
    starts = sorted({found["first"], *(found["cuts"] or [])} - {None}) or [0]
    placed = placed.withColumn("range", range_of(F.col("at"), starts))
    first = F.get(F.array(*[F.lit(x) for x in starts]), F.col("range")) == F.col("at")
    before = F.pmod(F.col("range") - 1, F.lit(len(starts)))
    here = F.struct(F.col("range").alias("range"), F.lit(False).alias("again"))
    there = F.struct(before.alias("range"), F.lit(True).alias("again"))
    placed = placed.withColumn("in", F.explode(F.when(first, F.array(here, there)).otherwise(F.array(here))))
    order = Window.partitionBy("in.range").orderBy("in.again", "at", "text")
    return placed.select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]) \
        .where(~F.col("in.again")).drop("at", "range", "in")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edit of it, and how alike they are.

    The edit replaces the last half of the text (rounded down, in code points) by as much of the
    beginning of the next document. ``near_edited`` is the resemblance of the two fingerprints,
    ``near_next`` that to the next document's; ``kept_share`` is how much of the text the edit
    contains and ``distinct_shingles`` the text's estimated number of distinct shingles.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    sketched = texts.withColumn("words", words_of(F.col("text"))).withColumn("sketch", fingerprint(F.col("words"))).drop("words")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    rows = with_next(sketched, ["text", "sketch"]).withColumn("edited", edited)
    rows = rows.withColumn("words", words_of(F.col("edited"))).withColumn("edited_sketch", fingerprint(F.col("words")))
    sketch, edited_sketch = F.col("sketch"), F.col("edited_sketch")
    return rows.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(sketch).alias("fingerprint"), as_text(edited_sketch).alias("edited_fingerprint"),
        resemblance(sketch, edited_sketch).alias("near_edited"), resemblance(sketch, F.col("next_sketch")).alias("near_next"),
        containment(sketch, edited_sketch).alias("kept_share"), distinct_shingles(sketch).alias("distinct_shingles"))


def run_edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return edited_fingerprints(read_table(spark, data_dir, "documents"))
