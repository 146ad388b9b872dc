"""Mix sources to target weights by hash-threshold histograms.

Each source gets a number of words to give. Documents stand at random but fixed places, given by a
hash. Words are summed by source and hash bucket, which shows the bucket in which a source's budget
ends; only that bucket is divided further, three times in all. What lies below the threshold is
taken: no sort is needed, a rerun takes the same documents, and a smaller budget takes a part of
what a larger one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.inputs import read_table
from lectern.operators.ordering import global_positions
from lectern.session import cut_lineage

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BITS, LEVELS = 12, 3


def place(level: int) -> Column:
    return F.shiftright("mark", 63 - BITS * level)


def mark() -> Column:
    """A document's fixed random place, from its id and text."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)


def copies() -> Column:
    """How often the mix takes a document, given its source's budget."""
    return F.col("whole") + (place(LEVELS) < F.col("reached")).cast("long")


def word_count(text: Column) -> Column:
    """Runs of characters other than the six ASCII white-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """Adds ``target`` to ``sources(source, source_size)``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share ``share`` times all
    words. A target stops at ``repeats`` times its source's size; the rest is shared again.
    """
    placed = global_positions(sources, [F.col("source").asc_nulls_last()], "place", start=0)
    placed = cut_lineage(placed.withColumn(
        "weight", F.element_at(F.lit(list(weights)), (F.col("place") % len(weights) + 1).cast("int")).cast("double")))
    most = F.lit(repeats) * F.col("source_size")
    level, full = 0.0, -1
    while True:  # every turn fills at least one more source, or is the last
        above = most <= level * F.col("weight")
        now = placed.agg(F.sum("source_size").alias("all"), F.sum(F.when(above, most)).alias("filled"),
                         F.sum(F.when(~above, F.col("weight"))).alias("open"),
                         F.count(F.when(above, 1)).alias("full")).first()
        if now["full"] == full or not now["open"]:
            return placed.select("source", "source_size", F.least(most, level * F.col("weight")).cast("double").alias("target"))
        full = now["full"]
        level = (share * now["all"] - (now["filled"] or 0)) / now["open"]


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
             repeats: int = MOST_REPEATS) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is taken.

    The mix is one number for each source, so it is applied to the rows by their hash.
    """
    budgets = _budgets(_measured(docs), weights, share, repeats).select(F.col("source").alias("of"), "whole", "reached")
    marked = docs.select(F.struct("*").alias("row"), F.col("source").alias("by"), mark().alias("mark"))  # column names cannot clash
    taken = marked.join(budgets, marked["by"].eqNullSafe(budgets["of"])).withColumn("copies", copies())
    return taken.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                repeats: int = MOST_REPEATS) -> DataFrame:
    """``doc_id, source, mark, size, source_size, target, copies, taken`` of every document.

    ``copies`` is how often the mix takes the document, ``taken`` the words that makes. ``mark`` is
    the document's hash, from its id and text; rows that are equal in both are taken alike. The words
    taken from a source differ from its target by about one document at most.
    """
    rows = _measured(docs)
    found = _budgets(rows, weights, share, repeats)
    out = rows.join(found, rows["source"].eqNullSafe(found["source"])).drop(found["source"])
    return out.withColumn("copies", copies()).withColumn("taken", F.col("size") * F.col("copies")) \
        .select("doc_id", "source", "mark", "size", "source_size", "target", "copies", "taken")


def _measured(docs: DataFrame) -> DataFrame:
    return cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), mark().alias("mark")))


def _budgets(rows: DataFrame, weights: tuple[int, ...], share: float, repeats: int) -> DataFrame:
    """For each source, how often it is taken as a ``whole`` and the place that one more taking reaches."""
    sources = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = sources.withColumn("whole", whole.cast("long")).withColumn("reached", F.lit(0).cast("long")) \
        .withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
    for level in range(1, LEVELS + 1):
        found = refine(rows, found, level)
    return found


def refine(rows: DataFrame, found: DataFrame, level: int) -> DataFrame:
    """Divide each source's boundary bucket and move on to the new boundary."""
    ends = found.select(F.col("source").alias("of"), "reached", "left")
    inside = rows.join(ends, rows["source"].eqNullSafe(ends["of"])) \
        .where((F.lit(level == 1) | (place(level - 1) == F.col("reached"))) & (F.col("size") > 0))
    sums = inside.groupBy("source", "left", place(level).alias("bucket")).agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket")  # at most 2**BITS rows for each source
    sums = sums.withColumn("until", F.sum("words").over(before))
    if level < LEVELS:
        below = F.col("until") <= F.col("left")
    else:  # the last bucket, mostly a single document, goes to the nearer side
        below = F.col("until") - F.col("words") / 2 <= F.col("left")
    ended = sums.groupBy("source").agg(
        F.max(F.when(below, F.col("bucket"))).alias("last"), F.min(F.when(~below, F.col("bucket"))).alias("next"),
        F.max(F.when(below, F.col("until"))).alias("used"))
    joined = found.join(ended.withColumnRenamed("source", "of"), found["source"].eqNullSafe(F.col("of")), "left")
    start = F.shiftleft("reached", BITS)
    return cut_lineage(joined.select(
        "source", "source_size", "target", "whole",
        F.coalesce("next", F.col("last") + 1, start).alias("reached"),
        (F.col("left") - F.coalesce("used", F.lit(0))).alias("left")))


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return mix_sources(read_table(spark, data_dir, "documents")).drop("mark")
