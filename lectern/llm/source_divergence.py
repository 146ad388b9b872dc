"""How far the word use of each source lies from that of the other sources of its language.

Terms are counted by language and source. The terms of a language that enough documents hold are
kept, and every source gives each of them a smoothed share, in billionths. Two sources differ by the
sum of the differences of their shares.

That sum would need every term for every pair of sources. Instead each term is a row of the sources
that use it, in order, with their shares, and equal rows are counted once. The rows form a
frequent-pattern tree: rows with the same beginning share its nodes, and a node knows how many terms
pass through it. Two sources differ by a fixed amount on terms that neither uses; terms that one uses
correct this by that source's shares alone, and terms that both use by one correction for each pair of
a node and a node above it. All sums are of whole numbers, so they are exact.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.llm.inputs import ascii_words, read_table
from lectern.session import cut_lineage

LEAST_DOCUMENTS = 30
SMOOTHING = 5
MOST_TERMS = 50
#: Distinct terms that a task counts before it hands them on.
HELD_TERMS = 200_000
COUNTS = "lang string, source string, term string, count long, docs long"


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; a task may return a term repeatedly."""
    def counted() -> pa.RecordBatch:
        rows = [(lang, source, term, n, docs[lang, source][term]) for (lang, source), terms in counts.items()
                for term, n in terms.items()]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.string()] * 3 + [pa.int64()] * 2
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["lang", "source", "term", "count", "docs"])

    counts, docs = {}, {}
    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            words = ascii_words(text)
            counts.setdefault((lang, source), Counter()).update(words)
            docs.setdefault((lang, source), Counter()).update(set(words))
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield counted()
            counts, docs = {}, {}
    yield counted()


def share(count: Column, words: Column, terms: Column) -> Column:
    """Smoothed share of a term in billionths, rounded down, plus one."""
    scaled = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(10 ** 9)
    return F.call_function("div", scaled, (words + SMOOTHING * terms).cast("decimal(20,0)")).cast("long") + 1


def shared_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for pairs of sources that use the same terms, from rows sorted by language and path.

    As the rows are sorted, only the branch of the tree that leads to the present row is held. A node
    is complete once the rows have left it; then it is compared with all nodes above it, at once.
    """
    lang, branch, sums = None, [], {}

    def leave(depth: int) -> None:
        while len(branch) > depth:
            source, p, p0, through = branch.pop()
            if branch:
                branch[-1][3] += through
                q, q0 = np.array([node[1:3] for node in branch], np.int64).T
                change = through * (abs(p - q) - abs(p - q0) - abs(p0 - q) + abs(p0 - q0))
                for node, value in zip(branch, change.tolist()):
                    sums[lang, node[0], source] = sums.get((lang, node[0], source), 0) + value

    for batch in batches:
        for row in batch.to_pylist():
            path = [(x["source"], x["p"], x["p0"]) for x in row["path"]]
            same = 0
            if row["lang"] == lang:
                while same < min(len(path), len(branch)) and tuple(branch[same][:3]) == path[same]:
                    same += 1
            leave(same)
            lang = row["lang"]
            branch += [[*item, 0] for item in path[same:]]
            branch[-1][3] += row["terms"]
    leave(0)
    langs, sources, others = list(zip(*sums)) or [[]] * 3
    yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(others, pa.string()),
                                      pa.array(list(sums.values()), pa.int64())], ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every language and source that occurs.

    Rows of part ``pair`` give the difference to each other source of the language; rows of part
    ``term`` give the terms that the source uses more than its language does, up to rank
    ``most_terms``, with the difference of the shares. Ranks run from the largest value; ties go to
    the smaller item in byte order. A null text, language or source counts as an empty one. A
    repeated row counts again. An empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = docs.mapInArrow(count_terms, COUNTS).groupBy("lang", "source", "term") \
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    uses = F.sort_array(F.collect_list(F.struct("source", "count"))).alias("uses")  # one for each source at most
    kept = cut_lineage(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("count").alias("total"), uses)
                       .where(F.col("docs") >= least_documents).drop("docs"))
    langs = kept.groupBy("lang").agg(F.sum("total").alias("lang_words"), F.count(F.lit(1)).alias("terms"))
    used = kept.select("lang", "term", "total", F.inline("uses"))
    words = used.groupBy("lang", "source").agg(F.sum("count").alias("words"))
    groups = cut_lineage(docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(langs, "lang", "left")
                         .na.fill(0, ["words", "lang_words", "terms"])
                         .withColumn("p0", F.when(F.col("terms") > 0, share(F.lit(0), F.col("words"), F.col("terms"))).otherwise(0)))
    used = used.join(groups, ["lang", "source"]).withColumn("p", share(F.col("count"), F.col("words"), F.col("terms")))
    return _pairs(used, groups).unionByName(_terms(used, most_terms))


def _pairs(used: DataFrame, groups: DataFrame) -> DataFrame:
    """Part ``pair``: a fixed amount for each two sources, corrected for the terms that one or both use."""
    other = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    none = groups.join(other, "lang").where(F.col("source") < F.col("item")) \
        .select("lang", "source", "item", (F.col("terms") * F.abs(F.col("p0") - F.col("q0"))).alias("value"))
    alone = used.groupBy("lang", "source", "p", "p0").agg(F.count(F.lit(1)).alias("times")).join(other, "lang") \
        .where(F.col("source") != F.col("item")) \
        .select("lang", F.least("source", "item").alias("source"), F.greatest("source", "item").alias("item"),
                (F.col("times") * (F.abs(F.col("p") - F.col("q0")) - F.abs(F.col("p0") - F.col("q0")))).alias("value"))
    path = F.sort_array(F.collect_list(F.struct("source", "p", "p0"))).alias("path")
    paths = used.groupBy("lang", "term").agg(path).groupBy("lang", "path").agg(F.count(F.lit(1)).alias("terms"))
    both = paths.repartitionByRange("lang", "path").sortWithinPartitions("lang", "path") \
        .mapInArrow(shared_paths, "lang string, source string, item string, value long")
    sums = none.unionByName(alone).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    turned = sums.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    return _ranked(sums.unionByName(turned), "pair")


def _terms(used: DataFrame, most: int) -> DataFrame:
    """Part ``term``: the terms that a source uses more than its language."""
    more = F.col("p") - share(F.col("total"), F.col("lang_words"), F.col("terms"))
    rows = used.select("lang", "source", F.col("term").alias("item"), more.alias("value")).where(F.col("value") > 0)
    return _ranked(rows, "term").where(F.col("rank") <= most)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def run_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_divergence(read_table(spark, data_dir, "documents"))
