"""A word index over authors and texts, and search that reads it instead of every catalogue row."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import contains_ci, query_words
from lectern.operators.search import AUTHOR_SEARCH_FIELDS, TEXT_SEARCH_FIELDS, search_terms

WORD = r"[\p{L}\p{Nd}]+"


def words_in(fields: list[str]) -> Column:
    """Lower-cased runs of letters and digits of all fields; null fields hold none."""
    return F.flatten(F.array(*[F.transform(F.regexp_extract_all(F.coalesce(f, F.lit("")), F.lit(WORD), F.lit(0)), F.lower)
                               for f in fields]))


def word_index(authors: DataFrame, texts: DataFrame, wikilabels: DataFrame) -> DataFrame:
    """``kind, id, word, hits``: how often each word occurs in the searched fields of an author or text.

    The labels of an author's entity count as fields, each distinct label once.
    """
    labels = wikilabels.select(F.col("element").alias("author_q"), "elementLabel").dropna().distinct()
    labelled = authors.select("author_id", "author_q").join(labels, "author_q")
    parts = [texts.select(F.lit("text").alias("kind"), F.col("text_id").alias("id"), F.explode(words_in(TEXT_SEARCH_FIELDS)).alias("word")),
             authors.select(F.lit("author").alias("kind"), F.col("author_id").alias("id"), F.explode(words_in(AUTHOR_SEARCH_FIELDS)).alias("word")),
             labelled.select(F.lit("author").alias("kind"), F.col("author_id").alias("id"), F.explode(words_in(["elementLabel"])).alias("word"))]
    return reduce(DataFrame.unionByName, parts).groupBy("kind", "id", "word").agg(F.count(F.lit(1)).alias("hits"))


def candidates(index: DataFrame, query: str) -> DataFrame:
    """``kind, id`` of all entities that a search for ``query`` may find.

    A search word may stand anywhere in a field, so each of its runs of letters and digits lies within
    some indexed word. A query without letters and digits restricts nothing.
    """
    parts = sorted({part for word in query_words(query) for part in re.findall(r"[^\W_]+", word)})
    if not parts:
        return index.select("kind", "id").distinct()
    flags = [contains_ci("word", part) for part in parts]
    return index.where(reduce(Column.__or__, flags)).groupBy("kind", "id") \
        .agg(*[F.max(flag).alias(f"part{i}") for i, flag in enumerate(flags)]) \
        .where(reduce(Column.__and__, [F.col(f"part{i}") for i in range(len(flags))])).select("kind", "id")


def search_indexed(index: DataFrame, texts: DataFrame, authors: DataFrame, wikilabels: DataFrame, query: str) -> DataFrame:
    """Same hits as ``search_terms``, but only the index is read in full.

    The index gives the candidates; their rows are then searched as usual, which also settles blanks
    and punctuation. Text hits name their author, so the authors of candidate texts are looked up too.
    """
    found = candidates(index, query)
    if not re.search(r"[^\W_]", query):
        return search_terms(texts, authors, wikilabels, query)
    of = lambda kind, key: found.where(F.col("kind") == kind).select(F.col("id").alias(key))
    chosen_texts = texts.join(of("text", "text_id"), "text_id", "left_semi")
    owners = chosen_texts.select(F.col("text_author_q").alias("author_q"))
    chosen_authors = authors.join(of("author", "author_id"), "author_id", "left_semi")
    labels = wikilabels.join(chosen_authors.select(F.col("author_q").alias("element")), "element", "left_semi")
    text_hits = search_terms(chosen_texts, authors.join(owners, "author_q", "left_semi"), wikilabels.limit(0), query).where(F.col("type") == "text")
    return text_hits.unionByName(search_terms(texts.limit(0), chosen_authors, labels, query))


# Words of the searched fields, counted by entity.
WORD_INDEX_SQL = f"""
WITH f AS (
  SELECT 'text' AS kind, text_id AS id, unnest([{', '.join(TEXT_SEARCH_FIELDS)}]) AS field FROM texts
  UNION ALL SELECT 'author', author_id, unnest([{', '.join(AUTHOR_SEARCH_FIELDS)}]) FROM authors
  UNION ALL SELECT 'author', author_id, elementLabel FROM authors JOIN (SELECT DISTINCT element, elementLabel FROM wikilabels) ON element = author_q),
w AS (SELECT kind, id, lower(unnest(regexp_extract_all(field, '[\\p{{L}}\\p{{Nd}}]+'))) AS word FROM f)
SELECT kind, id, word, count(*) AS hits FROM w GROUP BY ALL
"""
