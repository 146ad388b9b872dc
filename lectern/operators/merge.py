"""Merge consolidated extracts into the catalogue: update, purge, insert and link.

Updates are left joins on the entity id followed by a per-column policy,
written as one projection; nothing is updated in place, a job writes the
result as a new snapshot.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.entity import ENTITY_PREFIX, null_if_unknown
from lectern.functions.text import first_segment
from lectern.operators.consolidate import consolidate_authors, consolidate_texts
from lectern.operators.ordering import dense_ids, max_id
from lectern.session import cut_lineage
from lectern.sources.tables import Catalog

# Fixed load time used by the default insert jobs.
DEFAULT_NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def best_label_per_book(consolidated: DataFrame) -> DataFrame:
    """One consolidated row per book: the one with the greatest bookLabel."""
    cols = [c for c in consolidated.columns if c != "book"]
    best = consolidated.groupBy("book").agg(F.max(F.struct(*cols)).alias("__r"))
    return best.select("book", *[F.col("__r").getField(c).alias(c) for c in cols])


def merge_texts(texts: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Overwrite matched texts from the consolidated book extract, nulls included."""
    new = best_label_per_book(consolidated).select(
        F.col("book").alias("__book"), F.lit(True).alias("__hit"),
        F.coalesce("bookLabel", "titles").alias("__title"), F.col("authors").alias("__authors"),
        F.col("types").alias("__types"), F.col("languages").alias("__languages"),
        null_if_unknown("date").alias("__date"), F.col("year").alias("__year"),
        F.col("month").alias("__month"), F.col("day").alias("__day"))
    j = texts.join(new, texts["text_q"] == new["__book"], "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    policy = {"text_title": "__title", "text_author_q": "__authors", "text_type": "__types",
              "text_language": "__languages", "text_original_publication_date": "__date",
              "text_original_publication_year": "__year", "text_original_publication_month": "__month",
              "text_original_publication_day": "__day"}
    return j.select(*[F.when(hit, F.col(policy[c])).otherwise(F.col(c)).alias(c) if c in policy else F.col(c)
                      for c in texts.columns])


MERGE_AUTHOR_POLICY = {
    "author_name": "author_name", "author_birth_date": "birthdate", "author_birth_year": "birth_year",
    "author_birth_month": "birth_month", "author_birth_day": "birth_day", "author_death_date": "deathdate",
    "author_death_year": "death_year", "author_death_month": "death_month", "author_death_day": "death_day",
    "author_birth_city": "birthplace_label", "author_death_city": "deathplace_label",
    "author_birth_country": "birth_country", "author_death_country": "death_country",
    "author_nationality": "countries", "author_positions": "occupations",
    "author_name_language": "languages", "author_floruit": "floruit"}
_CLEANED_AFTER_MERGE = ["author_birth_city", "author_death_city", "author_floruit"]


def merge_authors(authors: DataFrame, consolidated: DataFrame) -> DataFrame:
    """Update matched authors, keeping the old value wherever the new one is null.

    Authors with no name on either side are left alone; in updated rows an
    unknown-value city or floruit becomes null.
    """
    new = consolidated.select(F.col("author").alias("__q"), F.lit(True).alias("__hit"),
                              *[F.col(src).alias(f"__{dst}") for dst, src in MERGE_AUTHOR_POLICY.items()])
    j = authors.join(new, authors["author_q"] == new["__q"], "left")
    upd = F.coalesce(F.col("__hit"), F.lit(False)) & (F.col("author_name").isNotNull()
                                                      | F.col("__author_name").isNotNull())
    out = []
    for c in authors.columns:
        if c in MERGE_AUTHOR_POLICY:
            merged = F.coalesce(F.col(f"__{c}"), F.col(c))
            if c in _CLEANED_AFTER_MERGE:
                merged = null_if_unknown(merged)
            out.append(F.when(upd, merged).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


# Fragments that mark an entity id as malformed, compared ignoring case.
MALFORMED_FRAGMENTS = ["at ", "wd:Q", "OPTIONAL ", "UNION", "{", "#", "?"]


def malformed_id(c: Column, prefix: str = ENTITY_PREFIX) -> Column:
    """True for an id that lacks the prefix or contains a malformed fragment; null for null."""
    low = F.lower(c)
    bad = reduce(lambda a, b: a | b, [low.contains(f.lower()) for f in MALFORMED_FRAGMENTS])
    return ~c.startswith(prefix) | bad


def purge_malformed_authors(authors: DataFrame, prefix: str = ENTITY_PREFIX) -> DataFrame:
    """Authors whose entity id is well formed or null."""
    return authors.filter(~F.coalesce(malformed_id(F.col("author_q"), prefix), F.lit(False)))


def purge_malformed_sql(prefix: str = ENTITY_PREFIX) -> str:
    frags = " OR ".join(f"contains(lower(author_q), '{f.lower()}')" for f in MALFORMED_FRAGMENTS)
    return (f"SELECT author_id, author_q FROM authors WHERE author_q IS NULL OR "
            f"NOT (NOT starts_with(author_q, '{prefix}') OR {frags})")


def append_with_ids(target: DataFrame, rows: DataFrame, id_col: str, order: list[str],
                    defaults: dict[str, Column] | None = None, above: int | None = None) -> DataFrame:
    """Target rows unchanged plus ``rows`` with dense ids above ``above``, or the target's maximum.

    Where rows were removed from the target before, ``above`` is the maximum from before that, so
    that no id comes to mean something else.

    Columns missing from ``rows`` are null unless ``defaults`` gives a value.
    The numbered rows are checkpointed, so the ids stay fixed if a task reruns.
    """
    top = max_id(target, id_col) if above is None else above
    numbered = dense_ids(rows, id_col, top, order)
    for c, v in (defaults or {}).items():
        numbered = numbered.withColumn(c, v)
    numbered = numbered.select(*[F.col(c).cast(target.schema[c].dataType).alias(c) if c in numbered.columns
                                 else F.lit(None).cast(target.schema[c].dataType).alias(c)
                                 for c in target.columns])
    return target.unionByName(cut_lineage(numbered))


def new_author_rows(authors: DataFrame, consolidated: DataFrame, prefix: str = ENTITY_PREFIX) -> DataFrame:
    """Consolidated authors that pass the purge test and are not catalogued, as author rows."""
    fresh = consolidated.filter(~F.coalesce(malformed_id(F.col("author"), prefix), F.lit(False))) \
        .join(authors.select(F.col("author_q").alias("author")).filter(F.col("author").isNotNull()),
              "author", "left_anti")
    return fresh.select(
        F.col("author").alias("author_q"), "author_name",
        F.col("birthdate").alias("author_birth_date"), F.col("birth_year").alias("author_birth_year"),
        F.col("birth_month").alias("author_birth_month"), F.col("birth_day").alias("author_birth_day"),
        F.col("deathdate").alias("author_death_date"), F.col("death_year").alias("author_death_year"),
        F.col("death_month").alias("author_death_month"), F.col("death_day").alias("author_death_day"),
        F.col("birthplace_label").alias("author_birth_city"), F.col("deathplace_label").alias("author_death_city"),
        F.col("birth_country").alias("author_birth_country"), F.col("death_country").alias("author_death_country"),
        F.col("countries").alias("author_nationality"), F.col("occupations").alias("author_positions"),
        F.col("languages").alias("author_name_language"), F.col("floruit").alias("author_floruit"))


def insert_new_authors(authors: DataFrame, consolidated: DataFrame, now: dt.datetime = DEFAULT_NOW,
                       prefix: str = ENTITY_PREFIX, above: int | None = None) -> DataFrame:
    """The authors snapshot with new consolidated authors appended (ids in entity-id order)."""
    rows = new_author_rows(authors, consolidated, prefix)
    return append_with_ids(authors, rows, "author_id", ["author_q"],
                           {"author_added_date": F.lit(now).cast("timestamp")}, above)


def new_text_rows(texts: DataFrame, consolidated: DataFrame) -> DataFrame:
    fresh = best_label_per_book(consolidated).join(
        texts.select(F.col("text_q").alias("book")).filter(F.col("book").isNotNull()), "book", "left_anti")
    return fresh.select(
        F.col("book").alias("text_q"), F.coalesce("titles", "bookLabel").alias("text_title"),
        F.col("authors").alias("text_author_q"), F.col("types").alias("text_type"),
        F.col("languages").alias("text_language"), F.col("date").alias("text_original_publication_date"),
        F.col("year").alias("text_original_publication_year"),
        F.col("month").alias("text_original_publication_month"),
        F.col("day").alias("text_original_publication_day"), F.lit(None).cast("string").alias("author_id"))


def insert_new_texts(texts: DataFrame, consolidated: DataFrame, now: dt.datetime = DEFAULT_NOW) -> DataFrame:
    """The texts snapshot with new consolidated books appended, without author ids."""
    return append_with_ids(texts, new_text_rows(texts, consolidated), "text_id", ["text_q"],
                           {"text_added_date": F.lit(now).cast("timestamp")})


def link_authors_by_entity(texts: DataFrame, authors: DataFrame) -> DataFrame:
    """Fill a null author_id from the text's author entity ids when every one resolves.

    Pieces are exploded with their positions and joined to the lowest author id
    of each entity id; the ids are put back together in piece order.
    """
    ids = authors.filter(F.col("author_q").isNotNull()).groupBy(F.col("author_q").alias("__piece")) \
        .agg(F.min("author_id").alias("__aid"))
    todo = texts.filter(F.col("author_id").isNull() & F.col("text_author_q").isNotNull()) \
        .select("text_id", F.posexplode(F.split("text_author_q", ", ")).alias("__pos", "__piece"))
    resolved = todo.join(ids, "__piece", "left").groupBy(F.col("text_id").alias("__tid")).agg(
        F.count_if(F.col("__aid").isNull()).alias("__missing"),
        F.array_sort(F.collect_list(F.struct("__pos", F.col("__aid").cast("string").alias("__id")))).alias("__ids"))
    filled = resolved.filter(F.col("__missing") == 0).select(
        "__tid", F.array_join(F.col("__ids").getField("__id"), ", ").alias("__filled"))
    j = texts.join(filled, texts["text_id"] == filled["__tid"], "left")
    return j.select(*[F.coalesce(F.col("author_id"), F.col("__filled")).alias("author_id") if c == "author_id"
                      else F.col(c) for c in texts.columns])


def link_authors_by_name(texts: DataFrame, authors: DataFrame, exclude: list[str] | None = None) -> DataFrame:
    """Set author_id where the first name segment of the text's author matches an author.

    Authors are reduced to the lowest id per name key before the join, so a
    common name does not multiply the texts that carry it.
    """
    a = authors.filter(F.col("author_name").isNotNull())
    if exclude:
        a = a.filter(~F.col("author_name").isin(list(exclude)))
    keys = a.groupBy(first_segment("author_name").alias("__key")).agg(F.min("author_id").alias("__aid"))
    j = texts.join(keys, first_segment("text_author") == keys["__key"], "left")
    return j.select(*[F.coalesce(F.col("__aid").cast("string"), F.col("author_id")).alias("author_id")
                      if c == "author_id" else F.col(c) for c in texts.columns])


LINK_AUTHORS_BY_NAME_SQL = """
SELECT t.text_id, coalesce(CAST(k.aid AS VARCHAR), t.author_id) AS author_id FROM texts t
LEFT JOIN (SELECT split_part(author_name, ', ', 1) AS key, min(author_id) AS aid FROM authors
           WHERE author_name IS NOT NULL GROUP BY 1) k ON k.key = split_part(t.text_author, ', ', 1)
"""

LINK_AUTHORS_BY_ENTITY_SQL = """
WITH ids AS (SELECT author_q, min(author_id) AS aid FROM authors WHERE author_q IS NOT NULL GROUP BY author_q),
p AS (SELECT t.text_id, u.pos, u.piece FROM texts t,
        LATERAL (SELECT unnest(string_split(t.text_author_q, ', ')) AS piece,
                        unnest(range(len(string_split(t.text_author_q, ', ')))) AS pos) u
      WHERE t.author_id IS NULL AND t.text_author_q IS NOT NULL),
r AS (SELECT p.text_id, count(*) FILTER (WHERE ids.aid IS NULL) AS missing,
        string_agg(CAST(ids.aid AS VARCHAR), ', ' ORDER BY p.pos) AS filled
      FROM p LEFT JOIN ids ON ids.author_q = p.piece GROUP BY p.text_id)
SELECT t.text_id, coalesce(t.author_id, CASE WHEN r.missing = 0 THEN r.filled END) AS author_id
FROM texts t LEFT JOIN r USING (text_id)
"""


def merge_texts_sql(profile: str = "deny") -> str:
    """Reference SQL for merge_texts over the consolidated book extract."""
    from lectern.operators.consolidate import consolidate_texts_sql
    pol = {"text_title": "coalesce(b.bookLabel, b.titles)", "text_author_q": "b.authors", "text_type": "b.types",
           "text_language": "b.languages",
           "text_original_publication_date": "CASE WHEN contains(b.date, '.well-known/genid') THEN NULL ELSE b.date END",
           "text_original_publication_year": "b.year", "text_original_publication_month": "b.month",
           "text_original_publication_day": "b.day"}
    cols = ", ".join(f"CASE WHEN b.book IS NOT NULL THEN {v} ELSE t.{k} END AS {k}" for k, v in pol.items())
    return f"""
WITH c AS ({consolidate_texts_sql(profile)}),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY book ORDER BY bookLabel DESC NULLS LAST) AS rn FROM c)
      WHERE rn = 1)
SELECT t.text_id, {cols} FROM texts t LEFT JOIN b ON b.book = t.text_q
"""


def merge_authors_sql() -> str:
    """Reference SQL for merge_authors over the consolidated author extract."""
    from lectern.operators.consolidate import CONSOLIDATE_AUTHORS_SQL
    cols = []
    for dst, src in MERGE_AUTHOR_POLICY.items():
        v = f"coalesce(c.{src}, a.{dst})"
        if dst in _CLEANED_AFTER_MERGE:
            v = f"CASE WHEN contains({v}, '.well-known/genid') THEN NULL ELSE {v} END"
        cols.append(f"CASE WHEN c.author IS NOT NULL AND (a.author_name IS NOT NULL OR c.author_name IS NOT NULL) "
                    f"THEN {v} ELSE a.{dst} END AS {dst}")
    return f"WITH c AS ({CONSOLIDATE_AUTHORS_SQL}) SELECT a.author_id, {', '.join(cols)} " \
           f"FROM authors a LEFT JOIN c ON c.author = a.author_q"


# --- jobs --------------------------------------------------------------------

def run_merge_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return merge_texts(c.texts, consolidate_texts(c.wikitexts, c.wikiauthors, "deny"))


def run_merge_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return merge_authors(c.authors, consolidate_authors(c.wikiauthors))


def run_purge_malformed_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return purge_malformed_authors(Catalog(spark, data_dir).authors)


def run_link_authors_by_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return link_authors_by_entity(c.texts, c.authors)


def run_link_authors_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return link_authors_by_name(c.texts, c.authors, [])
