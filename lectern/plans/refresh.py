"""Multi-step catalogue jobs that write new snapshots and derived tables.

Each job reads the current tables, builds the new version as one Spark plan,
writes it to a fresh folder and returns what it wrote. Steps whose later
users refer to generated ids are materialised before those users run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import consolidate as K
from lectern.operators import curation as U
from lectern.operators import merge as M
from lectern.operators.ordering import max_id
from lectern.operators.reports import author_bookcount
from lectern.operators.word_index import word_index
from lectern.plans.snapshots import replace_derived, write_snapshot
from lectern.sources.tables import Catalog

DEFAULT_NOW = M.DEFAULT_NOW


def author_bookcount_refresh(authors: DataFrame, texts: DataFrame) -> DataFrame:
    """Recompute the browse table of text counts per author and replace it."""
    return replace_derived(author_bookcount(authors, texts), "author_bookcount")


def label_rollup_refresh(wikilabels: DataFrame) -> DataFrame:
    """Rebuild the table of every entity's labels used by global search."""
    return replace_derived(K.rollup_labels(wikilabels), "entity_labels")


def search_index_refresh(authors: DataFrame, texts: DataFrame, wikilabels: DataFrame) -> DataFrame:
    """Rebuild the word index that search reads in place of scanning every row.

    It is stored in the order of its words, so a lookup of a whole word reads few files.
    """
    index = word_index(authors, texts, wikilabels).repartitionByRange("word", "kind", "id").sortWithinPartitions("word", "kind", "id")
    return replace_derived(index, "search_index")


def title_backfill_refresh(texts: DataFrame, wikilabels: DataFrame,
                           languages: list[str] | None = None) -> DataFrame:
    """Drop translations, fill missing titles from labels and write a new texts snapshot."""
    return write_snapshot(U.backfill_titles(U.drop_translations(texts), wikilabels, languages), "texts")


def insert_authors_snapshot(authors: DataFrame, wikiauthors: DataFrame,
                            now: dt.datetime = DEFAULT_NOW) -> tuple[DataFrame, int]:
    """Write authors plus new consolidated authors; return the snapshot and the old top id."""
    top = M.max_id(authors, "author_id")
    snap = write_snapshot(M.insert_new_authors(authors, K.consolidate_authors(wikiauthors), now), "authors")
    return snap, top


def insert_texts_snapshot(texts: DataFrame, wikitexts: DataFrame, wikiauthors: DataFrame,
                          now: dt.datetime = DEFAULT_NOW, profile: str = "deny") -> tuple[DataFrame, int]:
    top = M.max_id(texts, "text_id")
    cons = K.consolidate_texts(wikitexts, wikiauthors, profile)
    snap = write_snapshot(M.insert_new_texts(texts, cons, now), "texts")
    return snap, top


def catalogue_refresh(authors: DataFrame, texts: DataFrame, wikiauthors: DataFrame, wikitexts: DataFrame,
                      now: dt.datetime = DEFAULT_NOW, profile: str = "deny") -> dict[str, DataFrame]:
    """Consolidate, merge, purge, insert and link into new authors and texts snapshots.

    Order: consolidate authors, then books (junk dates take the authors'
    death years); update texts, then authors; purge malformed authors; insert
    new authors, then new books; fill texts' author ids from entity ids.
    The purge test is also applied to staged authors, so a malformed id is
    not inserted again.
    """
    cons_authors = write_snapshot(K.consolidate_authors(wikiauthors), "consolidated_authors")
    cons_texts = write_snapshot(K.consolidate_texts(wikitexts, wikiauthors, profile, consolidated_authors=cons_authors),
                                "consolidated_texts")
    merged_texts = M.merge_texts(texts, cons_texts)
    merged_authors = M.purge_malformed_authors(M.merge_authors(authors, cons_authors))
    new_authors = write_snapshot(M.insert_new_authors(merged_authors, cons_authors, now,
                                                       above=max_id(authors, "author_id")), "authors")
    with_books = M.insert_new_texts(merged_texts, cons_texts, now)
    new_texts = write_snapshot(M.link_authors_by_entity(with_books, new_authors), "texts")
    return {"consolidated_authors": cons_authors, "consolidated_texts": cons_texts,
            "authors": new_authors, "texts": new_texts}


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for a set of written tables."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_duplicates(authors: DataFrame, texts: DataFrame) -> DataFrame:
    """Move flagged duplicate authors and their texts to side tables.

    Writes the moved rows and the remaining catalogue as new snapshots and
    returns one row per author and text with its ``moved`` flag.
    """
    a, t = U.quarantine_flags(authors, texts)
    a = write_snapshot(a, "authors_flagged")
    t = write_snapshot(t, "texts_flagged")
    write_snapshot(a.filter("moved").drop("moved"), "authors_quarantine")
    write_snapshot(t.filter("moved").drop("moved"), "texts_quarantine")
    write_snapshot(a.filter(~F.col("moved")).drop("moved"), "authors")
    write_snapshot(t.filter(~F.col("moved")).drop("moved"), "texts")
    return (a.select(F.lit("authors").alias("table_name"), F.col("author_id").alias("id"), "moved")
            .unionByName(t.select(F.lit("texts").alias("table_name"), F.col("text_id").alias("id"), "moved")))


def renumber_ids(authors: DataFrame, texts: DataFrame) -> DataFrame:
    """Renumber author ids 1..n, rewrite texts' references and return the id map."""
    mapping = write_snapshot(U.renumber_map(authors), "author_id_map")
    m = mapping.select(F.col("old_id").alias("author_id"), "new_id")
    renumbered = authors.join(m, "author_id", "left").select(
        *[F.col("new_id").alias("author_id") if c == "author_id" else F.col(c) for c in authors.columns])
    write_snapshot(renumbered, "authors")
    write_snapshot(U.rewrite_author_refs(texts, mapping), "texts")
    return mapping


QUARANTINE_DUPLICATES_SQL = """
SELECT 'authors' AS table_name, author_id AS id, coalesce(author_duplicate = 1, false) AS moved FROM authors
UNION ALL
SELECT 'texts', text_id,
  coalesce(author_id IN (SELECT CAST(author_id AS VARCHAR) FROM authors WHERE author_duplicate = 1), false)
FROM texts
"""


def _new_authors_sql() -> str:
    frags = " OR ".join(f"contains(lower(c.author), '{f.lower()}')" for f in M.MALFORMED_FRAGMENTS)
    return f"""
WITH c AS ({K.CONSOLIDATE_AUTHORS_SQL}),
n AS (SELECT c.* FROM c WHERE starts_with(c.author, '{M.ENTITY_PREFIX}') AND NOT ({frags})
        AND c.author NOT IN (SELECT author_q FROM authors WHERE author_q IS NOT NULL))
SELECT (SELECT max(author_id) FROM authors) + row_number() OVER (ORDER BY author) AS author_id, author AS author_q,
  author_name, birth_year AS author_birth_year, death_year AS author_death_year, countries AS author_nationality,
  occupations AS author_positions, TIMESTAMPTZ '{DEFAULT_NOW.isoformat()}' AS author_added_date,
  birthdate AS author_birth_date, birth_month AS author_birth_month, birth_day AS author_birth_day,
  deathdate AS author_death_date, death_month AS author_death_month, death_day AS author_death_day,
  birthplace_label AS author_birth_city, deathplace_label AS author_death_city, languages AS author_name_language,
  floruit AS author_floruit
FROM n"""


# New authors with ids in entity-id order above the current maximum.
INSERT_NEW_AUTHORS_SQL = _new_authors_sql()

# The authors table followed by the new authors, as (id, entity id, date added).
APPEND_WITH_IDS_SQL = f"""
SELECT author_id, author_q, author_added_date FROM authors
UNION ALL
SELECT author_id, author_q, author_added_date FROM ({INSERT_NEW_AUTHORS_SQL})
"""

# New books (greatest label per book) with ids in entity-id order above the current maximum.
INSERT_NEW_TEXTS_SQL = f"""
WITH c AS ({K.consolidate_texts_sql("deny")}),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY book ORDER BY bookLabel DESC NULLS LAST) AS rn FROM c)
      WHERE rn = 1 AND book NOT IN (SELECT text_q FROM texts WHERE text_q IS NOT NULL))
SELECT (SELECT max(text_id) FROM texts) + row_number() OVER (ORDER BY book) AS text_id, book AS text_q,
  coalesce(titles, bookLabel) AS text_title, authors AS text_author_q, types AS text_type, languages AS text_language,
  year AS text_original_publication_year, CAST(NULL AS VARCHAR) AS author_id,
  TIMESTAMPTZ '{DEFAULT_NOW.isoformat()}' AS text_added_date, date AS text_original_publication_date,
  month AS text_original_publication_month, day AS text_original_publication_day
FROM b
"""

# Texts without translations, missing titles filled from labels (English first).
TITLE_BACKFILL_REFRESH_SQL = U.BACKFILL_TITLES_SQL.replace(
    "FROM texts t", "FROM (SELECT * FROM texts WHERE text_type IS DISTINCT FROM 'translation') t")


# Row counts of the tables a catalogue refresh writes.
CATALOGUE_REFRESH_SQL = f"""
SELECT 'consolidated_authors' AS table_name, (SELECT count(*) FROM ({K.CONSOLIDATE_AUTHORS_SQL})) AS rows
UNION ALL SELECT 'consolidated_texts', (SELECT count(*) FROM ({K.consolidate_texts_sql("deny")}))
UNION ALL SELECT 'authors', (SELECT count(*) FROM ({M.purge_malformed_sql()}))
                            + (SELECT count(*) FROM ({INSERT_NEW_AUTHORS_SQL}))
UNION ALL SELECT 'texts', (SELECT count(*) FROM texts) + (SELECT count(*) FROM ({INSERT_NEW_TEXTS_SQL}))
"""


# --- jobs --------------------------------------------------------------------

def run_author_bookcount_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return author_bookcount_refresh(c.authors, c.texts)


def run_label_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_rollup_refresh(Catalog(spark, data_dir).wikilabels)


def run_search_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return search_index_refresh(c.authors, c.texts, c.wikilabels)


def run_title_backfill_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return title_backfill_refresh(c.texts, c.wikilabels).select("text_id", "text_title")


def run_insert_new_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    snap, top = insert_authors_snapshot(c.authors, c.wikiauthors)
    return snap.filter(F.col("author_id") > top).select(
        "author_id", "author_q", "author_name", "author_birth_year", "author_death_year", "author_nationality",
        "author_positions", "author_added_date", "author_birth_date", "author_birth_month", "author_birth_day",
        "author_death_date", "author_death_month", "author_death_day", "author_birth_city", "author_death_city",
        "author_name_language", "author_floruit")


def run_insert_new_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    snap, top = insert_texts_snapshot(c.texts, c.wikitexts, c.wikiauthors)
    return snap.filter(F.col("text_id") > top).select(
        "text_id", "text_q", "text_title", "text_author_q", "text_type", "text_language",
        "text_original_publication_year", "author_id", "text_added_date", "text_original_publication_date",
        "text_original_publication_month", "text_original_publication_day")


def run_append_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the consolidated authors that are not catalogued to the authors table."""
    c = Catalog(spark, data_dir)
    rows = M.new_author_rows(c.authors, K.consolidate_authors(c.wikiauthors))
    out = M.append_with_ids(c.authors, rows, "author_id", ["author_q"],
                            {"author_added_date": F.lit(DEFAULT_NOW).cast("timestamp")})
    return write_snapshot(out, "authors").select("author_id", "author_q", "author_added_date")


def run_catalogue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return table_counts(catalogue_refresh(c.authors, c.texts, c.wikiauthors, c.wikitexts))


def run_quarantine_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return quarantine_duplicates(c.authors, c.texts)


def run_renumber_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return renumber_ids(c.authors, c.texts)
