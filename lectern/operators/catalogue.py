"""Catalogue projections, views and detail pages.

Pages show one author or text; the operators here serve all ids at once;
a viewer's flags come from that viewer's marks only, so the interaction
table is filtered to one user before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.dates import date_parts
from lectern.functions.entity import ENTITY_PREFIX, bare_id, last_segment, query_form
from lectern.functions.labels import (author_label, author_label_sql, edition_label, text_label,
                                      text_label_sql)
from lectern.functions.text import split_list, to_long
from lectern.operators.joins import split_hot_join
from lectern.operators.linking import author_key, text_author_keys
from lectern.sources.tables import TEXT_KINDS, Catalog


# --- labels and views --------------------------------------------------------

def author_labels(authors: DataFrame) -> DataFrame:
    """(author_id, label) for every author row."""
    return authors.select("author_id", author_label().alias("label"))


AUTHOR_LABELS_SQL = author_label_sql("", "SELECT author_id, {label} AS label FROM authors")


def text_labels(texts: DataFrame, style: str = "full") -> DataFrame:
    """(text_id, label) for every text row in ``style``."""
    return texts.select("text_id", text_label(style).alias("label"))


TEXT_LABELS_SQL = text_label_sql("full", "", "SELECT text_id, {full_label} AS label FROM texts")


def labelled_authors(authors: DataFrame) -> DataFrame:
    """Dated authors, or undated ones with a floruit that are not flagged duplicates."""
    keep = F.col("author_birth_year").isNotNull() | (
        F.col("author_floruit").isNotNull()
        & (F.col("author_duplicate").isNull() | (F.col("author_duplicate") == 0)))
    return authors.filter(keep).select("author_id", F.lit("").alias("texts"),
                                       author_label().alias("label"), "author_added_date")


LABELLED_AUTHORS_SQL = author_label_sql("", """
SELECT author_id, '' AS texts, {label} AS label, author_added_date FROM authors
WHERE author_birth_year IS NOT NULL
   OR (author_floruit IS NOT NULL AND (author_duplicate IS NULL OR author_duplicate = 0))
""")


def labelled_texts(texts: DataFrame) -> DataFrame:
    return texts.select("text_id", "author_id", "text_title", "text_author",
                        text_label("full").alias("label"), "text_added_date")


LABELLED_TEXTS_SQL = text_label_sql("full", "", """
SELECT text_id, author_id, text_title, text_author, {full_label} AS label, text_added_date FROM texts
""")


def split_dates(wikiauthors: DataFrame, wikitexts: DataFrame) -> DataFrame:
    """Every distinct date string of the extracts with its year, month and day."""
    values = (wikiauthors.select(F.explode(F.array("birthdate", "deathdate", "floruit")).alias("date_value"))
              .unionByName(wikitexts.select(F.col("date").alias("date_value")))
              .filter(F.col("date_value").isNotNull()).distinct())
    y, m, d = date_parts("date_value")
    return values.select("date_value", y.alias("year"), m.alias("month"), d.alias("day"))


def _date_sql(v: str) -> str:
    junk = f"({v} LIKE 'http%' OR contains({v}, '2SPA') OR regexp_matches({v}, '^\\p{{L}}'))"
    def part(a, b, c, d):
        return (f"CASE WHEN {junk} THEN NULL WHEN {v} LIKE '-%' THEN "
                f"{'-' if a else ''}TRY_CAST(CASE WHEN regexp_matches(substr({v}, {c}, {d}), '^[0-9]+$') "
                f"THEN substr({v}, {c}, {d}) END AS INTEGER) "
                f"ELSE TRY_CAST(CASE WHEN regexp_matches(substr({v}, {b}, {d}), '^[0-9]+$') "
                f"THEN substr({v}, {b}, {d}) END AS INTEGER) END")
    return (f"{part(True, 1, 2, 4)} AS year, {part(False, 6, 7, 2)} AS month, "
            f"{part(False, 9, 10, 2)} AS day")


SPLIT_DATES_SQL = f"""
SELECT date_value, {_date_sql('date_value')} FROM (
  SELECT birthdate AS date_value FROM wikiauthors UNION SELECT deathdate FROM wikiauthors
  UNION SELECT floruit FROM wikiauthors UNION SELECT date FROM wikitexts) WHERE date_value IS NOT NULL
"""


def entity_id_forms(authors: DataFrame, texts: DataFrame, prefix: str = ENTITY_PREFIX) -> DataFrame:
    """Distinct catalogue entity ids with their bare and query forms."""
    uris = (authors.select(F.col("author_q").alias("uri"))
            .unionByName(texts.select(F.col("text_q").alias("uri")))
            .filter(F.col("uri").isNotNull()).distinct())
    return uris.select("uri", bare_id("uri", prefix).alias("bare"),
                       query_form("uri", prefix).alias("query_form"))


ENTITY_ID_FORMS_SQL = f"""
WITH u AS (SELECT author_q AS uri FROM authors UNION SELECT text_q FROM texts),
b AS (SELECT uri, CASE WHEN starts_with(uri, '{ENTITY_PREFIX}') AND NOT contains(uri, '.well-known/genid')
   AND regexp_matches(substr(uri, {len(ENTITY_PREFIX) + 1}), '^Q[0-9]+$')
   THEN substr(uri, {len(ENTITY_PREFIX) + 1}) END AS bare FROM u WHERE uri IS NOT NULL)
SELECT uri, bare, ' wd:' || bare AS query_form FROM b
"""


def ui_label_dictionary(ui_labels: DataFrame, lang: str = "en") -> DataFrame:
    """One interface string per location: the greatest value in ``lang``."""
    return (ui_labels.filter((F.col("language") == lang) & F.col("label_value").isNotNull())
            .groupBy("label_loc").agg(F.max("label_value").alias("label_value")))


def ui_labels_from_wikilabels(wikilabels: DataFrame) -> DataFrame:
    """Interface-string rows (label_loc, label_value, language) read from a label table."""
    return wikilabels.select(F.col("element").alias("label_loc"),
                             F.col("elementLabel").alias("label_value"), F.col("lang").alias("language"))


UI_LABEL_DICTIONARY_SQL = """
SELECT element AS label_loc, max(elementLabel) AS label_value FROM wikilabels
WHERE lang = 'en' AND elementLabel IS NOT NULL GROUP BY element
"""


# --- viewer flags ------------------------------------------------------------

def viewer_text_flags(interactions: DataFrame, user_id: int) -> DataFrame:
    """(text_id, checks, watch, favorites, dislikes) for one viewer; one row per marked text.

    User 0 is anonymous and has no marks.
    """
    marks = interactions.filter((F.col("user_id") == F.lit(user_id)) & F.lit(user_id != 0)
                                & F.col("interaction_kind").isin(TEXT_KINDS)
                                & F.col("target_id").isNotNull())
    return marks.groupBy(F.col("target_id").alias("text_id")).agg(
        *[F.max(F.col("interaction_kind") == k).alias(k) for k in TEXT_KINDS])


def with_text_flags(df: DataFrame, interactions: DataFrame, user_id: int,
                    on: str = "text_id") -> DataFrame:
    flags = viewer_text_flags(interactions, user_id).withColumnRenamed("text_id", "__flag_id")
    out = df.join(flags, df[on] == flags["__flag_id"], "left").drop("__flag_id")
    return out.select(*df.columns, *[F.coalesce(F.col(k), F.lit(False)).alias(k) for k in TEXT_KINDS])


def viewer_author_watch(interactions: DataFrame, user_id: int) -> DataFrame:
    return (interactions.filter((F.col("user_id") == F.lit(user_id)) & F.lit(user_id != 0)
                                & (F.col("interaction_kind") == "author_watch")
                                & F.col("target_id").isNotNull())
            .select(F.col("target_id").alias("__watch_id")).distinct())


def author_detail(authors: DataFrame, interactions: DataFrame, user_id: int = 0,
                  author_id: int | None = None) -> DataFrame:
    """Author pages with the viewer's watch flag; optionally one author."""
    a = authors if author_id is None else authors.filter(F.col("author_id") == author_id)
    w = viewer_author_watch(interactions, user_id)
    out = a.join(w, a["author_id"] == w["__watch_id"], "left")
    return out.select("author_id", author_label().alias("label"),
                      F.col("__watch_id").isNotNull().alias("author_watch"),
                      *[c for c in authors.columns if c != "author_id"])


def text_detail(texts: DataFrame, interactions: DataFrame, user_id: int = 0) -> DataFrame:
    """Text pages with the viewer's four interaction flags."""
    rest = [c for c in texts.columns if c != "text_id"]
    base = texts.select("text_id", text_label("full").alias("label"), *rest)
    return with_text_flags(base, interactions, user_id).select("text_id", "label", *TEXT_KINDS, *rest)


def _flags_sql(user_id: int) -> str:
    cols = ", ".join(f"bool_or(interaction_kind = '{k}') AS {k}" for k in TEXT_KINDS)
    return (f"(SELECT target_id AS text_id, {cols} FROM interactions WHERE user_id = {user_id} "
            f"AND {user_id} <> 0 AND interaction_kind IN ('checks','watch','favorites','dislikes') "
            f"AND target_id IS NOT NULL GROUP BY target_id)")


TEXT_DETAIL_SQL = text_label_sql("full", "t.", f"""
SELECT t.text_id, {{full_label}} AS label, coalesce(f.checks, false) AS checks, coalesce(f.watch, false) AS watch,
       coalesce(f.favorites, false) AS favorites, coalesce(f.dislikes, false) AS dislikes
FROM texts t LEFT JOIN {_flags_sql(0)} f USING (text_id)
""")

AUTHOR_DETAIL_SQL = author_label_sql("", "SELECT author_id, {label} AS label, false AS author_watch FROM authors")


def _linked(texts: DataFrame, author_ids: DataFrame, link: str) -> DataFrame:
    """Texts joined to the ids in ``author_ids`` (a frame with ``author_id``) under ``link``."""
    t = text_author_keys(texts, link).drop("author_id")
    a = author_key(author_ids.select("author_id").distinct())
    return split_hot_join(t, a, "link_key", "inner").drop("link_key")


def texts_of_author(texts: DataFrame, authors: DataFrame, interactions: DataFrame,
                    user_id: int = 0, link: str = "exact") -> DataFrame:
    """Each author's linked texts with title and book labels and viewer flags."""
    pairs = _linked(texts.select("text_id", "author_id", "text_title", "text_author",
                                 "text_original_publication_year"), authors, link)
    a = authors.select("author_id", last_segment("author_q", null_unknown=True).alias("author_q_bare"))
    out = pairs.join(a, "author_id").select(
        "author_id", "text_id", text_label("full").alias("titleLabel"),
        text_label("book").alias("bookLabel"), "author_q_bare")
    return with_text_flags(out, interactions, user_id)


def _author_id_set(texts: DataFrame, author_ids: list[int] | None) -> DataFrame:
    spark = texts.sparkSession
    if author_ids is not None:
        return spark.createDataFrame([(int(i),) for i in author_ids], "author_id long")
    pieces = texts.select(F.explode(split_list("author_id")).alias("p"))
    return pieces.select(to_long(F.trim("p")).alias("author_id")).filter(F.col("author_id").isNotNull()).distinct()


TEXT_RECORD_COLUMNS = ["text_id", "text_title", "text_author", "author_id", "text_type", "text_genre",
                       "text_language", "text_original_publication_year",
                       "text_original_publication_month", "text_original_publication_day",
                       "text_q", "text_author_q", "text_wikipedia"]


def texts_for_authors(texts: DataFrame, author_ids: list[int] | None = None,
                      link: str = "exact") -> DataFrame:
    """Distinct text records linked to any of ``author_ids`` (default: every id occurring)."""
    ids = _author_id_set(texts, author_ids)
    t = texts.select(*TEXT_RECORD_COLUMNS)
    keyed = text_author_keys(t, link)
    hits = keyed.join(author_key(ids).select("link_key"), "link_key", "left_semi")
    return hits.select(*TEXT_RECORD_COLUMNS).distinct()


TEXTS_FOR_AUTHORS_SQL = f"""
SELECT DISTINCT {', '.join(TEXT_RECORD_COLUMNS)} FROM texts
WHERE author_id IN (SELECT DISTINCT CAST(TRY_CAST(trim(p) AS BIGINT) AS VARCHAR) FROM
  (SELECT unnest(string_split(author_id, ', ')) AS p FROM texts WHERE author_id <> '')
  WHERE regexp_matches(trim(p), '^-?[0-9]{{1,18}}$'))
"""


def author_text_labels(texts: DataFrame, author_ids: list[int] | None = None,
                       link: str = "exact") -> DataFrame:
    """(author_id, text_id, short label) for linked pairs."""
    ids = _author_id_set(texts, author_ids)
    pairs = _linked(texts.select("text_id", "author_id", "text_title",
                                 "text_original_publication_year"), ids, link)
    return pairs.select("author_id", "text_id", text_label("short").alias("label"))


AUTHOR_TEXT_LABELS_SQL = text_label_sql("short", "", """
SELECT CAST(author_id AS BIGINT) AS author_id, text_id, {short_label} AS label FROM texts
WHERE regexp_matches(author_id, '^(0|-?[1-9][0-9]{0,17})$')
""")


def recent_additions(authors: DataFrame, texts: DataFrame, n: int = 5) -> DataFrame:
    """Newest ``n`` labelled authors and newest ``n`` labelled texts with an author.

    Each side is a distributed top-n (each partition keeps its own n rows),
    so only 2n rows are ranked at the end.
    """
    a = (labelled_authors(authors)
         .orderBy(F.col("author_added_date").desc_nulls_last(), F.col("author_id").desc()).limit(n)
         .select(F.lit("author").alias("kind"), F.col("author_id").alias("id"), "label",
                 F.col("author_added_date").alias("added")))
    t = (labelled_texts(texts).filter(F.col("author_id").isNotNull() & F.col("label").isNotNull())
         .orderBy(F.col("text_added_date").desc_nulls_last(), F.col("text_id").desc()).limit(n)
         .select(F.lit("text").alias("kind"), F.col("text_id").alias("id"), "label",
                 F.col("text_added_date").alias("added")))
    w = Window.partitionBy("kind").orderBy(F.col("added").desc_nulls_last(), F.col("id").desc())
    return a.unionByName(t).withColumn("rank", F.row_number().over(w).cast("int"))


RECENT_ADDITIONS_SQL = text_label_sql("full", "", author_label_sql("", """
SELECT * FROM (
  SELECT 'author' AS kind, author_id AS id, {label} AS label, author_added_date AS added,
         CAST(row_number() OVER (ORDER BY author_added_date DESC NULLS LAST, author_id DESC) AS INTEGER) AS rank
  FROM authors WHERE author_birth_year IS NOT NULL
     OR (author_floruit IS NOT NULL AND (author_duplicate IS NULL OR author_duplicate = 0))
) WHERE rank <= 5
UNION ALL
SELECT * FROM (
  SELECT 'text' AS kind, text_id AS id, {full_label} AS label, text_added_date AS added,
         CAST(row_number() OVER (ORDER BY text_added_date DESC NULLS LAST, text_id DESC) AS INTEGER) AS rank
  FROM texts WHERE author_id IS NOT NULL AND text_title IS NOT NULL
) WHERE rank <= 5
"""))


TEXTS_OF_AUTHOR_SQL = text_label_sql("full", "t.", text_label_sql("book", "t.", """
SELECT a.author_id, t.text_id, {full_label} AS titleLabel, {book_label} AS bookLabel,
  CASE WHEN a.author_q IS NULL OR contains(a.author_q, '.well-known/genid') THEN NULL
       ELSE regexp_extract(a.author_q, '[^/]*$') END AS author_q_bare,
  false AS checks, false AS watch, false AS favorites, false AS dislikes
FROM texts t JOIN authors a ON t.author_id = CAST(a.author_id AS VARCHAR)
"""))


# --- editions ----------------------------------------------------------------

def editions_from_texts(texts: DataFrame) -> DataFrame:
    """Stand-in edition rows, one per text, built from the text's own publication data."""
    return texts.select(
        F.col("text_id").alias("edition_id"), "text_id", F.col("text_title").alias("edition_title"),
        F.col("text_original_publication_year").alias("edition_publication_year"),
        F.col("text_original_publication_publisher").alias("edition_editor"),
        F.col("text_language").alias("edition_language"),
        F.lit(None).cast("string").alias("edition_isbn"),
        F.lit(None).cast("string").alias("edition_isbn13"))


def edition_labels(editions: DataFrame, text_ids: list[int] | None = None) -> DataFrame:
    """Edition id, title and a label of year, editor, language and ISBN."""
    e = editions if text_ids is None else editions.filter(F.col("text_id").isin(list(text_ids)))
    return e.select("edition_id", "text_id", "edition_title",
                    edition_label(F.col("edition_title"), F.col("edition_publication_year"),
                                  F.col("edition_editor"), F.col("edition_language"),
                                  F.col("edition_isbn"), F.col("edition_isbn13")).alias("label"))


EDITION_LABELS_SQL = """
SELECT text_id AS edition_id, text_id, text_title AS edition_title,
  text_title || CASE WHEN text_original_publication_year IS NULL THEN '' ELSE ' (published ' || CAST(text_original_publication_year AS VARCHAR) || ')' END
  || CASE WHEN text_original_publication_publisher IS NULL THEN '' ELSE ' (editors: ' || text_original_publication_publisher || ')' END
  || CASE WHEN text_language IS NULL THEN '' ELSE ' (language: ' || text_language || ')' END AS label
FROM texts
"""

EDITION_LIST_COLUMNS = [("edition_id", "edition_ids"), ("edition_title", "edition_titles"),
                        ("edition_publication_year", "edition_years"), ("edition_editor", "edition_editors"),
                        ("edition_language", "edition_languages"), ("edition_isbn", "edition_isbns"),
                        ("edition_isbn13", "edition_isbn13s")]


def texts_with_editions(texts: DataFrame, editions: DataFrame) -> DataFrame:
    """Every text with its editions' attributes as '|'-joined lists in edition_id order.

    Duplicates are kept and nulls skipped, so the lists need not line up.
    """
    e = editions.select("text_id", F.struct(*[F.col(c).cast("string").alias(c)
                                              for c, _ in EDITION_LIST_COLUMNS]).alias("e"),
                        F.col("edition_id").alias("__order"))
    grouped = e.groupBy("text_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("__order"), F.col("e")))).alias("__eds"))
    lists = [F.when(F.size(F.filter(F.col("__eds").getField("e").getField(c), lambda x: x.isNotNull())) > 0,
                    F.array_join(F.col("__eds").getField("e").getField(c), "|")).alias(out)
             for c, out in EDITION_LIST_COLUMNS]
    per_text = grouped.select("text_id", *lists)
    return texts.select("text_id").join(per_text, "text_id", "left")


TEXTS_WITH_EDITIONS_SQL = """
SELECT text_id, CAST(text_id AS VARCHAR) AS edition_ids, text_title AS edition_titles,
       CAST(text_original_publication_year AS VARCHAR) AS edition_years,
       text_original_publication_publisher AS edition_editors, text_language AS edition_languages,
       CAST(NULL AS VARCHAR) AS edition_isbns, CAST(NULL AS VARCHAR) AS edition_isbn13s
FROM texts
"""


# --- jobs --------------------------------------------------------------------

def run_author_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_labels(Catalog(spark, data_dir).authors)


def run_text_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_labels(Catalog(spark, data_dir).texts, "full")


def run_labelled_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_authors(Catalog(spark, data_dir).authors)


def run_labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_texts(Catalog(spark, data_dir).texts)


def run_split_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return split_dates(c.wikiauthors, c.wikitexts)


def run_entity_id_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return entity_id_forms(c.authors, c.texts)


def run_ui_label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ui_label_dictionary(ui_labels_from_wikilabels(Catalog(spark, data_dir).wikilabels), "en")


def run_author_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return author_detail(c.authors, c.interactions, 0)


def run_text_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return text_detail(c.texts, c.interactions, 0)


def run_texts_of_author(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return texts_of_author(c.texts, c.authors, c.interactions, 0, "exact")


def run_texts_for_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return texts_for_authors(Catalog(spark, data_dir).texts, None, "exact")


def run_author_text_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return author_text_labels(Catalog(spark, data_dir).texts, None, "exact")


def run_recent_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return recent_additions(c.authors, c.texts, 5)


def run_edition_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return edition_labels(editions_from_texts(Catalog(spark, data_dir).texts))


def run_texts_with_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Catalog(spark, data_dir).texts
    return texts_with_editions(t, editions_from_texts(t))
