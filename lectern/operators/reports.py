"""Catalogue reports: ranked author lists, coverage and statistics.

Texts refer to authors through the stored ``author_id`` string, read whole
(``exact``), so co-authored texts count for nobody in these reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.dates import utc_date

from lectern.functions.labels import author_label, author_label_sql, floruit_short
from lectern.functions.sets import string_set
from lectern.functions.text import contains_ci
from lectern.operators.linking import linked_pairs
from lectern.operators.ordering import global_positions
from lectern.sources.tables import Catalog

SCHOOL_INSPECTOR = "school inspector"


def _eligible_authors(authors: DataFrame, country: str) -> DataFrame:
    keep = ~contains_ci("author_positions", SCHOOL_INSPECTOR)
    if country != "All":
        keep = keep & contains_ci("author_nationality", country)
    return authors.filter(keep)


def authors_by_text_count(authors: DataFrame, texts: DataFrame, country: str = "All",
                          language: str = "All") -> DataFrame:
    """Authors of a country ranked by their number of texts in a language.

    ``All`` as country drops the nationality test; ``All`` as language matches
    every text with a language. A text without a language counts when the
    author's name language equals ``language``. Authors whose positions mention
    a school inspector, or are unknown, are left out.
    """
    lang = "" if language == "All" else language
    a = _eligible_authors(authors, country).select(
        "author_id", "author_name_language", F.col("author_id").cast("string").alias("link_key"))
    # One row per (author id string, language) before the join: a hot author adds
    # at most one row per language. A text has one language, so the per-group
    # distinct counts add up to the author's distinct count.
    per_key = texts.filter(F.col("author_id").isNotNull()).groupBy(
        F.col("author_id").alias("link_key"), "text_language").agg(F.countDistinct("text_id").alias("n"))
    counted = per_key.join(a, "link_key").filter(
        contains_ci("text_language", lang)
        | (F.col("text_language").isNull() & (F.col("author_name_language") == F.lit(lang))))
    counts = counted.groupBy("author_id").agg(F.sum("n").cast("long").alias("texts"))
    out = counts.join(authors, "author_id").select(
        "author_id",
        F.col("author_nationality").alias("nationality"),
        F.col("author_name_language").alias("language"),
        "author_q", "author_birth_year", "author_death_year", "author_positions",
        floruit_short("author_floruit").alias("floruit"),
        author_label().alias("label"),
        "texts")
    return global_positions(out, [F.col("texts").desc(), F.col("author_id").asc()], "rank")


AUTHORS_BY_TEXT_COUNT_SQL = author_label_sql("a.", """
WITH a AS (
  SELECT * FROM authors WHERE NOT (lower(author_positions) LIKE '%school inspector%')
), c AS (
  SELECT a.author_id, count(DISTINCT t.text_id) AS texts
  FROM a JOIN texts t ON t.author_id = CAST(a.author_id AS VARCHAR)
  WHERE lower(t.text_language) LIKE '%%' OR (t.text_language IS NULL AND a.author_name_language = '')
  GROUP BY a.author_id
)
SELECT a.author_id, a.author_nationality AS nationality, a.author_name_language AS language,
       a.author_q, a.author_birth_year, a.author_death_year, a.author_positions,
       CASE WHEN left(a.author_floruit, 1) = '-' THEN left(a.author_floruit, 5)
            ELSE left(a.author_floruit, 4) END AS floruit,
       {label} AS label,
       c.texts,
       row_number() OVER (ORDER BY c.texts DESC, a.author_id) AS rank
FROM c JOIN authors a USING (author_id)
""")


def authors_without_texts(authors: DataFrame, texts: DataFrame, country: str = "All") -> DataFrame:
    """Authors of a country (school inspectors excluded) that no text refers to."""
    a = _eligible_authors(authors, country)
    linked = texts.select(F.col("author_id").alias("link_key")).filter(F.col("link_key").isNotNull())
    keyed = a.withColumn("link_key", F.col("author_id").cast("string"))
    return keyed.join(linked, "link_key", "left_anti").select(
        "author_id", author_label().alias("label"), F.col("author_nationality").alias("nationality"),
        "author_positions", "author_q")


AUTHORS_WITHOUT_TEXTS_SQL = author_label_sql("a.", """
SELECT a.author_id, {label} AS label, a.author_nationality AS nationality, a.author_positions, a.author_q
FROM authors a
WHERE NOT (lower(a.author_positions) LIKE '%school inspector%')
  AND NOT EXISTS (SELECT 1 FROM texts t WHERE t.author_id = CAST(a.author_id AS VARCHAR))
""")


def author_bookcount(authors: DataFrame, texts: DataFrame) -> DataFrame:
    """(author_id, book_cnt): texts per author under the whole-string reading.

    Texts are counted per stored ``author_id`` string before the join, so the
    join sees one row per distinct string and a hot author costs nothing extra.
    """
    per_key = (texts.filter(F.col("author_id").isNotNull())
               .groupBy(F.col("author_id").alias("link_key")).agg(F.count(F.lit(1)).alias("book_cnt")))
    a = authors.select("author_id").distinct().withColumn("link_key", F.col("author_id").cast("string"))
    return a.join(per_key, "link_key").select("author_id", "book_cnt")


AUTHOR_BOOKCOUNT_SQL = """
SELECT a.author_id, count(*) AS book_cnt
FROM (SELECT DISTINCT author_id FROM authors) a JOIN texts t ON t.author_id = CAST(a.author_id AS VARCHAR)
GROUP BY a.author_id
"""


def author_text_coverage(authors: DataFrame, texts: DataFrame) -> DataFrame:
    """For authors with a nationality: linked texts and those with an entity id."""
    a = authors.filter(F.col("author_nationality").isNotNull())
    per_key = texts.filter(F.col("author_id").isNotNull()).groupBy(F.col("author_id").alias("link_key")).agg(
        F.countDistinct("text_id").alias("texts"),
        F.countDistinct(F.when(F.col("text_q").isNotNull(), F.col("text_id"))).alias("texts_wiki"))
    counts = per_key.join(_authors_by_key(a, "author_id"), "link_key").drop("link_key")
    out = (a.select("author_id", author_label().alias("label"))
           .join(counts, "author_id", "left")
           .fillna(0, ["texts", "texts_wiki"]))
    return global_positions(out, [F.col("texts_wiki").desc(), F.col("author_id").asc()], "rank")


AUTHOR_TEXT_COVERAGE_SQL = author_label_sql("a.", """
WITH c AS (
  SELECT a.author_id, count(DISTINCT t.text_id) AS texts,
         count(DISTINCT CASE WHEN t.text_q IS NOT NULL THEN t.text_id END) AS texts_wiki
  FROM authors a JOIN texts t ON t.author_id = CAST(a.author_id AS VARCHAR)
  WHERE a.author_nationality IS NOT NULL GROUP BY a.author_id)
SELECT a.author_id, {label} AS label, coalesce(c.texts, 0) AS texts, coalesce(c.texts_wiki, 0) AS texts_wiki,
       row_number() OVER (ORDER BY coalesce(c.texts_wiki, 0) DESC, a.author_id) AS rank
FROM authors a LEFT JOIN c USING (author_id) WHERE a.author_nationality IS NOT NULL
""")


def _texts_per_key(texts: DataFrame) -> DataFrame:
    """(link_key, n): texts per stored author_id string, counted before any join."""
    return texts.filter(F.col("author_id").isNotNull()).groupBy(F.col("author_id").alias("link_key")) \
        .agg(F.count(F.lit(1)).alias("n"))


def _authors_by_key(authors: DataFrame, *cols: str) -> DataFrame:
    return authors.select(F.col("author_id").cast("string").alias("link_key"), *cols)


def texts_by_nationality(texts: DataFrame, authors: DataFrame) -> DataFrame:
    """Texts per trimmed nationality piece of their author."""
    per_author = _texts_per_key(texts).join(_authors_by_key(authors, "author_nationality"), "link_key")
    pieces = per_author.select("n", F.explode(F.split("author_nationality", ",")).alias("p")) \
        .select("n", F.trim("p").alias("nationality")).filter(F.col("nationality") != "")
    return pieces.groupBy("nationality").agg(F.sum("n").cast("long").alias("texts"))


TEXTS_BY_NATIONALITY_SQL = """
SELECT trim(p) AS nationality, count(*) AS texts
FROM (SELECT unnest(string_split(a.author_nationality, ',')) AS p
      FROM texts t JOIN authors a ON t.author_id = CAST(a.author_id AS VARCHAR)
      WHERE a.author_nationality IS NOT NULL)
WHERE trim(p) <> '' GROUP BY 1
"""


def texts_by_century(texts: DataFrame, authors: DataFrame) -> DataFrame:
    """Texts per century of the author's life (birth year, else death year).

    Integer division truncates toward zero: 1900 is century 20, -450 is -3, -50 is 1.
    """
    per_author = _texts_per_key(texts).join(
        _authors_by_key(authors, "author_birth_year", "author_death_year"), "link_key")
    y = F.coalesce("author_birth_year", "author_death_year")
    century = ((y - y % 100) / 100 + 1).cast("int")
    return per_author.groupBy(F.when(y.isNotNull(), century).alias("century")) \
        .agg(F.sum("n").cast("long").alias("texts"))


TEXTS_BY_CENTURY_SQL = """
SELECT CAST(trunc(coalesce(a.author_birth_year, a.author_death_year) / 100) + 1 AS INTEGER) AS century,
       count(*) AS texts
FROM texts t JOIN authors a ON t.author_id = CAST(a.author_id AS VARCHAR)
GROUP BY 1
"""


def undated_authors(texts: DataFrame, authors: DataFrame) -> DataFrame:
    """Distinct (name, floruit) of authors with a text but no birth or death year."""
    keys = texts.select(F.col("author_id").alias("link_key")).filter(F.col("link_key").isNotNull())
    a = (authors.filter(F.col("author_birth_year").isNull() & F.col("author_death_year").isNull())
         .withColumn("link_key", F.col("author_id").cast("string")))
    return a.join(keys, "link_key", "left_semi").select("author_name", "author_floruit").distinct()


UNDATED_AUTHORS_SQL = """
SELECT DISTINCT a.author_name, a.author_floruit FROM authors a
WHERE a.author_birth_year IS NULL AND a.author_death_year IS NULL
  AND EXISTS (SELECT 1 FROM texts t WHERE t.author_id = CAST(a.author_id AS VARCHAR))
"""


def texts_missing_author(texts: DataFrame) -> DataFrame:
    """Texts whose author_id is null (dangling ids are not reported)."""
    return texts.filter(F.col("author_id").isNull()).select("text_id", "text_title", "text_author")


TEXTS_MISSING_AUTHOR_SQL = "SELECT text_id, text_title, text_author FROM texts WHERE author_id IS NULL"


def authors_by_birth_country(authors: DataFrame) -> DataFrame:
    """Authors per birth country, falling back to death country; null is a group."""
    return authors.groupBy(F.coalesce("author_birth_country", "author_death_country").alias("country")) \
        .agg(F.count(F.lit(1)).alias("authors"))


AUTHORS_BY_BIRTH_COUNTRY_SQL = """
SELECT coalesce(author_birth_country, author_death_country) AS country, count(*) AS authors
FROM authors GROUP BY 1
"""


def staged_country_sets(wikiauthors: DataFrame) -> DataFrame:
    """(author, country): the country set of each staged author entity."""
    return wikiauthors.filter(F.col("country").isNotNull()).groupBy("author") \
        .agg(string_set("country").alias("country"))


def authors_by_citizenship(authors: DataFrame, wikiauthors: DataFrame) -> DataFrame:
    """Catalogued authors per (unsplit) staged country set; null is a group."""
    sets = staged_country_sets(wikiauthors).withColumnRenamed("author", "author_q")
    per_q = authors.groupBy("author_q").agg(F.count(F.lit(1)).alias("n"))
    return per_q.join(sets, "author_q", "left").groupBy("country").agg(F.sum("n").cast("long").alias("authors"))


_COUNTRY_SETS_SQL = """(SELECT author, string_agg(DISTINCT country, ', ' ORDER BY country) AS country
   FROM wikiauthors WHERE country IS NOT NULL GROUP BY author)"""

AUTHORS_BY_CITIZENSHIP_SQL = f"""
SELECT s.country, count(*) AS authors
FROM authors a LEFT JOIN {_COUNTRY_SETS_SQL} s ON s.author = a.author_q
GROUP BY 1
"""


def texts_by_author_country(texts: DataFrame, wikiauthors: DataFrame) -> DataFrame:
    """Catalogued texts per staged country set of their author entity."""
    sets = staged_country_sets(wikiauthors).withColumnRenamed("author", "text_author_q")
    per_q = texts.groupBy("text_author_q").agg(F.count(F.lit(1)).alias("n"))
    return per_q.join(sets, "text_author_q", "left").groupBy("country").agg(F.sum("n").cast("long").alias("texts"))


TEXTS_BY_AUTHOR_COUNTRY_SQL = f"""
SELECT s.country, count(*) AS texts
FROM texts t LEFT JOIN {_COUNTRY_SETS_SQL} s ON s.author = t.text_author_q
GROUP BY 1
"""


def texts_without_country(texts: DataFrame, wikiauthors: DataFrame) -> DataFrame:
    """Texts whose author entity is not staged with a country."""
    staged = wikiauthors.filter(F.col("country").isNotNull()) \
        .select(F.col("author").alias("text_author_q")).distinct()
    return texts.join(staged, "text_author_q", "left_anti") \
        .select("text_id", "text_title", "text_author_q")


TEXTS_WITHOUT_COUNTRY_SQL = """
SELECT text_id, text_title, text_author_q FROM texts t
WHERE NOT EXISTS (SELECT 1 FROM wikiauthors w WHERE w.author = t.text_author_q AND w.country IS NOT NULL)
"""


def _catalogued_books(wikitexts: DataFrame, texts: DataFrame) -> DataFrame:
    keys = texts.select(F.col("text_q").alias("book")).filter(F.col("book").isNotNull()).distinct()
    return wikitexts.select("book", "author").join(keys, "book", "left_semi").distinct()


def books_by_language(wikitexts: DataFrame, wikiauthors: DataFrame, texts: DataFrame) -> DataFrame:
    """Distinct catalogued books per language of their staged authors.

    Both sides are reduced to distinct keys before the join, so repeated
    extract rows do not multiply it.
    """
    books = _catalogued_books(wikitexts, texts)
    langs = wikiauthors.filter(F.col("languages").isNotNull()) \
        .select("author", F.col("languages").alias("language")).distinct()
    return books.join(langs, "author").groupBy("language").agg(
        F.countDistinct("book").alias("books")) \
        .withColumn("fragment", F.concat(F.lit(',"'), F.col("language"), F.lit('"')))


BOOKS_BY_LANGUAGE_SQL = """
SELECT w.languages AS language, count(DISTINCT b.book) AS books, ',"' || w.languages || '"' AS fragment
FROM wikitexts b JOIN wikiauthors w ON w.author = b.author
WHERE w.languages IS NOT NULL AND b.book IN (SELECT text_q FROM texts WHERE text_q IS NOT NULL)
GROUP BY w.languages
"""


def books_by_country(wikitexts: DataFrame, wikiauthors: DataFrame, texts: DataFrame) -> DataFrame:
    """Distinct catalogued books per citizenship country id of their staged authors."""
    books = _catalogued_books(wikitexts, texts)
    countries = wikiauthors.filter(F.col("countryQ").isNotNull()).groupBy("author", "countryQ") \
        .agg(F.max("country").alias("country"))
    joined = books.join(countries, "author")
    return joined.groupBy("countryQ").agg(F.max("country").alias("country"),
                                          F.countDistinct("book").alias("books"))


BOOKS_BY_COUNTRY_SQL = """
SELECT w.countryQ, max(w.country) AS country, count(DISTINCT b.book) AS books
FROM wikitexts b JOIN wikiauthors w ON w.author = b.author
WHERE w.countryQ IS NOT NULL AND b.book IN (SELECT text_q FROM texts WHERE text_q IS NOT NULL)
GROUP BY w.countryQ
"""


def staged_author_text_counts(wikiauthors: DataFrame, authors: DataFrame, texts: DataFrame) -> DataFrame:
    """Texts per staged author entity that is also catalogued (0 allowed)."""
    staged = wikiauthors.select(F.col("author").alias("author_q")).distinct()
    a = authors.select("author_id", "author_q").join(staged, "author_q") \
        .withColumnRenamed("author_q", "author")
    counts = author_bookcount(authors, texts)
    return a.join(counts, "author_id", "left").select(
        "author", "author_id", F.coalesce("book_cnt", F.lit(0)).cast("long").alias("texts"))


STAGED_AUTHOR_TEXT_COUNTS_SQL = """
SELECT a.author_q AS author, a.author_id,
       (SELECT count(*) FROM texts t WHERE t.author_id = CAST(a.author_id AS VARCHAR)) AS texts
FROM authors a WHERE a.author_q IN (SELECT author FROM wikiauthors)
"""


def load_audit(authors: DataFrame, texts: DataFrame, wikiauthors: DataFrame,
               wikitexts: DataFrame, day: str) -> DataFrame:
    """Highest id against row count, and rows added on ``day`` that are staged."""
    staged_a = wikiauthors.select(F.col("author").alias("author_q"), F.lit(True).alias("__staged")).distinct()
    staged_t = wikitexts.select(F.col("book").alias("text_q"), F.lit(True).alias("__staged")).distinct()
    day_lit = F.lit(day).cast("date")

    def audit(df: DataFrame, name: str, id_col: str, q_col: str, added: str, staged: DataFrame) -> DataFrame:
        flagged = df.select(id_col, q_col, added).join(staged, q_col, "left")
        on_day = (utc_date(added) == day_lit) & F.coalesce(F.col("__staged"), F.lit(False))
        return flagged.agg(F.max(id_col).alias("max_id"), F.count(F.lit(1)).alias("row_count"),
                           F.count_if(on_day).alias("added_on_day")) \
            .select(F.lit(name).alias("table_name"), "max_id", "row_count", "added_on_day")
    return audit(authors, "authors", "author_id", "author_q", "author_added_date", staged_a).unionByName(
        audit(texts, "texts", "text_id", "text_q", "text_added_date", staged_t))


LOAD_AUDIT_SQL = """
SELECT 'authors' AS table_name, (SELECT max(author_id) FROM authors) AS max_id,
       (SELECT count(*) FROM authors) AS row_count,
       (SELECT count(*) FROM authors WHERE CAST(author_added_date AT TIME ZONE 'UTC' AS DATE) = DATE '{day}'
          AND author_q IN (SELECT author FROM wikiauthors)) AS added_on_day
UNION ALL
SELECT 'texts', (SELECT max(text_id) FROM texts), (SELECT count(*) FROM texts),
       (SELECT count(*) FROM texts WHERE CAST(text_added_date AT TIME ZONE 'UTC' AS DATE) = DATE '{day}'
          AND text_q IN (SELECT book FROM wikitexts))
"""


def language_mismatches(texts: DataFrame, authors: DataFrame) -> DataFrame:
    """Linked pairs whose text language is not inside the author's language string."""
    pairs = linked_pairs(texts, authors, "exact", ["text_id", "text_language"],
                         ["author_id", "author_name_language"])
    return pairs.filter(F.col("text_language").isNotNull() & F.col("author_name_language").isNotNull()
                        & ~F.col("author_name_language").contains(F.col("text_language"))) \
        .select("text_id", "author_id", "text_language", "author_name_language")


LANGUAGE_MISMATCHES_SQL = """
SELECT t.text_id, a.author_id, t.text_language, a.author_name_language
FROM texts t JOIN authors a ON t.author_id = CAST(a.author_id AS VARCHAR)
WHERE t.text_language IS NOT NULL AND a.author_name_language IS NOT NULL
  AND NOT contains(a.author_name_language, t.text_language)
"""


# --- jobs over a data folder -------------------------------------------------

def run_authors_by_text_count(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return authors_by_text_count(c.authors, c.texts, "All", "All")


def run_authors_without_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return authors_without_texts(c.authors, c.texts, "All")


def run_author_text_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return author_text_coverage(c.authors, c.texts)


def run_texts_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return texts_by_nationality(c.texts, c.authors)


def run_texts_by_century(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return texts_by_century(c.texts, c.authors)


def run_undated_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return undated_authors(c.texts, c.authors)


def run_texts_missing_author(spark: SparkSession, data_dir: str) -> DataFrame:
    return texts_missing_author(Catalog(spark, data_dir).texts)


def run_authors_by_birth_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return authors_by_birth_country(Catalog(spark, data_dir).authors)


def run_authors_by_citizenship(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return authors_by_citizenship(c.authors, c.wikiauthors)


def run_texts_by_author_country(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return texts_by_author_country(c.texts, c.wikiauthors)


def run_texts_without_country(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return texts_without_country(c.texts, c.wikiauthors)


def run_books_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return books_by_language(c.wikitexts, c.wikiauthors, c.texts)


def run_books_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return books_by_country(c.wikitexts, c.wikiauthors, c.texts)


def run_staged_author_text_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return staged_author_text_counts(c.wikiauthors, c.authors, c.texts)


# Default audit day for the load check.
LOAD_AUDIT_DAY = "2024-01-15"


def run_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return load_audit(c.authors, c.texts, c.wikiauthors, c.wikitexts, LOAD_AUDIT_DAY)


def run_language_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return language_mismatches(c.texts, c.authors)
