"""Collapse the raw knowledge-graph extracts to one record per entity.

The extracts hold one row per query solution, so an entity has many rows
that multiply its occupations, languages and countries. Every rollup is a
single ``groupBy`` whose aggregates (min, max, sets) combine partially on the
map side, so a prolific author does not send its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.dates import date_parts, is_junk_date
from lectern.functions.sets import string_set
from lectern.sources.tables import Catalog

# Work types of the book extract, by label:
#   Q900000004000 literary work, Q900000004001 poem, Q900000004002 novel,
#   Q900000004003 play, Q900000004004 essay, Q900000004005 short story,
#   Q900000004006 collection, Q900000004007 epic poem, Q900000004008 translation,
#   Q900000004009 letter, Q900000004010 scholarly work, Q900000004011 periodical,
#   Q900000004012 sermon, Q900000004013 memoir.
# Types kept out of the catalogue under the "deny" profile: non-literary publications.
DENY_TYPES = [
    "http://kg.example.net/entity/Q900000004010",
    "http://kg.example.net/entity/Q900000004011",
]
# Types admitted under the "allow" profile: literary works.
ALLOW_TYPES = [
    "http://kg.example.net/entity/Q900000004000",
    "http://kg.example.net/entity/Q900000004001",
    "http://kg.example.net/entity/Q900000004002",
    "http://kg.example.net/entity/Q900000004003",
    "http://kg.example.net/entity/Q900000004004",
    "http://kg.example.net/entity/Q900000004005",
    "http://kg.example.net/entity/Q900000004006",
    "http://kg.example.net/entity/Q900000004007",
    "http://kg.example.net/entity/Q900000004012",
    "http://kg.example.net/entity/Q900000004013",
]
PROFILE_TYPES = {"deny": DENY_TYPES, "allow": ALLOW_TYPES}
# Latest publication year a consolidated book may have, per profile.
PROFILE_MAX_YEAR = {"deny": 2015, "allow": 2000}

CONSOLIDATED_AUTHOR_COLUMNS = [
    "author", "author_name", "birthdate", "birth_year", "birth_month", "birth_day", "deathdate",
    "death_year", "death_month", "death_day", "floruit", "birthplace", "birthplace_label", "birth_country",
    "deathplace", "deathplace_label", "death_country", "countryQ", "occupations", "countries", "languages"]


def consolidate_authors(wikiauthors: DataFrame, require_date: bool = False) -> DataFrame:
    """One record per author entity from the rows that name a country.

    Dates take the binary minimum of their strings and are then split into
    parts; names, places and the country id take binary maxima; occupations,
    countries and languages become sets.
    """
    rows = wikiauthors.filter(F.col("country").isNotNull())
    if require_date:
        rows = rows.filter(F.col("birthdate").isNotNull() | F.col("floruit").isNotNull())
    g = rows.groupBy("author").agg(
        F.max("authorLabel").alias("author_name"),
        F.min("birthdate").alias("birthdate"), F.min("deathdate").alias("deathdate"),
        F.min("floruit").alias("floruit"),
        F.max("birthplace").alias("birthplace"), F.max("birthplaceLabel").alias("birthplace_label"),
        F.max("birthplacecountry").alias("birth_country"), F.max("deathplace").alias("deathplace"),
        F.max("deathplaceLabel").alias("deathplace_label"), F.max("deathplacecountry").alias("death_country"),
        F.max("countryQ").alias("countryQ"),
        string_set("occupations").alias("occupations"), string_set("country").alias("countries"),
        string_set("languages").alias("languages"))
    by, bm, bd = date_parts("birthdate")
    dy, dm, dd = date_parts("deathdate")
    g = g.select("*", by.alias("birth_year"), bm.alias("birth_month"), bd.alias("birth_day"),
                 dy.alias("death_year"), dm.alias("death_month"), dd.alias("death_day"))
    return g.select(*CONSOLIDATED_AUTHOR_COLUMNS)


def _set_sql(col: str, sep: str = ", ") -> str:
    return f"string_agg(DISTINCT {col}, '{sep}' ORDER BY {col})"


def _parts_sql(v: str, prefix: str) -> str:
    from lectern.operators.catalogue import _date_sql
    return (_date_sql(v).replace(" AS year", f" AS {prefix}_year").replace(" AS month", f" AS {prefix}_month")
            .replace(" AS day", f" AS {prefix}_day"))


CONSOLIDATE_AUTHORS_SQL = f"""
WITH g AS (
  SELECT author, max(authorLabel) AS author_name, min(birthdate) AS birthdate, min(deathdate) AS deathdate,
    min(floruit) AS floruit, max(birthplace) AS birthplace, max(birthplaceLabel) AS birthplace_label,
    max(birthplacecountry) AS birth_country, max(deathplace) AS deathplace, max(deathplaceLabel) AS deathplace_label,
    max(deathplacecountry) AS death_country, max(countryQ) AS countryQ, {_set_sql('occupations')} AS occupations,
    {_set_sql('country')} AS countries, {_set_sql('languages')} AS languages
  FROM wikiauthors WHERE country IS NOT NULL GROUP BY author)
SELECT author, author_name, birthdate, {_parts_sql('birthdate', 'birth')}, deathdate, {_parts_sql('deathdate', 'death')},
  floruit, birthplace, birthplace_label, birth_country, deathplace, deathplace_label, death_country, countryQ,
  occupations, countries, languages FROM g
"""


def consolidate_texts(wikitexts: DataFrame, wikiauthors: DataFrame, profile: str = "deny",
                      types: list[str] | None = None, consolidated_authors: DataFrame | None = None) -> DataFrame:
    """One record per (book, bookLabel) kept by the type profile and the year limit.

    A junk date takes the death year of the row's author; only those rows are
    joined to the consolidated authors, so the other rows are not shuffled
    for the lookup. ``consolidated_authors`` may pass an already stored
    ``consolidate_authors`` result.
    """
    types = list(PROFILE_TYPES[profile] if types is None else types)
    if profile == "deny":
        rows = wikitexts.filter(F.col("type").isNotNull() & ~F.col("type").isin(types))
    elif profile == "allow":
        rows = wikitexts.filter(F.col("type").isin(types) & F.col("bookLabel").isNotNull())
    else:
        raise ValueError(f"unknown profile {profile!r}")
    junk = F.coalesce(is_junk_date(F.col("date")), F.lit(False))
    y, m, d = date_parts("date")
    plain = rows.filter(~junk).select("*", y.alias("__y"), m.alias("__m"), d.alias("__d"))
    cons = consolidate_authors(wikiauthors) if consolidated_authors is None else consolidated_authors
    deaths = cons.select("author", F.col("death_year").alias("__y"))
    junked = rows.filter(junk).join(deaths, "author", "left") \
        .select(*rows.columns, "__y", F.lit(None).cast("int").alias("__m"), F.lit(None).cast("int").alias("__d"))
    parts = plain.unionByName(junked)
    g = parts.groupBy("book", "bookLabel").agg(
        string_set("author").alias("authors"), string_set("title", "|").alias("titles"),
        string_set("language").alias("languages"),
        F.array_join(F.array_sort(F.array_union(F.collect_set("country"), F.collect_set("origincountry"))),
                     ", ").alias("__countries"),
        string_set("typeLabel").alias("types"), F.max("date").alias("date"),
        F.max("__y").alias("year"), F.max("__m").alias("month"), F.max("__d").alias("day"))
    g = g.withColumn("countries", F.when(F.col("__countries") != "", F.col("__countries"))).drop("__countries")
    g = g.filter(F.col("year").isNull() | (F.col("year") <= PROFILE_MAX_YEAR[profile]))
    return g.select("book", "bookLabel", "authors", "titles", "languages", "countries", "types", "date",
                    "year", "month", "day")


def consolidate_texts_sql(profile: str = "deny") -> str:
    types = ", ".join(f"'{t}'" for t in PROFILE_TYPES[profile])
    keep = (f"type IS NOT NULL AND type NOT IN ({types})" if profile == "deny"
            else f"type IN ({types}) AND bookLabel IS NOT NULL")
    from lectern.operators.catalogue import _date_sql
    return f"""
WITH deaths AS (
  SELECT author, {_parts_sql('min(deathdate)', 'death')} FROM wikiauthors WHERE country IS NOT NULL GROUP BY author),
r AS (SELECT w.*, {_date_sql('w.date')},
        (w.date LIKE 'http%' OR contains(w.date, '2SPA') OR regexp_matches(w.date, '^\\p{{L}}')) AS junk
      FROM wikitexts w WHERE {keep}),
p AS (SELECT r.*, CASE WHEN junk THEN d.death_year ELSE r.year END AS y,
        CASE WHEN junk THEN NULL ELSE r.month END AS m, CASE WHEN junk THEN NULL ELSE r.day END AS dd
      FROM r LEFT JOIN deaths d ON d.author = r.author),
c AS (SELECT book, bookLabel, country AS c FROM p UNION SELECT book, bookLabel, origincountry FROM p)
SELECT g.book, g.bookLabel, authors, titles, languages, cc.countries, types, date, year, month, day FROM (
  SELECT book, bookLabel, {_set_sql('author')} AS authors, {_set_sql('title', '|')} AS titles,
    {_set_sql('language')} AS languages, {_set_sql('typeLabel')} AS types, max(date) AS date,
    max(y) AS year, max(m) AS month, max(dd) AS day
  FROM p GROUP BY book, bookLabel) g
LEFT JOIN (SELECT book, bookLabel, {_set_sql('c')} AS countries FROM c GROUP BY book, bookLabel) cc
  ON cc.book = g.book AND cc.bookLabel IS NOT DISTINCT FROM g.bookLabel
WHERE year IS NULL OR year <= {PROFILE_MAX_YEAR[profile]}
"""


def consolidate_labelled_authors(wikiauthors: DataFrame) -> DataFrame:
    """Older consolidation: split each row's dates first, then maximise each part.

    Signs are kept, so a BC year stays negative. Dates are rebuilt as
    ``year-month-day`` without padding, leaving out missing parts.
    """
    by, bm, bd = date_parts("birthdate")
    dy, dm, dd = date_parts("deathdate")
    fy, _, _ = date_parts("floruit")
    rows = wikiauthors.select("author", "authorLabel", "birthplaceLabel", "deathplaceLabel", "country",
                              "occupations", by.alias("by"), bm.alias("bm"), bd.alias("bd"),
                              dy.alias("dy"), dm.alias("dm"), dd.alias("dd"), fy.alias("fy"))
    g = rows.groupBy("author").agg(
        F.max("authorLabel").alias("author_name"), F.max("by").alias("birth_year"),
        F.max("bm").alias("birth_month"), F.max("bd").alias("birth_day"), F.max("dy").alias("death_year"),
        F.max("dm").alias("death_month"), F.max("dd").alias("death_day"), F.max("fy").alias("floruit_year"),
        F.max("birthplaceLabel").alias("birthplace_label"), F.max("deathplaceLabel").alias("deathplace_label"),
        F.max("country").alias("country"), string_set("occupations").alias("occupations"))

    def rebuilt(y, m, d):
        return F.when(F.col(y).isNotNull(), F.concat_ws("-", F.col(y).cast("string"), F.col(m).cast("string"),
                                                         F.col(d).cast("string")))
    return g.select("author", "author_name", "birth_year", "birth_month", "birth_day",
                    rebuilt("birth_year", "birth_month", "birth_day").alias("birth_date"),
                    "death_year", "death_month", "death_day",
                    rebuilt("death_year", "death_month", "death_day").alias("death_date"),
                    "floruit_year", "birthplace_label", "deathplace_label", "country", "occupations")


def _max_part_sql(v: str, which: str) -> str:
    from lectern.operators.catalogue import _date_sql
    expr = _date_sql(v)
    part = expr.split(" AS year, ")[0] if which == "year" else (
        expr.split(" AS year, ")[1].split(" AS month, ")[0] if which == "month"
        else expr.split(" AS month, ")[1].replace(" AS day", ""))
    return f"max({part})"


CONSOLIDATE_LABELLED_AUTHORS_SQL = f"""
WITH g AS (SELECT author, max(authorLabel) AS author_name,
  {_max_part_sql('birthdate', 'year')} AS birth_year, {_max_part_sql('birthdate', 'month')} AS birth_month,
  {_max_part_sql('birthdate', 'day')} AS birth_day, {_max_part_sql('deathdate', 'year')} AS death_year,
  {_max_part_sql('deathdate', 'month')} AS death_month, {_max_part_sql('deathdate', 'day')} AS death_day,
  {_max_part_sql('floruit', 'year')} AS floruit_year, max(birthplaceLabel) AS birthplace_label,
  max(deathplaceLabel) AS deathplace_label, max(country) AS country, {_set_sql('occupations')} AS occupations
  FROM wikiauthors GROUP BY author)
SELECT author, author_name, birth_year, birth_month, birth_day,
  CASE WHEN birth_year IS NOT NULL THEN concat_ws('-', birth_year, birth_month, birth_day) END AS birth_date,
  death_year, death_month, death_day,
  CASE WHEN death_year IS NOT NULL THEN concat_ws('-', death_year, death_month, death_day) END AS death_date,
  floruit_year, birthplace_label, deathplace_label, country, occupations FROM g
"""


def rollup_labels(wikilabels: DataFrame) -> DataFrame:
    """(element, labels): the set of an entity's labels in every language."""
    return wikilabels.filter(F.col("elementLabel").isNotNull()).groupBy("element") \
        .agg(string_set("elementLabel").alias("labels"))


LABEL_ROLLUP_SQL = f"""
SELECT element, {_set_sql('elementLabel')} AS labels FROM wikilabels
WHERE elementLabel IS NOT NULL GROUP BY element
"""


# --- jobs --------------------------------------------------------------------

def run_consolidate_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return consolidate_authors(Catalog(spark, data_dir).wikiauthors, False)


def run_consolidate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return consolidate_texts(c.wikitexts, c.wikiauthors, "deny")


def run_consolidate_labelled_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return consolidate_labelled_authors(Catalog(spark, data_dir).wikiauthors)
