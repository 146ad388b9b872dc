"""Catalogue curation: titles from labels, source links, the author dimension and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.entity import ENTITY_PREFIX, is_unknown
from lectern.functions.text import first_segment
from lectern.operators.ordering import global_positions
from lectern.sources.tables import Catalog

# Label language code of each catalogue language name.
LANGUAGE_CODES = {
    "Ancient Greek": "grc", "Baltoran": "bt", "Calmaric": "cm", "Dravonic": "dr", "English": "en",
    "Estrelian": "es", "French": "fr", "German": "de", "Kessani": "ks", "Latin": "la", "Lumerian": "lu",
    "Norvanian": "nv", "Ostrevian": "os",
}
# Language name of each site code, the inverse of the table above.
CODE_LANGUAGES = {code: name for name, code in LANGUAGE_CODES.items()}


def _lookup(mapping: dict[str, str]) -> Column:
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])


def drop_translations(texts: DataFrame) -> DataFrame:
    """Texts whose type is not exactly 'translation' (a null type stays)."""
    return texts.filter(~F.col("text_type").eqNullSafe("translation"))


DROP_TRANSLATIONS_SQL = "SELECT text_id, text_title FROM texts WHERE text_type IS DISTINCT FROM 'translation'"


def backfill_titles(texts: DataFrame, wikilabels: DataFrame, languages: list[str] | None = None) -> DataFrame:
    """Fill null titles from the entity's labels, the greatest English one first."""
    labels = wikilabels.filter(F.col("elementLabel").isNotNull() & F.col("lang").isNotNull())
    if languages is not None:
        labels = labels.filter(F.col("lang").isin(list(languages)))
    best = labels.groupBy(F.col("element").alias("__q")).agg(
        F.coalesce(F.max(F.when(F.col("lang") == "en", F.col("elementLabel"))), F.max("elementLabel"))
        .alias("__label"))
    need = texts.filter(F.col("text_title").isNull() & F.col("text_q").isNotNull()).select("text_q").distinct()
    best = best.join(need, best["__q"] == need["text_q"], "left_semi")
    j = texts.join(best, texts["text_q"] == best["__q"], "left")
    return j.select(*[F.coalesce("text_title", "__label").alias("text_title") if c == "text_title" else F.col(c)
                      for c in texts.columns])


BACKFILL_TITLES_SQL = """
SELECT t.text_id, coalesce(t.text_title, b.label) AS text_title FROM texts t
LEFT JOIN (SELECT element, coalesce(max(elementLabel) FILTER (WHERE lang = 'en'), max(elementLabel)) AS label
           FROM wikilabels WHERE elementLabel IS NOT NULL AND lang IS NOT NULL GROUP BY element) b
  ON b.element = t.text_q
"""


def backfill_titles_by_language(texts: DataFrame, authors: DataFrame, wikilabels: DataFrame,
                                codes: dict[str, str] | None = None, match: bool = True) -> DataFrame:
    """Fill null titles with a label in the text's first language, else the author's.

    ``match=False`` picks labels whose language differs instead.
    """
    codes = LANGUAGE_CODES if codes is None else codes
    lookup = _lookup(codes)
    need = texts.filter(F.col("text_title").isNull() & F.col("text_q").isNotNull())
    a = authors.select(F.col("author_id").cast("string").alias("__aid"),
                       lookup[first_segment("author_name_language")].alias("__l2"))
    keyed = need.join(a, need["author_id"] == a["__aid"], "left").select(
        "text_id", "text_q", lookup[first_segment("text_language")].alias("__l1"), "__l2")
    labels = wikilabels.filter(F.col("elementLabel").isNotNull()).select(
        F.col("element").alias("text_q"), F.col("lang").alias("__lang"), F.col("elementLabel").alias("__label"))
    cand = keyed.join(labels, "text_q")

    def hit(code: str) -> Column:
        return (F.col("__lang") == F.col(code)) if match else (F.col("__lang") != F.col(code))
    best = cand.groupBy("text_id").agg(
        F.coalesce(F.max(F.when(hit("__l1"), F.col("__label"))), F.max(F.when(hit("__l2"), F.col("__label"))))
        .alias("__label"))
    j = texts.join(best.withColumnRenamed("text_id", "__tid"), F.col("text_id") == F.col("__tid"), "left")
    return j.select(*[F.coalesce("text_title", "__label").alias("text_title") if c == "text_title" else F.col(c)
                      for c in texts.columns])


def _code_case_sql(col: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in LANGUAGE_CODES.items())
    return f"CASE {col} {whens} END"


# Missing titles filled from a label in the text's first language, else the author's.
BACKFILL_TITLES_BY_LANGUAGE_SQL = f"""
WITH k AS (SELECT t.text_id, t.text_q, {_code_case_sql("split_part(t.text_language, ', ', 1)")} AS l1,
             {_code_case_sql("split_part(a.author_name_language, ', ', 1)")} AS l2
           FROM texts t LEFT JOIN authors a ON t.author_id = CAST(a.author_id AS VARCHAR)
           WHERE t.text_title IS NULL AND t.text_q IS NOT NULL),
b AS (SELECT k.text_id, coalesce(max(w.elementLabel) FILTER (WHERE w.lang = k.l1),
                                 max(w.elementLabel) FILTER (WHERE w.lang = k.l2)) AS label
      FROM k JOIN wikilabels w ON w.element = k.text_q AND w.elementLabel IS NOT NULL GROUP BY k.text_id)
SELECT t.text_id, coalesce(t.text_title, b.label) AS text_title FROM texts t LEFT JOIN b USING (text_id)
"""


def unlabelled_entities(texts: DataFrame, wikilabels: DataFrame, prefix: str = ENTITY_PREFIX) -> DataFrame:
    """`` wd:Q… `` work list of catalogued text entities without any label row."""
    q = texts.filter(F.col("text_q").startswith(prefix)).select("text_q").distinct()
    labelled = wikilabels.select(F.col("element").alias("text_q"))
    return q.join(labelled, "text_q", "left_anti").select(
        F.concat(F.lit(" wd:"), F.substring("text_q", len(prefix) + 1, 1 << 30), F.lit(" ")).alias("item"))


UNLABELLED_ENTITIES_SQL = f"""
SELECT DISTINCT ' wd:' || substr(text_q, {len(ENTITY_PREFIX) + 1}) || ' ' AS item FROM texts
WHERE starts_with(text_q, '{ENTITY_PREFIX}') AND text_q NOT IN (SELECT element FROM wikilabels)
"""


def wikilinks_from_labels(wikilabels: DataFrame) -> DataFrame:
    """Stand-in site links (item, url) built from the label table: one source page per label."""
    return wikilabels.filter(F.col("element").isNotNull() & F.col("lang").isNotNull()
                             & F.col("elementLabel").isNotNull()).select(
        F.col("element").alias("item"),
        F.concat(F.lit("https://"), F.col("lang"), F.lit(".wikisource.example.net/wiki/"),
                 F.col("elementLabel")).alias("url")).distinct()


_WIKILINKS_SQL = """(SELECT DISTINCT element AS item,
  'https://' || lang || '.wikisource.example.net/wiki/' || elementLabel AS url FROM wikilabels
  WHERE element IS NOT NULL AND lang IS NOT NULL AND elementLabel IS NOT NULL)"""


def site_lang(url: Column) -> Column:
    """The lower-case letters right after ``https://``; null when the url does not start so."""
    return F.when(url.rlike("^https://[a-z]"), F.regexp_extract(url, "^https://([a-z]+)", 1))


def text_sources(wikilinks: DataFrame, texts: DataFrame, languages: dict[str, str] | None = None) -> DataFrame:
    """Source-site links of catalogued texts with the site language read from the url."""
    languages = CODE_LANGUAGES if languages is None else languages
    links = wikilinks.filter(F.col("url").contains("wikisource"))
    j = links.join(texts.select("text_id", F.col("text_q").alias("item")), "item")
    lang = site_lang(F.col("url"))
    return j.select("text_id", "url", lang.alias("lang"), _lookup(languages)[lang].alias("language"))


def author_links(wikilinks: DataFrame, authors: DataFrame, languages: dict[str, str] | None = None) -> DataFrame:
    """Links of catalogued authors (source pages and encyclopaedia articles) with site language."""
    languages = CODE_LANGUAGES if languages is None else languages
    articles = authors.filter(F.col("author_q").isNotNull() & F.col("author_wikipedia").isNotNull()) \
        .select(F.col("author_q").alias("item"), F.col("author_wikipedia").alias("url")).distinct()
    links = wikilinks.unionByName(articles)
    j = links.join(authors.select("author_id", F.col("author_q").alias("item")), "item")
    lang = site_lang(F.col("url"))
    return j.select("author_id", "url", lang.alias("lang"), _lookup(languages)[lang].alias("language"))


def _lang_case_sql(col: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in CODE_LANGUAGES.items())
    return f"CASE {col} {whens} END"


AUTHOR_LINKS_SQL = f"""
WITH l AS (SELECT item, url FROM {_WIKILINKS_SQL}
           UNION ALL SELECT DISTINCT author_q, author_wikipedia FROM authors
           WHERE author_q IS NOT NULL AND author_wikipedia IS NOT NULL)
SELECT a.author_id, l.url,
  CASE WHEN regexp_matches(l.url, '^https://[a-z]') THEN regexp_extract(l.url, '^https://([a-z]+)', 1) END AS lang,
  {_lang_case_sql("CASE WHEN regexp_matches(l.url, '^https://[a-z]') THEN regexp_extract(l.url, '^https://([a-z]+)', 1) END")} AS language
FROM l JOIN authors a ON a.author_q = l.item
"""


TEXT_SOURCES_SQL = f"""
SELECT t.text_id, l.url,
  CASE WHEN regexp_matches(l.url, '^https://[a-z]') THEN regexp_extract(l.url, '^https://([a-z]+)', 1) END AS lang,
  {_lang_case_sql("CASE WHEN regexp_matches(l.url, '^https://[a-z]') THEN regexp_extract(l.url, '^https://([a-z]+)', 1) END")} AS language
FROM {_WIKILINKS_SQL} l JOIN texts t ON t.text_q = l.item WHERE contains(l.url, 'wikisource')
"""


def source_urls(wikilinks: DataFrame, texts: DataFrame, lang: str = "fr") -> DataFrame:
    """Source links of one site language with the linked text's title and author, ranked."""
    links = wikilinks.filter(F.lower("url").contains("wikisource") & F.col("url").contains(lang + "."))
    j = links.join(texts.select(F.col("text_q").alias("item"), "text_title", "text_author"), "item", "left")
    out = j.select("text_title", "text_author", "url")
    return global_positions(out, [F.col("text_author").desc_nulls_first(), F.col("text_title").desc_nulls_first(),
                                  F.col("url").asc()], "rank")


SOURCE_URLS_SQL = f"""
SELECT t.text_title, t.text_author, l.url,
  row_number() OVER (ORDER BY t.text_author DESC NULLS FIRST, t.text_title DESC NULLS FIRST, l.url) AS rank
FROM {_WIKILINKS_SQL} l LEFT JOIN texts t ON t.text_q = l.item
WHERE contains(lower(l.url), 'wikisource') AND contains(l.url, 'fr.')
"""


def dimension_parts(authors: DataFrame, wikiauthors: DataFrame) -> dict[str, DataFrame]:
    """The distinct attribute tables of the author dimension, keyed by author entity id.

    ``birth`` keeps only rows with a birthplace and only catalogued authors,
    which decides the authors the dimension covers.
    """
    base = authors.select("author_id", F.col("author_q").alias("author"))
    birth = wikiauthors.select("author", F.col("birthplace").alias("pob"),
                               F.col("birthplacecountry").alias("sob")).distinct().filter(F.col("pob").isNotNull())
    covered = base.join(birth, "author")
    return {
        "birth": covered,
        "death": wikiauthors.select("author", "deathplace", "deathplacecountry").distinct(),
        "occupation": wikiauthors.select("author", F.col("occupations").alias("occupation")).distinct(),
        "gender": authors.select(F.col("author_q").alias("author"), F.col("author_gender").alias("gender")).distinct(),
        "language": wikiauthors.select("author", F.col("languages").alias("language")).distinct(),
    }


def author_dimension(authors: DataFrame, wikiauthors: DataFrame) -> DataFrame:
    """Authors with their birth, death, occupation, gender and language ids.

    One row per combination of an author's distinct attribute rows, so the
    rows multiply for authors with many attribute values. Each attribute's
    rows are gathered by author and the authors' births and deaths are dealt
    out to all tasks before the rest is multiplied, so no task makes all
    combinations of an author.
    """
    p = dimension_parts(authors, wikiauthors)
    out = p["birth"]
    for part in ("death", "occupation", "gender", "language"):
        columns = [c for c in p[part].columns if c != "author"]
        out = out.join(p[part].groupBy("author").agg(F.collect_list(F.struct(*columns)).alias(f"{part}s")), "author", "left")
    tasks = int(authors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = out.withColumn("death", F.explode_outer("deaths")).drop("deaths").repartition(tasks)
    for part in ("occupation", "gender", "language"):
        out = out.withColumn(part, F.explode_outer(f"{part}s")).drop(f"{part}s")
    return out.select("author_id", "author", "pob", "sob", "death.deathplace", "death.deathplacecountry",
                      "occupation.occupation", "gender.gender", "language.language")


# Dimension column and the attribute table it comes from, for the long form.
DIMENSION_ATTRIBUTES = [("pob", "birth"), ("sob", "birth"), ("deathplace", "death"),
                        ("deathplacecountry", "death"), ("occupation", "occupation"), ("gender", "gender"),
                        ("language", "language")]


def author_attributes(authors: DataFrame, wikiauthors: DataFrame) -> DataFrame:
    """The author dimension in long form: (author_id, author, attribute, value).

    One row per covered author and distinct non-null attribute value, so the
    size grows with the sum of the attribute counts instead of their product.
    The distinct values of every column of ``author_dimension`` for an author
    are exactly its rows here.
    """
    p = dimension_parts(authors, wikiauthors)
    ids = p["birth"].select("author_id", "author").distinct()
    out = None
    for col, part in DIMENSION_ATTRIBUTES:
        src = p[part] if part == "birth" else ids.join(p[part], "author")
        rows = src.filter(F.col(col).isNotNull()).select(
            "author_id", "author", F.lit(col).alias("attribute"), F.col(col).alias("value"))
        out = rows if out is None else out.unionByName(rows)
    return out.distinct()


AUTHOR_DIMENSION_SQL = """
SELECT a.author_id, a.author_q AS author, b.pob, b.sob, d.deathplace, d.deathplacecountry, o.occupation,
       g.gender, l.language
FROM authors a
JOIN (SELECT DISTINCT author, birthplace AS pob, birthplacecountry AS sob FROM wikiauthors) b
  ON b.author = a.author_q AND b.pob IS NOT NULL
LEFT JOIN (SELECT DISTINCT author, deathplace, deathplacecountry FROM wikiauthors) d ON d.author = a.author_q
LEFT JOIN (SELECT DISTINCT author, occupations AS occupation FROM wikiauthors) o ON o.author = a.author_q
LEFT JOIN (SELECT DISTINCT author_q AS author, author_gender AS gender FROM authors) g ON g.author = a.author_q
LEFT JOIN (SELECT DISTINCT author, languages AS language FROM wikiauthors) l ON l.author = a.author_q
"""


def entity_worklists(authors: DataFrame, wikiauthors: DataFrame) -> DataFrame:
    """Distinct countries, cities (query form, known values only) and genders of the dimension.

    A left join keeps every value of each attribute table, so the distinct
    values of a dimension column are the distinct values of its attribute
    table among the covered authors; they are read from those tables
    without forming the combinations.
    """
    p = dimension_parts(authors, wikiauthors)
    covered = p["birth"].select("author").distinct()
    death = p["death"].join(covered, "author", "left_semi")
    gender = p["gender"].join(covered, "author", "left_semi")

    def city(df: DataFrame, c: str) -> DataFrame:
        return df.filter(F.col(c).isNotNull() & ~is_unknown(c)).select(
            F.lit("city").alias("kind"),
            F.concat(F.lit(" wd:"), F.substring_index(F.col(c), "/entity/", -1)).alias("item"))

    def plain(df: DataFrame, kind: str, c: str) -> DataFrame:
        return df.filter(F.col(c).isNotNull()).select(F.lit(kind).alias("kind"), F.col(c).alias("item"))
    parts = [plain(p["birth"], "country", "sob"), plain(death, "country", "deathplacecountry"),
             city(p["birth"], "pob"), city(death, "deathplace"), plain(gender, "gender", "gender")]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


ENTITY_WORKLISTS_SQL = f"""
WITH d AS ({{dim}})
SELECT DISTINCT * FROM (
  SELECT 'country' AS kind, sob AS item FROM d WHERE sob IS NOT NULL
  UNION ALL SELECT 'country', deathplacecountry FROM d WHERE deathplacecountry IS NOT NULL
  UNION ALL SELECT 'city', ' wd:' || split_part(pob, '/entity/', -1) FROM d
    WHERE pob IS NOT NULL AND NOT contains(pob, '.well-known/genid')
  UNION ALL SELECT 'city', ' wd:' || split_part(deathplace, '/entity/', -1) FROM d
    WHERE deathplace IS NOT NULL AND NOT contains(deathplace, '.well-known/genid')
  UNION ALL SELECT 'gender', gender FROM d WHERE gender IS NOT NULL)
"""


def duplicate_keepers(authors: DataFrame) -> DataFrame:
    """``author_id, kept_id`` of every homonym but the one with the lowest entity id, which is kept.

    Homonyms share the first name segment and birth year. The keeper of each
    group is one aggregated row, joined back on the group key.
    """
    named = authors.select("author_id", "author_q", first_segment("author_name").alias("__name"),
                           F.col("author_birth_year").alias("__year")).dropna(subset=["__name", "__year"])
    keepers = named.groupBy("__name", "__year").agg(
        F.min(F.struct(F.col("author_q").isNull().alias("n"), F.col("author_q").alias("q"),
                       F.col("author_id").alias("i"))).getField("i").alias("kept_id"))
    return named.join(keepers, ["__name", "__year"]).where(F.col("author_id") != F.col("kept_id")) \
        .select("author_id", "kept_id")


def flag_duplicate_authors(authors: DataFrame) -> DataFrame:
    """author_duplicate = 1 for every author with a keeper (see ``duplicate_keepers``), else null."""
    j = authors.join(duplicate_keepers(authors), "author_id", "left")
    return j.select(*[F.when(F.col("kept_id").isNotNull(), F.lit(1)).cast("int").alias("author_duplicate")
                      if c == "author_duplicate" else F.col(c) for c in authors.columns])


FLAG_DUPLICATE_AUTHORS_SQL = """
WITH k AS (SELECT split_part(author_name, ', ', 1) AS n, author_birth_year AS y,
             arg_min(author_id, (author_q IS NULL, author_q, author_id)) AS keeper
           FROM authors WHERE author_name IS NOT NULL AND author_birth_year IS NOT NULL GROUP BY 1, 2)
SELECT a.author_id, CAST(CASE WHEN k.keeper IS NOT NULL AND a.author_id <> k.keeper THEN 1 END AS INTEGER)
       AS author_duplicate
FROM authors a LEFT JOIN k ON k.n = split_part(a.author_name, ', ', 1) AND k.y = a.author_birth_year
"""


def duplicate_texts(texts: DataFrame) -> DataFrame:
    """Keys (title + first author id) held by more than one text."""
    key = F.concat(F.col("text_title"), first_segment("author_id"))
    return texts.select(key.alias("dup_key")).filter(F.col("dup_key").isNotNull()) \
        .groupBy("dup_key").count().filter(F.col("count") > 1).select("dup_key")


DUPLICATE_TEXTS_SQL = """
SELECT text_title || split_part(author_id, ', ', 1) AS dup_key FROM texts
WHERE text_title IS NOT NULL AND author_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def quarantine_flags(authors: DataFrame, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(authors, texts) each with a ``moved`` flag: flagged duplicates and their texts."""
    flagged = authors.filter(F.col("author_duplicate") == 1).select(
        F.col("author_id").cast("string").alias("__key")).distinct()
    a = authors.withColumn("moved", F.coalesce(F.col("author_duplicate") == 1, F.lit(False)))
    t = texts.join(flagged.withColumn("__m", F.lit(True)), texts["author_id"] == flagged["__key"], "left") \
        .withColumn("moved", F.coalesce(F.col("__m"), F.lit(False))).drop("__key", "__m")
    return a, t


def renumber_map(authors: DataFrame) -> DataFrame:
    """(old_id, new_id): author ids renumbered 1..n in ascending order, without gaps."""
    ids = authors.select(F.col("author_id").alias("old_id")).filter(F.col("old_id").isNotNull()).distinct()
    return global_positions(ids, [F.col("old_id").asc()], "new_id")


RENUMBER_IDS_SQL = "SELECT author_id AS old_id, row_number() OVER (ORDER BY author_id) AS new_id " \
                   "FROM (SELECT DISTINCT author_id FROM authors)"


def rewrite_author_refs(texts: DataFrame, mapping: DataFrame) -> DataFrame:
    """Rewrite every id piece of texts.author_id through the old-to-new map.

    Pieces that are not mapped ids are kept as written; piece order is kept.
    """
    pieces = texts.filter(F.col("author_id").isNotNull()).select(
        F.col("text_id").alias("__tid"), F.posexplode(F.split("author_id", ", ")).alias("__pos", "__piece"))
    m = mapping.select(F.col("old_id").cast("string").alias("__piece"), F.col("new_id").cast("string").alias("__new"))
    mapped = pieces.join(m, "__piece", "left").groupBy("__tid").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("__pos", F.coalesce("__new", "__piece").alias("v"))))
                     .getField("v"), ", ").alias("__ids"))
    j = texts.join(mapped, texts["text_id"] == mapped["__tid"], "left")
    return j.select(*[F.coalesce("__ids", "author_id").alias("author_id") if c == "author_id" else F.col(c)
                      for c in texts.columns])


# --- jobs --------------------------------------------------------------------

def run_drop_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    return drop_translations(Catalog(spark, data_dir).texts).select("text_id", "text_title")


def run_backfill_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return backfill_titles(c.texts, c.wikilabels).select("text_id", "text_title")


def run_backfill_titles_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return backfill_titles_by_language(c.texts, c.authors, c.wikilabels).select("text_id", "text_title")


def run_unlabelled_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return unlabelled_entities(c.texts, c.wikilabels)


def run_text_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return text_sources(wikilinks_from_labels(c.wikilabels), c.texts)


def run_author_links(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return author_links(wikilinks_from_labels(c.wikilabels), c.authors)


def run_source_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return source_urls(wikilinks_from_labels(c.wikilabels), c.texts, "fr")


def run_author_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return author_dimension(c.authors, c.wikiauthors)


def run_entity_worklists(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return entity_worklists(c.authors, c.wikiauthors)


def run_flag_duplicate_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return flag_duplicate_authors(Catalog(spark, data_dir).authors).select("author_id", "author_duplicate")


def run_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_texts(Catalog(spark, data_dir).texts)


ENTITY_WORKLISTS_SQL = ENTITY_WORKLISTS_SQL.replace("{dim}", AUTHOR_DIMENSION_SQL)

# Per-author summary of the dimension, for checking it without moving every combination.
AUTHOR_DIMENSION_SUMMARY_SQL = (
    "SELECT author_id, count(*) AS n, count(DISTINCT pob) AS pobs, count(DISTINCT occupation) AS occs, "
    "count(DISTINCT language) AS langs FROM (" + AUTHOR_DIMENSION_SQL + ") GROUP BY author_id")


def dimension_summary(dim: DataFrame) -> DataFrame:
    return dim.groupBy("author_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("pob").alias("pobs"),
                                        F.countDistinct("occupation").alias("occs"),
                                        F.countDistinct("language").alias("langs"))


AUTHOR_ATTRIBUTES_SQL = """
SELECT DISTINCT author_id, author, attribute, value FROM (""" + AUTHOR_DIMENSION_SQL + """)
UNPIVOT (value FOR attribute IN (pob, sob, deathplace, deathplacecountry, occupation, gender, language))
"""


def run_author_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return author_attributes(c.authors, c.wikiauthors)
