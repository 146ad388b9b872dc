"""Detailed knowledge-graph extracts: roll up per entity, merge into the catalogue, translate.

The detailed extracts have many rows per author or text. Rollups take sets of
labels and maxima of dates and numbers per entity; merges apply a policy per
column, as for the basic extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lectern.functions.dates import date_parts
from lectern.functions.entity import ENTITY_PREFIX, null_if_unknown
from lectern.functions.sets import string_set


def _schema(*names: str, ints: tuple[str, ...] = ()) -> T.StructType:
    return T.StructType([T.StructField(n, T.IntegerType() if n in ints else T.StringType()) for n in names])


AUTHOR_DETAILS_SCHEMA = _schema(
    "author", "authordesc", "authorLabel", "akaLabel", "genderLabel", "birthdate", "birthplaceLabel",
    "birthplacecountryLabel", "deathdate", "deathplaceLabel", "deathplacecountryLabel", "floruit",
    "occupationsLabel", "languagesLabel", "spouseLabel", "imageLabel", "nativenameLabel", "citizenshipLabel",
    "article")

AUTHOR_TEXTS_SCHEMA = _schema(
    "text_q", "author", "bookLabel", "titleLabel", "akaLabel", "bookdesc", "typeLabel", "formLabel",
    "genreLabel", "image", "publYear", "publication", "languageLabel", "origincountryLabel", "publisherLabel",
    "lengthLabel", "metreLabel", ints=("publYear",))

TEXT_DETAILS_SCHEMA = _schema(
    "text_q", "author", "bookLabel", "authorLabel", "image", "akaLabel", "bookdesc", "titleLabel", "typeLabel",
    "formLabel", "genreLabel", "publYear", "publication", "languageLabel", "origincountryLabel", "dopYear",
    "inception", "inceptionYear", "metreLabel", "publisherLabel", "lengthLabel", "timeperiodLabel",
    "awardsLabel", "publishedInLabel", "copyrightLabel", "article",
    ints=("publYear", "dopYear", "inceptionYear", "lengthLabel"))

# Rolled-up author column and the detail column whose set it holds.
AUTHOR_DETAIL_SETS = {
    "author_description": "authordesc", "author_name": "authorLabel", "author_aka": "akaLabel",
    "author_gender": "genderLabel", "author_birth_city": "birthplaceLabel",
    "author_birth_country": "birthplacecountryLabel", "author_death_city": "deathplaceLabel",
    "author_death_country": "deathplacecountryLabel", "author_positions": "occupationsLabel",
    "author_name_language": "languagesLabel", "author_spouse": "spouseLabel", "author_image": "imageLabel",
    "author_name_native": "nativenameLabel", "author_citizenship": "citizenshipLabel"}


def rollup_author_details(details: DataFrame) -> DataFrame:
    """One record per author: sets of labels, maxima of dates, date parts, floruit and article."""
    by, bm, bd = date_parts("birthdate")
    dy, dm, dd = date_parts("deathdate")
    rows = details.select("*", by.alias("__by"), bm.alias("__bm"), bd.alias("__bd"),
                          dy.alias("__dy"), dm.alias("__dm"), dd.alias("__dd"))
    return rows.groupBy(F.col("author").alias("author_q")).agg(
        *[string_set(src).alias(dst) for dst, src in AUTHOR_DETAIL_SETS.items()],
        F.max("birthdate").alias("author_birth_date"), F.max("__by").alias("author_birth_year"),
        F.max("__bm").alias("author_birth_month"), F.max("__bd").alias("author_birth_day"),
        F.max("deathdate").alias("author_death_date"), F.max("__dy").alias("author_death_year"),
        F.max("__dm").alias("author_death_month"), F.max("__dd").alias("author_death_day"),
        F.max("floruit").alias("author_floruit"), F.max("article").alias("author_wikipedia"))


# Catalogue columns updated from the author rollup, new value first, old value kept when it is null.
_AUTHOR_DETAIL_MERGE = ["author_name", "author_positions", "author_name_language", "author_birth_date",
                        "author_birth_city", "author_birth_country", "author_birth_year", "author_birth_month",
                        "author_birth_day", "author_death_date", "author_death_city", "author_death_country",
                        "author_death_year", "author_death_month", "author_death_day", "author_floruit"]
_CLEANED = {"author_birth_city", "author_death_city", "author_floruit"}


def merge_author_details(authors: DataFrame, rollup: DataFrame) -> DataFrame:
    """Update matched authors from the detail rollup with a policy per column.

    Citizenship feeds nationality; the encyclopaedia article is overwritten even
    when null; other columns keep their old value where the new one is null, and
    unknown-value cities and floruit become null. Authors with no name on
    either side are left alone.
    """
    new = rollup.select(F.col("author_q").alias("__q"), F.lit(True).alias("__hit"),
                        F.col("author_citizenship").alias("__author_nationality"),
                        F.col("author_wikipedia").alias("__author_wikipedia"),
                        *[F.col(c).alias(f"__{c}") for c in _AUTHOR_DETAIL_MERGE])
    j = authors.join(new, authors["author_q"] == new["__q"], "left")
    upd = F.coalesce(F.col("__hit"), F.lit(False)) & F.coalesce(F.col("__author_name"), F.col("author_name")).isNotNull()
    out = []
    for c in authors.columns:
        if c in _AUTHOR_DETAIL_MERGE or c == "author_nationality":
            v = F.coalesce(F.col(f"__{c}"), F.col(c))
            out.append(F.when(upd, null_if_unknown(v) if c in _CLEANED else v).otherwise(F.col(c)).alias(c))
        elif c == "author_wikipedia":
            out.append(F.when(upd, F.col("__author_wikipedia")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out)


def _bare(c: str | F.Column, prefix: str = ENTITY_PREFIX) -> F.Column:
    return F.replace(F.col(c) if isinstance(c, str) else c, F.lit(prefix), F.lit(""))


def rollup_author_texts(author_texts: DataFrame, prefix: str = ENTITY_PREFIX) -> DataFrame:
    """One record per text, with bare entity ids, from the author-to-text extract."""
    return author_texts.groupBy(_bare("text_q", prefix).alias("text_q")).agg(
        string_set(_bare("author", prefix)).alias("text_author_q"),
        string_set(F.coalesce("bookLabel", "titleLabel")).alias("text_title"),
        string_set("akaLabel").alias("text_aka"), string_set("bookdesc").alias("text_description"),
        string_set("typeLabel").alias("text_type"), string_set("formLabel").alias("text_form"),
        string_set("genreLabel").alias("text_genre"), string_set("image").alias("text_image"),
        F.max("publYear").alias("text_original_publication_year"),
        F.max("publication").alias("text_original_publication_date"),
        string_set("languageLabel").alias("text_language"), string_set("origincountryLabel").alias("text_country"),
        string_set("publisherLabel").alias("text_original_publication_publisher"),
        string_set("lengthLabel").alias("text_length"), string_set("metreLabel").alias("text_meter"))


def rollup_text_details(details: DataFrame) -> DataFrame:
    """One record per text: sets of labels, maxima of title, years, date parts, length and article."""
    _, pm, pd_ = date_parts("publication")
    rows = details.select("*", pm.alias("__pm"), pd_.alias("__pd"))
    sets = {"text_author_q": "author", "text_author": "authorLabel", "text_image_url": "image",
            "text_aka": "akaLabel", "text_desc": "bookdesc", "text_original_title": "titleLabel",
            "text_type": "typeLabel", "text_form": "formLabel", "text_genre": "genreLabel",
            "text_language": "languageLabel", "text_origin_country": "origincountryLabel",
            "text_metre": "metreLabel", "text_original_publication_publisher": "publisherLabel",
            "text_time_period": "timeperiodLabel", "text_awards": "awardsLabel",
            "text_original_publication_publisher_loc": "publishedInLabel", "text_copyright": "copyrightLabel"}
    return rows.groupBy("text_q").agg(
        F.max("bookLabel").alias("text_title"), *[string_set(src).alias(dst) for dst, src in sets.items()],
        F.max("publYear").alias("text_original_publication_year"),
        F.max("__pm").alias("text_original_publication_month"), F.max("__pd").alias("text_original_publication_day"),
        F.max("publication").alias("text_original_publication_date"),
        F.max("dopYear").alias("text_publication_year"), F.max("inception").alias("text_inception_date"),
        F.max("inceptionYear").alias("text_inception_year"), F.max("lengthLabel").alias("text_length"),
        F.max("article").alias("text_wikipedia"))


_TEXT_DETAIL_OVERWRITE = {
    "text_author": "text_author", "text_type": "text_type", "text_language": "text_language",
    "text_original_publication_year": "text_original_publication_year",
    "text_original_publication_month": "text_original_publication_month",
    "text_original_publication_day": "text_original_publication_day", "text_author_q": "text_author_q",
    "text_wikipedia": "text_wikipedia", "text_description": "text_desc", "text_image": "text_image_url"}


def merge_text_details(texts: DataFrame, rollup: DataFrame) -> DataFrame:
    """Overwrite matched texts from the text-detail rollup, nulls included.

    An unknown-value title falls back to the original title, then to itself;
    an unknown-value date becomes null.
    """
    title = F.coalesce(F.when(F.col("text_title").contains(".well-known"), F.col("text_original_title"))
                       .otherwise(F.col("text_title")), F.col("text_title"))
    new = rollup.select(F.col("text_q").alias("__q"), F.lit(True).alias("__hit"), title.alias("__text_title"),
                        null_if_unknown("text_original_publication_date").alias("__text_original_publication_date"),
                        *[F.col(src).alias(f"__{dst}") for dst, src in _TEXT_DETAIL_OVERWRITE.items()])
    j = texts.join(new, texts["text_q"] == new["__q"], "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    replaced = {"text_title", "text_original_publication_date", *_TEXT_DETAIL_OVERWRITE}
    return j.select(*[F.when(hit, F.col(f"__{c}").cast(texts.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                      if c in replaced else F.col(c) for c in texts.columns])


# Translated attribute, the dimension columns it translates and the lookup kind they use.
TRANSLATED = {"author_positions": ("occupation", "occupations"), "author_gender": ("gender", "genders"),
              "author_birth_city": ("pob", "cities"), "author_death_city": ("deathplace", "cities"),
              "author_languages": ("language", "languages"), "author_birth_states": ("sob", "countries"),
              "author_death_country": ("deathplacecountry", "countries")}


def translate_authors(parts: dict[str, DataFrame], translations: DataFrame, lang: str = "fr") -> DataFrame:
    """Per author, the sets of seven attributes translated into ``lang``.

    ``parts`` are the distinct attribute tables of the author dimension
    (``birth``, ``death``, ``occupation``, ``gender``, ``language``) and
    ``translations`` has (kind, item, label, lang). A dimension row counts only
    when all its attributes translate, so an author appears when each of its
    attribute tables has a row whose values all translate; the sets are read
    from those rows, without forming the dimension's combinations.
    """
    tr = translations.filter(F.col("lang") == lang).select("kind", "item", "label").distinct()

    def translated(df: DataFrame, cols: dict[str, str]) -> DataFrame:
        out = df
        for col, kind in cols.items():
            t = tr.filter(F.col("kind") == kind).select(F.col("item").alias(col), F.col("label").alias(f"__t_{col}"))
            out = out.join(t, col)
        return out

    birth = translated(parts["birth"], {"pob": "cities", "sob": "countries"})
    death = translated(parts["death"], {"deathplace": "cities", "deathplacecountry": "countries"})
    occ = translated(parts["occupation"], {"occupation": "occupations"})
    gender = translated(parts["gender"], {"gender": "genders"})
    language = translated(parts["language"], {"language": "languages"})
    b = birth.groupBy("author_id", "author").agg(string_set("__t_pob").alias("author_birth_city"),
                                                 string_set("__t_sob").alias("author_birth_states"))
    d = death.groupBy("author").agg(string_set("__t_deathplace").alias("author_death_city"),
                                    string_set("__t_deathplacecountry").alias("author_death_country"))
    o = occ.groupBy("author").agg(string_set("__t_occupation").alias("author_positions"))
    g = gender.groupBy("author").agg(string_set("__t_gender").alias("author_gender"))
    lg = language.groupBy("author").agg(string_set("__t_language").alias("author_languages"))
    out = b.join(d, "author").join(o, "author").join(g, "author").join(lg, "author")
    return out.select("author_id", F.col("author").alias("author_q"), *TRANSLATED)
