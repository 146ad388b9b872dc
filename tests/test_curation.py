"""Title backfills, site links, the author dimension and duplicate handling."""

from __future__ import annotations

import os
from itertools import product

import pytest
from pyspark.sql import functions as F

from lectern.operators import curation as U
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (U.run_drop_translations, U.DROP_TRANSLATIONS_SQL),
    (U.run_backfill_titles, U.BACKFILL_TITLES_SQL),
    (U.run_unlabelled_entities, U.UNLABELLED_ENTITIES_SQL),
    (U.run_text_sources, U.TEXT_SOURCES_SQL),
    (U.run_source_urls, U.SOURCE_URLS_SQL),
    (U.run_entity_worklists, U.ENTITY_WORKLISTS_SQL),
    (U.run_flag_duplicate_authors, U.FLAG_DUPLICATE_AUTHORS_SQL),
    (U.run_duplicate_texts, U.DUPLICATE_TEXTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), d, sql)


def test_backfill_by_language_prefers_text_language(spark):
    texts = spark.createDataFrame([(1, None, "q1", "Latin, Kessani", "5"), (2, None, "q2", None, "5"),
                                   (3, "Kept", "q1", "Latin", "5")],
                                  "text_id long, text_title string, text_q string, text_language string, "
                                  "author_id string")
    authors = spark.createDataFrame([(5, "Norvanian")], "author_id long, author_name_language string")
    labels = spark.createDataFrame([("q1", "A", "la"), ("q1", "B", "nv"), ("q2", "C", "nv"), ("q2", "D", "la")],
                                   "element string, elementLabel string, lang string")
    got = dict(U.backfill_titles_by_language(texts, authors, labels).select("text_id", "text_title").collect())
    assert got == {1: "A", 2: "C", 3: "Kept"}
    other = dict(U.backfill_titles_by_language(texts, authors, labels, match=False)
                 .select("text_id", "text_title").collect())
    assert other == {1: "B", 2: "D", 3: "Kept"}


def test_site_language_of_urls(spark):
    df = spark.createDataFrame([("https://zh-yue.wikisource.example.net/x",), ("http://fr.x",), ("https://fr.y",)],
                               "url string")
    assert [r[0] for r in df.select(U.site_lang(F.col("url"))).collect()] == ["zh", None, "fr"]


def test_renumber_and_rewrite(spark):
    authors = spark.createDataFrame([(10,), (3,), (7,), (7,)], "author_id long")
    m = U.renumber_map(authors)
    assert sorted(tuple(r) for r in m.select("old_id", "new_id").collect()) == [(3, 1), (7, 2), (10, 3)]
    texts = spark.createDataFrame([(1, "10, 3"), (2, "x, 7"), (3, None)], "text_id long, author_id string")
    got = dict(U.rewrite_author_refs(texts, m).collect())
    assert got == {1: "3, 1", 2: "x, 2", 3: None}


def test_renumber_matches_sql(spark, odd_dir):
    from lectern.sources.tables import Catalog
    assert_same(U.renumber_map(Catalog(spark, odd_dir).authors), odd_dir, U.RENUMBER_IDS_SQL)


def test_author_dimension_summary_matches_sql(spark, sf_small):
    d = sf_small
    assert_same(U.dimension_summary(U.run_author_dimension(spark, d)), d, U.AUTHOR_DIMENSION_SUMMARY_SQL)


def test_combinations_of_one_author_are_made_by_several_tasks(spark):
    authors = spark.createDataFrame([(1, "Q1", None), (2, "Q2", "f")], "author_id long, author_q string, author_gender string")
    rows = [("Q1", f"b{i}", "B", f"d{i}", None, f"o{i}", f"l{i}") for i in range(6)] + [("Q2", None, "B", "d", "D", "o", "l")]
    extract = spark.createDataFrame(rows, "author string, birthplace string, birthplacecountry string, deathplace string, "
                                          "deathplacecountry string, occupations string, languages string")
    found = U.author_dimension(authors, extract).withColumn("task", F.spark_partition_id()).collect()
    assert sorted(tuple(r)[:-1] for r in found) == sorted(
        (1, "Q1", f"b{b}", "B", f"d{d}", None, f"o{o}", None, f"l{l}") for b, d, o, l in product(range(6), repeat=4))
    assert len({r.task for r in found}) > 1


def test_author_attributes_match_dimension(spark, sf_small):
    assert_same(U.run_author_attributes(spark, sf_small), sf_small, U.AUTHOR_ATTRIBUTES_SQL)
