"""Merging, purging, inserting and linking catalogue records."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lectern.operators import merge as M
from lectern.operators.consolidate import consolidate_authors
from lectern.sources.tables import SCHEMAS, Catalog
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (M.run_purge_malformed_authors, M.purge_malformed_sql()),
    (M.run_link_authors_by_name, M.LINK_AUTHORS_BY_NAME_SQL),
    (M.run_link_authors_by_entity, M.LINK_AUTHORS_BY_ENTITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), d, sql)


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def test_merge_policies_differ_on_null(spark):
    texts = spark.createDataFrame([_row(SCHEMAS["texts"], text_id=1, text_q="q1", text_language="Latin",
                                        text_title="Old")], SCHEMAS["texts"])
    cons = spark.createDataFrame([("q1", "New", None, None, None, None, None, None, None, None, None)],
                                 "book string, bookLabel string, authors string, titles string, languages string, "
                                 "countries string, types string, date string, year int, month int, day int")
    row = M.merge_texts(texts, cons).first()
    assert row.text_language is None and row.text_title == "New"
    authors = spark.createDataFrame([_row(SCHEMAS["authors"], author_id=1, author_q="q1", author_name="A",
                                          author_name_language="Latin")], SCHEMAS["authors"])
    cauth = spark.createDataFrame([_row(SCHEMAS["wikiauthors"], author="q1", authorLabel="B", country="X",
                                        birthplaceLabel="http://kg/.well-known/genid/9")], SCHEMAS["wikiauthors"])
    row = M.merge_authors(authors, consolidate_authors(cauth)).first()
    assert row.author_name_language == "Latin" and row.author_name == "B" and row.author_birth_city is None


def test_purge_examples(spark):
    a = spark.createDataFrame([(1, None), (2, "wd:Q1"), (3, M.ENTITY_PREFIX + "Q5"), (4, M.ENTITY_PREFIX + "Q5?"),
                               (5, M.ENTITY_PREFIX + "Q5 AT ")], "author_id long, author_q string")
    assert sorted(r.author_id for r in M.purge_malformed_authors(a).collect()) == [1, 3]


def test_link_by_entity_needs_every_piece(spark):
    a = spark.createDataFrame([(7, "q7"), (3, "q7"), (8, "q8")], "author_id long, author_q string")
    t = spark.createDataFrame([(1, None, "q8, q7"), (2, None, "q8, q9"), (3, "5", "q8")],
                              "text_id long, author_id string, text_author_q string")
    got = dict(M.link_authors_by_entity(t, a).select("text_id", "author_id").collect())
    assert got == {1: "8, 3", 2: None, 3: "5"}


def test_insert_new_authors_dense_ids(spark, sf_small):
    c = Catalog(spark, sf_small)
    cons = consolidate_authors(c.wikiauthors)
    snap = M.insert_new_authors(c.authors, cons)
    top = c.authors.agg(F.max("author_id")).first()[0]
    new = snap.filter(F.col("author_id") > top)
    ids = sorted(r.author_id for r in new.collect())
    expect = M.new_author_rows(c.authors, cons).count()
    assert ids == list(range(top + 1, top + 1 + expect))
    assert snap.count() == c.authors.count() + expect
    assert new.filter(F.col("author_added_date").isNull()).count() == 0
