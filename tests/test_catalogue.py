"""Labels, views, detail pages, browse and search against reference SQL."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lectern.operators import browse as B
from lectern.operators import catalogue as C
from lectern.operators import search as S
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (C.run_author_labels, C.AUTHOR_LABELS_SQL),
    (C.run_text_labels, C.TEXT_LABELS_SQL),
    (C.run_labelled_authors, C.LABELLED_AUTHORS_SQL),
    (C.run_labelled_texts, C.LABELLED_TEXTS_SQL),
    (C.run_split_dates, C.SPLIT_DATES_SQL),
    (C.run_entity_id_forms, C.ENTITY_ID_FORMS_SQL),
    (C.run_ui_label_dictionary, C.UI_LABEL_DICTIONARY_SQL),
    (C.run_text_detail, C.TEXT_DETAIL_SQL),
    (C.run_author_detail, C.AUTHOR_DETAIL_SQL),
    (C.run_texts_for_authors, C.TEXTS_FOR_AUTHORS_SQL),
    (C.run_author_text_labels, C.AUTHOR_TEXT_LABELS_SQL),
    (C.run_recent_additions, C.RECENT_ADDITIONS_SQL),
    (C.run_edition_labels, C.EDITION_LABELS_SQL),
    (C.run_texts_with_editions, C.TEXTS_WITH_EDITIONS_SQL),
    (B.run_facet_values, B.FACET_VALUES_SQL),
    (B.run_browse_count, B.BROWSE_COUNT_SQL),
    (S.run_search_terms, S.search_terms_sql(S.DEFAULT_QUERY)),
    (S.run_search_all, S.search_terms_sql(S.DEFAULT_TOKEN)),
    (S.run_search_fields, S.search_fields_sql("texts", S.DEFAULT_QUERY)),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), d, sql)


def _authors(spark, rows):
    schema = ("author_id long, author_name string, author_birth_year int, author_death_year int, "
              "author_floruit string")
    return spark.createDataFrame(rows, schema)


def test_author_label_edge_cases(spark):
    from lectern.functions.labels import author_label
    df = _authors(spark, [(1, "Ada, A.", -428, -348, None), (2, "Ada", -43, 17, None),
                          (3, "Ada", None, None, "-0450-01-01"), (4, None, 1900, None, None),
                          (5, None, None, None, None), (6, "Bo", None, 300, "x")])
    got = dict(df.select("author_id", author_label().alias("l")).collect())
    assert got == {1: "Ada (428-348 BC)", 2: "Ada (43-17 AD)", 3: "Ada (fl.-045)",
                   4: " (b.1900 AD)", 5: "", 6: "Bo (d.300 AD)"}


def test_text_label_styles(spark):
    from lectern.functions.labels import text_label
    df = spark.createDataFrame([("Odes", -23, None), (None, 5, "A"), ("T", None, "B")],
                               "text_title string, text_original_publication_year int, text_author string")
    rows = df.select(text_label("full").alias("f"), text_label("book").alias("b"),
                     text_label("short").alias("s")).collect()
    assert [tuple(r) for r in rows] == [("Odes (23 BC) - Unknown", "Odes (23 BC) ", "Odes (23 BC)"),
                                        (None, None, None), ("T - B", "T ", "T")]


def test_date_parts(spark):
    from lectern.functions.dates import date_parts
    df = spark.createDataFrame([("-0428-05-21T00:00:00Z",), ("1850-03-09T00:00:00Z",), ("http://x",),
                                ("t123",), ("12SPA",), (None,)], "d string")
    y, m, d = date_parts("d")
    got = [tuple(r) for r in df.select(y, m, d).collect()]
    assert got == [(-428, 5, 21), (1850, 3, 9)] + [(None, None, None)] * 4


def test_browse_range_filter_and_null_order(spark):
    df = spark.createDataFrame([(1, -1), (2, 0), (3, None), (4, 2), (5, 1)], "text_id long, y int")
    one = B.browse_filter(df, {"y": {"min": 0, "max": ""}})
    assert sorted(r.text_id for r in one.collect()) == [2, 4, 5]
    only_zero = B.browse_filter(df.filter(F.col("text_id") <= 3), {"y": {"min": 0, "max": ""}})
    assert [r.text_id for r in only_zero.collect()] == [2]
    texts = spark.createDataFrame([(1, "a", 1, None), (2, "b", None, None), (3, "c", 2, None)],
                                  "text_id long, text_title string, text_original_publication_year int, "
                                  "text_author string")
    page = B.browse_page(texts, "texts", {}, "text_original_publication_year", "desc", 1, 10)
    assert [r.text_id for r in page.orderBy("position").collect()] == [2, 3, 1]


def test_pages_partition_the_result(spark, sf_small):
    from lectern.sources.tables import Catalog
    c = Catalog(spark, sf_small)
    ids = []
    for p in range(1, 4):
        ids += [r.id for r in B.browse_page(c.authors, "authors", {"author_name": ["a"]}, "author_birth_year",
                                            "asc", p, 7, texts=c.texts).orderBy("position").collect()]
    total = B.browse_filter(c.authors, {"author_name": ["a"]}).orderBy(
        F.col("author_birth_year").asc_nulls_last(), "author_id").limit(21).collect()
    assert ids == [r.author_id for r in total]


def test_facet_split_skips_empty(spark):
    a = spark.createDataFrame([("poet, critic",), ("",), (None,)], "author_positions string")
    for c in B.AUTHOR_FACETS[1:]:
        a = a.withColumn(c, F.lit(None).cast("string"))
    t = spark.createDataFrame([], "text_type string, text_language string")
    got = [(r.value, r.rank) for r in B.facet_values(a, t).orderBy("rank").collect()]
    assert got == [("critic", 1), ("poet", 2)]


def test_search_terms_single_text(spark):
    texts = spark.createDataFrame([(1, "Odes", "Ada", None, None)],
                                  "text_id long, text_title string, text_author string, "
                                  "text_original_publication_year int, text_author_q string")
    authors = _authors(spark, []).withColumn("author_q", F.lit(None).cast("string"))
    for c in S.AUTHOR_SEARCH_FIELDS:
        if c not in authors.columns:
            authors = authors.withColumn(c, F.lit(None).cast("string"))
    labels = spark.createDataFrame([], "element string, elementLabel string, lang string")
    rows = S.search_terms(texts, authors, labels, "odes ada").collect()
    assert [(r.value, r.type, r.label) for r in rows] == [(1, "text", "Odes - Ada")]
    assert S.search_terms(texts, authors, labels, "odes zed").count() == 0


def test_cover_density_examples(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "a x b"), (3, "b a x a b"), (4, "a")], "id long, doc string")
    got = dict(S.cover_density(docs, "id", "doc", ["a", "b"]).collect())
    assert got[1] == pytest.approx(0.1)
    assert got[2] == pytest.approx(0.05)
    # covers of "b a x a b": [b a], [a b] -> 0.1 + 0.1
    assert got[3] == pytest.approx(0.2)
    assert 4 not in got


def _brute_cover_score(doc: str, terms: list[str]) -> float:
    import re
    toks = re.findall(r"[^\W_]+", doc.lower())
    score = 0.0
    for q in range(len(toks)):
        if toks[q] not in terms:
            continue
        seen = {}
        for p in range(q, -1, -1):
            if toks[p] in terms and toks[p] not in seen:
                seen[toks[p]] = p
            if len(seen) == len(terms):
                break
        if len(seen) < len(terms):
            continue
        p = min(seen.values())
        span = toks[p:q + 1]
        # minimal on the right: q's term must not occur again inside the span
        if toks[q] in span[:-1]:
            continue
        score += 0.1 / (1 + sum(1 for t in span if t not in terms))
    return score


@pytest.mark.parametrize("kind,query", [("texts", "songs"), ("texts", "the of"), ("authors", "ar ka"),
                                        ("authors", "poet")])
def test_search_ranked_matches_brute_force(spark, sf_small, kind, query):
    from lectern.sources.tables import Catalog
    c = Catalog(spark, sf_small)
    df = c.texts if kind == "texts" else c.authors
    fields = S.TEXT_RANK_FIELDS if kind == "texts" else S.AUTHOR_RANK_FIELDS
    id_col = "text_id" if kind == "texts" else "author_id"
    words = [w.lower() for w in query.split(" ") if w]
    terms = S.query_terms(query)
    expect = {}
    for r in df.select(id_col, *fields).collect():
        vals = [r[f] for f in fields]
        if all(any(v is not None and w in v.lower() for v in vals) for w in words):
            expect[r[id_col]] = _brute_cover_score(" ".join(v for v in vals if v is not None), terms)
    got = {r.id: r.score for r in S.search_ranked(df, kind, query).collect()}
    assert set(got) == set(expect) and expect
    assert all(abs(got[k] - v) < 1e-9 for k, v in expect.items())


@pytest.mark.parametrize("kind,query", [("texts", "songs"), ("texts", "the of"), ("authors", "ar ka"),
                                        ("authors", "poet")])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_ranked_matches_sql(spark, kind, query, folder):
    from lectern.sources.tables import Catalog
    d = os.path.join(data_root(), folder)
    c = Catalog(spark, d)
    df = c.texts if kind == "texts" else c.authors
    assert_same(S.search_ranked(df, kind, query), d, S.search_ranked_sql(kind, query))


def test_deep_pages_equal_shallow_ones(spark, sf_small, monkeypatch):
    from lectern.sources.tables import Catalog
    c = Catalog(spark, sf_small)
    page = lambda: [tuple(r) for r in B.browse_page(c.texts, "texts", {}, "text_language", "desc", 3, 7).orderBy("position").collect()]
    shallow = page()
    monkeypatch.setattr(B, "ROWS_IN_ONE_TASK", 10)
    assert page() == shallow and [r[1] for r in shallow] == list(range(15, 22))
