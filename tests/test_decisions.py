"""Small built inputs for the catalogue's odd cases and the decisions taken on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lectern.operators import catalogue as C
from lectern.operators import changes as X
from lectern.operators import consolidate as K
from lectern.operators import engagement as E
from lectern.operators import reports as R
from lectern.operators import search as S
from lectern.sources.tables import SCHEMAS


def _rows(spark, table, *rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _marks(spark, *rows):
    return spark.createDataFrame(
        [(i, k, t, u, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i)) for i, (k, t, u) in enumerate(rows, 1)],
        SCHEMAS["interactions"])


def test_link_modes_on_co_authored_ids(spark):
    texts = _rows(spark, "texts", {"text_id": 1, "author_id": "1, 2", "text_title": "T"})
    authors = _rows(spark, "authors", {"author_id": 1}, {"author_id": 2})
    empty = _marks(spark)
    got = {m: sorted(r.author_id for r in C.texts_of_author(texts, authors, empty, 0, m).collect())
           for m in ("exact", "first", "any")}
    assert got == {"exact": [], "first": [1], "any": [1, 2]}
    assert R.author_bookcount(authors, texts).count() == 0


def test_quotes_in_search_words_are_literal(spark):
    # Made-up names for the test.
    texts = _rows(spark, "texts", {"text_id": 1, "text_title": "Letters", "text_author": "O'Brien, Flann"})
    authors = _rows(spark, "authors", {"author_id": 7, "author_name": "O'Brien, Flann"})
    labels = spark.createDataFrame([], SCHEMAS["wikilabels"])
    got = sorted((r.type, r.value) for r in S.search_terms(texts, authors, labels, "o'brien").collect())
    assert got == [("author", 7), ("text", 1)]


def test_repeated_watch_rows_still_watch(spark):
    authors = _rows(spark, "authors", {"author_id": 3, "author_name": "A"})
    marks = _marks(spark, ("author_watch", 3, 5), ("author_watch", 3, 5))
    assert C.author_detail(authors, marks, 5).first().author_watch is True
    assert C.author_detail(authors, marks, 0).first().author_watch is False


def test_list_item_flags_use_the_item_value(spark):
    lists = _rows(spark, "lists", {"list_id": 1, "list_type": "texts"})
    elements = _rows(spark, "list_elements", {"element_id": 50, "list_id": 1, "value": 9})
    texts = _rows(spark, "texts", {"text_id": 9, "text_title": "T"}, {"text_id": 50, "text_title": "U"})
    marks = _marks(spark, ("checks", 50, 4), ("watch", 9, 4))
    row = E.list_texts(lists, elements, texts, marks, 4).first()
    assert (row.value, row.checks, row.watch) == (9, False, True)


def test_feed_filters_before_the_cut(spark):
    texts = _rows(spark, "texts", {"text_id": 1, "text_title": "T", "author_id": "8"})
    authors = _rows(spark, "authors", {"author_id": 8, "author_name": "N"})
    users = _rows(spark, "users", {"user_id": 1, "user_name": "u1"}, {"user_id": 2, "user_name": "u2"})
    marks = _marks(spark, *[("checks", 1, 2)] + [("checks", 1, 1)] * 12)
    feed = E.activity_feed(marks, texts, authors, users, n=10, user_id=2)
    rows = feed.collect()
    assert [(r.user_id, r.rank, r.author_id, r.author_name) for r in rows] == [(2, 1, "8", None)]


def test_bc_death_year_keeps_its_sign(spark):
    wa = _rows(spark, "wikiauthors", {"author": "q1", "birthdate": "-0500-01-01T00:00:00Z",
                                      "deathdate": "-0430-02-03T00:00:00Z", "country": "X"})
    row = K.consolidate_labelled_authors(wa).first()
    assert (row.birth_year, row.death_year, row.death_date) == (-500, -430, "-430-2-3")


def test_session_hash_must_match(spark):
    sessions = spark.createDataFrame([(1, "h1", 5)], SCHEMAS["user_sessions"])
    ts = dt.datetime(2024, 1, 1)
    # Made-up requests with a matching, a forged and a missing session hash.
    reqs = spark.createDataFrame([(1, ts, "/element_interaction", 5, "h1", "{}"),
                                  (2, ts, "/element_interaction", 5, "forged", "{}"),
                                  (3, ts, "/element_interaction", 5, None, "{}"),
                                  (4, ts, "/create_user", None, None, "{}"),
                                  (4, ts, "/create_user", None, None, "{}")], SCHEMAS["api_requests"])
    ok, rejected = X.valid_changes(reqs, sessions)
    assert sorted(r.request_seq for r in ok.collect()) == [1, 4]
    assert sorted(r.request_seq for r in rejected.collect()) == [2, 3]


def test_school_inspectors_and_unknown_positions_are_excluded(spark):
    authors = _rows(spark, "authors", {"author_id": 1, "author_positions": "poet, School Inspector"},
                    {"author_id": 2, "author_positions": None}, {"author_id": 3, "author_positions": "poet"})
    texts = _rows(spark, "texts", *[{"text_id": i, "author_id": str(i), "text_language": "Latin"} for i in (1, 2, 3)])
    got = [r.author_id for r in R.authors_by_text_count(authors, texts).collect()]
    assert got == [3]


def test_nationality_pieces_are_trimmed(spark):
    authors = _rows(spark, "authors", {"author_id": 1, "author_nationality": "France, Orsenia"},
                    {"author_id": 2, "author_nationality": "France"})
    texts = _rows(spark, "texts", {"text_id": 1, "author_id": "1"}, {"text_id": 2, "author_id": "2"})
    got = dict(R.texts_by_nationality(texts, authors).collect())
    assert got == {"France": 2, "Orsenia": 1}


def test_utc_dates_do_not_follow_the_session_zone(spark):
    from lectern.functions.dates import utc_date
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_viewer_rating_prefers_like(spark):
    users = _rows(spark, "users", {"user_id": 1, "user_name": "a"}, {"user_id": 5, "user_name": "b"})
    texts = _rows(spark, "texts", {"text_id": 9, "author_id": "3, 4"})
    base = dt.datetime(2024, 1, 1)
    comments = spark.createDataFrame(
        [(i, 1, None, "text", 9, "c", base + dt.timedelta(minutes=i), None, None, None, None) for i in (1, 2, 3, 4)],
        SCHEMAS["comments"])
    marks = _marks(spark, ("comment_like", 1, 5), ("comment_dislike", 2, 5), ("comment_like", 3, 5),
                   ("comment_dislike", 3, 5), ("comment_like", 3, 1))
    got = {r.comment_id: (r.user_interaction, r.likes, r.dislikes, r.author_id, r.rank)
           for r in E.comments_with_ratings(comments, marks, users, texts, 5).collect()}
    assert got == {1: ("like", 1, 0, "3, 4", 4), 2: ("dislike", 0, 1, "3, 4", 3),
                   3: ("like", 2, 1, "3, 4", 2), 4: (None, 0, 0, "3, 4", 1)}
    anon = {r.comment_id: r.user_interaction for r in E.comments_with_ratings(comments, marks, users, texts, 0)
            .collect()}
    assert set(anon.values()) == {None}


def test_text_page_flags_for_a_viewer(spark):
    texts = _rows(spark, "texts", {"text_id": 1, "text_title": "A"}, {"text_id": 2, "text_title": "B"})
    marks = _marks(spark, ("checks", 1, 7), ("checks", 1, 7), ("favorites", 1, 7), ("dislikes", 2, 8),
                   ("watch", 2, 7), ("author_watch", 1, 7))
    got = {r.text_id: (r.checks, r.watch, r.favorites, r.dislikes) for r in C.text_detail(texts, marks, 7).collect()}
    assert got == {1: (True, False, True, False), 2: (False, True, False, False)}
    anon = {r.text_id: (r.checks, r.watch, r.favorites, r.dislikes) for r in C.text_detail(texts, marks, 0).collect()}
    assert anon == {1: (False,) * 4, 2: (False,) * 4}
