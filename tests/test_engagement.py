"""Engagement operators against reference SQL and small built inputs."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lectern.operators import engagement as E
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (E.run_interaction_counts, E.INTERACTION_COUNTS_SQL),
    (E.run_interactors, E.INTERACTORS_SQL),
    (E.run_list_directory, E.LIST_DIRECTORY_SQL),
    (E.run_list_header, E.LIST_HEADER_SQL),
    (E.run_user_list_flags, E.USER_LIST_FLAGS_SQL),
    (E.run_list_texts, E.LIST_TEXTS_SQL),
    (E.run_lists_containing, E.LISTS_CONTAINING_SQL),
    (E.run_comments_with_ratings, E.COMMENTS_WITH_RATINGS_SQL),
    (E.run_profile_authors, E.PROFILE_AUTHORS_SQL),
    (E.run_profile_texts, E.PROFILE_TEXTS_SQL),
    (E.run_profile_lists, E.PROFILE_LISTS_SQL),
    (E.run_user_roster, E.USER_ROSTER_SQL),
    (E.run_comment_threads, E.COMMENT_THREADS_SQL),
    (E.run_author_popularity, E.AUTHOR_POPULARITY_SQL),
    (E.run_stale_comment_counters, E.STALE_COMMENT_COUNTERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), d, sql)


COMMENT_SCHEMA = ("comment_id long, user_id long, parent_comment_id long, comment_type string, "
                  "comment_type_id long, comment_content string, comment_created_at timestamp")


def _comments(spark, rows):
    base = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(cid, 1, parent, "text", target, "c", base + dt.timedelta(minutes=m))
                                  for cid, parent, target, m in rows], COMMENT_SCHEMA)


def test_threads_drop_orphans_and_cycles(spark):
    # 1 root, 2 replies to 1, 9 replies to a missing 8, 5 and 6 reply to each other,
    # 7 replies to 1 but sits on another target.
    c = _comments(spark, [(1, None, 10, 0), (2, 1, 10, 1), (9, 8, 10, 2), (5, 6, 10, 3), (6, 5, 10, 4),
                          (7, 1, 11, 5), (3, 1, 10, 6), (4, 2, 10, 7)])
    got = {r.comment_id: (r.root_id, r.depth, list(r.path)) for r in E.comment_threads(c).collect()}
    assert got == {1: (1, 0, [1]), 3: (1, 1, [1, 1]), 2: (1, 1, [1, 2]), 4: (1, 2, [1, 2, 1])}


def test_threads_null_target_is_its_own_group(spark):
    c = _comments(spark, [(1, None, None, 0), (2, 1, None, 1), (3, None, None, 2)])
    got = {r.comment_id: list(r.path) for r in E.comment_threads(c).collect()}
    assert got == {3: [1], 1: [2], 2: [2, 1]}


def test_threads_deep_chain(spark):
    rows = [(1, None, 1, 0)] + [(i, i - 1, 1, i) for i in range(2, 30)]
    got = {r.comment_id: r.depth for r in E.comment_threads(_comments(spark, rows)).collect()}
    assert got[29] == 28 and len(got) == 29


def test_circles_stop_at_once_beside_a_deep_thread(spark):
    """A thread of 300 replies, with circles and replies below them that no path may follow."""
    rows = [(1, None, 1, 0)] + [(i, i - 1, 1, i) for i in range(2, 300)] + [(500, 502, 1, 1), (501, 500, 1, 2), (502, 501, 1, 3), (503, 502, 1, 4), (504, 504, 1, 5)]
    c = _comments(spark, rows)
    assert {r.comment_id for r in E.without_circles(c).collect()} == set(range(1, 300))
    found = E.comment_threads(c).collect()
    assert len(found) == 299 and all(len(r.path) == r.depth + 1 for r in found)


def test_age_string(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 0), dt.datetime(2024, 1, 2, 1, 0)),
                                (dt.datetime(2024, 1, 2, 0, 30), dt.datetime(2024, 1, 2, 5, 45))],
                               "e timestamp, n timestamp")
    got = [r[0] for r in df.select(E.age_string(F.col("e"), F.col("n"))).collect()]
    assert got == ["1 days 2 hours ago", "5 hours ago"]


def test_user_list_flags_like_and_dislike_one_row(spark):
    i = spark.createDataFrame([(1, "list_like", 5, 7), (2, "list_dislike", 5, 7)],
                              "interaction_id long, interaction_kind string, target_id long, user_id long")
    rows = E.user_list_flags(i).collect()
    assert [(r.watchlist, r.like, r.dislike) for r in rows] == [(False, True, True)]


def test_activity_feed_matches_brute_force(spark, sf_small):
    from lectern.sources.tables import Catalog
    c = Catalog(spark, sf_small)
    got = E.activity_feed(c.interactions, c.texts, c.authors, c.users, 3, E.DEFAULT_NOW).collect()
    pdf = c.interactions.toPandas()
    pdf = pdf[pdf.interaction_kind.isin(list(E.FEED_TYPES)) & pdf.target_id.notna()]
    pdf = pdf.sort_values(["interaction_date", "interaction_id"], ascending=False)
    expect = {}
    for uid, g in pdf.groupby("user_id", dropna=False, sort=False):
        for rank, row in enumerate(g.head(3).itertuples(), 1):
            expect[(None if uid != uid else int(uid), rank)] = int(row.interaction_id)
    assert len(got) == len(expect)
    ids = {(r.user_id, r.rank): r.up_date for r in got}
    assert set(ids) == set(expect)


def test_reader_counts_close_to_exact(spark, sf_mid):
    from lectern.sources.tables import Catalog
    c = Catalog(spark, sf_mid)
    est = dict(E.reader_counts_approx(c.texts, c.interactions).collect())
    marks = c.interactions.filter(F.col("interaction_kind").isin("checks", "watch", "favorites", "dislikes")
                                  & F.col("user_id").isNotNull())
    exact = dict(marks.groupBy("target_id").agg(F.countDistinct("user_id")).collect())
    for tid, v in est.items():
        e = exact.get(tid, 0)
        assert (v == 0) if e == 0 else abs(v - e) <= 0.1 * e


def test_user_profile_sections_round_trip(spark, sf_small):
    from lectern.sources.tables import Catalog
    c = Catalog(spark, sf_small)
    prof = {r.user_id: r for r in E.user_profiles(c.users, c.interactions, c.authors, c.texts, c.lists,
                                                   c.comments).collect()}
    assert len(prof) == c.users.count()
    texts = E.profile_texts(c.interactions, c.texts).collect()
    for kind in ("checks", "watch", "favorites", "dislikes"):
        expect = {}
        for r in texts:
            if r.section == kind and r.user_id in prof:
                expect.setdefault(r.user_id, set()).add(r.interaction_id)
        got = {u: {x.interaction_id for x in getattr(p, f"texts_{kind}")}
               for u, p in prof.items() if getattr(p, f"texts_{kind}") is not None}
        assert got == expect
    lists = E.profile_lists(c.lists, c.interactions, c.users).collect()
    own = {}
    for r in lists:
        if r.section == "own" and r.user_id in prof:
            own.setdefault(r.user_id, set()).add(r.list_id)
    assert {u: {x.list_id for x in p.lists_own} for u, p in prof.items() if p.lists_own is not None} == own
