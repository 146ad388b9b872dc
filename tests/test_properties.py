"""Properties: distributed ranks, partition independence, search monotonicity, sequential models."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lectern.operators import changes as X
from lectern.operators import ordering as O
from lectern.operators import reports as R
from lectern.operators import search as S
from lectern.sources.tables import Catalog

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(st.tuples(st.integers(-5, 5), st.integers(0, 10 ** 6)), min_size=0, max_size=60, unique_by=lambda t: t[1]),
       st.integers(1, 9))
def test_global_positions_equal_sorted_order(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, id long").repartition(3)
    got = O.global_positions(df, [F.col("k").desc(), F.col("id").asc()], "pos", partitions=parts).collect()
    expect = sorted(rows, key=lambda r: (-r[0], r[1]))
    assert sorted((r.pos, r.k, r.id) for r in got) == [(i + 1, k, i_) for i, (k, i_) in enumerate(expect)]


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 5), st.integers(0, 10 ** 6)),
                max_size=50, unique_by=lambda t: t[2]))
def test_group_positions_restart_per_group(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int, id long")
    got = {r.id: r.rank for r in O.group_positions(df, ["g"], [F.col("v").asc(), F.col("id").asc()]).collect()}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        assert [got[r[2]] for r in members] == list(range(1, len(members) + 1))


@SLOW
@given(st.integers(0, 1000), st.integers(0, 40))
def test_dense_ids_above_max_without_gaps(spark, top, n):
    rows = spark.createDataFrame([(f"q{i}",) for i in range(n)], "q string")
    got = sorted(r.new_id for r in O.dense_ids(rows, "new_id", top, ["q"]).collect())
    assert got == list(range(top + 1, top + 1 + n))


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    c = Catalog(spark, sf_small)
    base = R.authors_by_text_count(c.authors, c.texts).collect()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = R.authors_by_text_count(c.authors.repartition(5), c.texts.repartition(7)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert sorted(map(tuple, base)) == sorted(map(tuple, one))


@SLOW
@given(st.lists(st.sampled_from(["ar", "an", "e", "ost", "la", "ri", "on", "Bells", "x"]), min_size=1, max_size=3))
def test_adding_a_word_never_adds_rows(spark, sf_small, words):
    c = Catalog(spark, sf_small)
    fewer = {tuple(r) for r in S.search_terms(c.texts, c.authors, c.wikilabels, " ".join(words[:-1]) or words[0])
             .collect()}
    more = {tuple(r) for r in S.search_terms(c.texts, c.authors, c.wikilabels, " ".join(words)).collect()}
    assert more <= fewer


T0 = dt.datetime(2024, 1, 1)
CHANGE = st.tuples(st.sampled_from(["checks", "watch", "favorites"]), st.integers(1, 3), st.integers(1, 3),
                   st.booleans())


@SLOW
@given(st.lists(CHANGE, max_size=25), st.lists(st.tuples(st.sampled_from(["checks", "watch"]), st.integers(1, 3),
                                                         st.integers(1, 3)), max_size=6), st.randoms())
def test_marks_equal_sequential_model(spark, changes, stored, rnd):
    state = spark.createDataFrame(
        [(i, k, t, u, T0) for i, (k, u, t) in enumerate(stored)],
        "interaction_id long, interaction_kind string, target_id long, user_id long, interaction_date timestamp")
    rows = [(seq, T0 + dt.timedelta(minutes=seq), k, u, t, c) for seq, (k, u, t, c) in enumerate(changes, 1)]
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    ch = spark.createDataFrame(shuffled, "seq long, ts timestamp, interaction_kind string, user_id long, "
                                         "target_id long, condition boolean")
    model = {(k, u, t): T0 for k, u, t in stored}
    for _, ts, k, u, t, c in rows:
        if c:
            model[(k, u, t)] = ts
        else:
            model.pop((k, u, t), None)
    got = {(r.interaction_kind, r.user_id, r.target_id): r.interaction_date for r in X.apply_marks(state, ch).collect()}
    assert got == model


NAMES = st.sampled_from(["a", "b", "c", "A", "d"])
EMAILS = st.sampled_from(["x", "y", "z", "X", "w"])


@SLOW
@given(st.lists(st.tuples(NAMES, EMAILS), max_size=14))
def test_sign_ups_equal_sequential_model(spark, requests):
    users = spark.createDataFrame([(1, "d", "w")], "user_id long, user_name string, user_email string")
    # Made-up sign-up requests for the test.
    body = '{{"user_name":"{}","user_email":"{}"}}'
    reqs = spark.createDataFrame(
        [(i, T0 + dt.timedelta(seconds=i), "/create_user", None, None, body.format(n, e))
         for i, (n, e) in enumerate(requests, 1)],
        "request_seq long, request_ts timestamp, route string, user_id long, hash string, body string")
    names, emails, accepted = {"d"}, {"w"}, []
    for i, (n, e) in enumerate(requests, 1):
        n, e = n.lower(), e.lower()
        if n in names or e in emails:
            continue
        names.add(n)
        emails.add(e)
        accepted.append(i)
    got = [r.request_seq for r in X.register_users(users, reqs).orderBy("request_seq").collect()]
    assert got == accepted


@SLOW
@given(st.lists(st.sampled_from([1, 1, 1, 2, 3, None, 5]), max_size=40), st.sampled_from(["inner", "left"]),
       st.integers(1, 3))
def test_split_hot_join_equals_plain_join(spark, keys, how, hot):
    from lectern.operators.joins import split_hot_join
    fact = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "fid long, k long")
    dim = spark.createDataFrame([(1, "a"), (2, "b"), (4, "d")], "k long, v string")
    got = sorted(map(tuple, split_hot_join(fact, dim, "k", how, hot).select("fid", "k", "v").collect()),
                 key=repr)
    expect = sorted(map(tuple, fact.join(dim, "k", how).select("fid", "k", "v").collect()), key=repr)
    assert got == expect


def _run_at(spark, parts, fn):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        return sorted(map(repr, fn().collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_more_results_do_not_depend_on_partitioning(spark, sf_small):
    from lectern.operators import browse as B
    from lectern.operators import engagement as E
    c = Catalog(spark, sf_small)
    jobs = {
        "comments_with_ratings": lambda: E.comments_with_ratings(c.comments.repartition(5), c.interactions, c.users,
                                                                 c.texts, 0),
        "comment_threads": lambda: E.comment_threads(c.comments.repartition(3)),
        "facet_values": lambda: B.facet_values(c.authors.repartition(4), c.texts),
        "list_edits": lambda: X.apply_list_edits(c.lists, c.list_elements.repartition(6), c.api_requests)[0],
        "register_users": lambda: X.register_users(c.users, c.api_requests.repartition(7)),
    }
    for name, fn in jobs.items():
        assert _run_at(spark, 1, fn) == _run_at(spark, 8, fn), name
