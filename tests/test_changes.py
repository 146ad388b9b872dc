"""Batch change application equals applying the requests one at a time."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lectern.operators import changes as X
from lectern.sources.requests import REQUEST_LOG_PARSE_SQL, request_log_parse
from lectern.sources.tables import Catalog
from tests.conftest import data_root
from tests.oracle import assert_same


def _requests(c) -> list[dict]:
    pdf = c.api_requests.toPandas().drop_duplicates("request_seq").sort_values("request_seq")
    out = []
    for r in pdf.itertuples():
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        uid = None if pd.isna(r.user_id) else int(r.user_id)
        out.append({"seq": r.request_seq, "ts": r.request_ts, "route": r.route, "user_id": uid, "body": body})
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def cat(request, spark):
    return Catalog(spark, os.path.join(data_root(), request.param))


def test_request_log_parse_matches_sql(spark, cat):
    fields, bad = request_log_parse(cat.api_requests)
    assert_same(fields, cat.data_dir, REQUEST_LOG_PARSE_SQL)
    assert bad.count() + fields.select("request_seq").distinct().count() <= cat.api_requests.count()


def test_valid_changes_matches_sql(spark, cat):
    ok, rejected = X.valid_changes(cat.api_requests, cat.user_sessions)
    assert_same(ok, cat.data_dir, X.VALID_CHANGES_SQL)
    assert ok.join(rejected, "request_seq").count() == 0


def test_apply_interactions_matches_sql(spark, cat):
    assert_same(X.apply_interactions(cat.interactions, cat.api_requests), cat.data_dir, X.APPLY_INTERACTIONS_SQL)


def test_apply_interactions_one_at_a_time(spark, cat):
    kinds = {"checks", "watch", "favorites", "dislikes", "author_watch"}
    marks = {}
    for r in cat.interactions.filter(F.col("interaction_kind").isin(list(kinds)) & F.col("target_id").isNotNull()) \
            .collect():
        k = (r.interaction_kind, r.user_id, r.target_id)
        marks[k] = max(marks.get(k, r.interaction_date), r.interaction_date)
    for q in _requests(cat):
        b = q["body"]
        if q["route"] != "/element_interaction" or q["user_id"] is None or b.get("type") not in kinds:
            continue
        if not isinstance(b.get("id"), int):
            continue
        k = (b["type"], q["user_id"], b["id"])
        if b.get("condition") is True:
            marks[k] = q["ts"]
        else:
            marks.pop(k, None)
    got = {(r.interaction_kind, r.user_id, r.target_id): r.interaction_date
           for r in X.apply_interactions(cat.interactions, cat.api_requests).collect()}
    assert set(got) == set(marks)
    assert all(pd.Timestamp(got[k]) == pd.Timestamp(v).tz_localize(None) if pd.Timestamp(v).tzinfo else True
               for k, v in list(marks.items())[:50])


def test_comment_ratings_one_at_a_time(spark, cat):
    state = {}
    rows = cat.interactions.filter(F.col("interaction_kind").isin("comment_like", "comment_dislike")
                                   & F.col("target_id").isNotNull()).orderBy("interaction_date", "interaction_id")
    for r in rows.collect():
        state[(r.user_id, r.target_id)] = "like" if r.interaction_kind == "comment_like" else "dislike"
    for q in _requests(cat):
        b = q["body"]
        if q["route"] != "/comment_interaction" or q["user_id"] is None or not isinstance(b.get("comment_id"), int):
            continue
        if b.get("type") in ("like", "dislike"):
            state[(q["user_id"], b["comment_id"])] = b["type"]
        elif b.get("type") == "":
            state.pop((q["user_id"], b["comment_id"]), None)
    got = {(r.user_id, r.comment_id): r.rating for r in X.apply_comment_ratings(cat.interactions,
                                                                                  cat.api_requests).collect()}
    assert got == state


def test_list_edits_one_at_a_time(spark, cat):
    existing = {r.list_id for r in cat.lists.select("list_id").collect()}
    elems = {}
    for r in cat.list_elements.orderBy("element_id").collect():
        elems.setdefault(r.list_id, []).append([r.value, r.order_rank])
    for q in _requests(cat):
        b = q["body"]
        if q["route"] != "/update_user_list" or b.get("list_id") not in existing:
            continue
        items = elems.setdefault(b["list_id"], [])
        for v in b.get("add") or []:
            items.append([v, None])
        for v in b.get("remove") or []:
            items[:] = [e for e in items if e[0] != v]
        for pos, v in enumerate(b.get("order") or []):
            for e in items:
                if e[0] == v:
                    e[1] = pos
    expect = {}
    for lid, items in elems.items():
        for v, rank in items:
            copies, ranks = expect.get((lid, v), (0, []))
            expect[(lid, v)] = (copies + 1, ranks + [rank])
    expect = {k: (n, max([r for r in rs if r is not None], default=None)) for k, (n, rs) in expect.items()}
    summary, _, _ = X.apply_list_edits(cat.lists, cat.list_elements, cat.api_requests)
    got = {(r.list_id, r.value): (r.copies, r.order_rank) for r in summary.collect()}
    assert got == expect


def test_register_users_one_at_a_time(spark, cat):
    names = {r.user_name for r in cat.users.collect()}
    emails = {r.user_email for r in cat.users.collect()}
    accepted = []
    for q in _requests(cat):
        b = q["body"]
        if q["route"] != "/create_user" or b.get("user_name") is None or b.get("user_email") is None:
            continue
        n, e = str(b["user_name"]).lower(), str(b["user_email"]).lower()
        if n in names or e in emails:
            continue
        names.add(n)
        emails.add(e)
        accepted.append(q["seq"])
    got = X.register_users(cat.users, cat.api_requests).orderBy("request_seq").collect()
    assert [r.request_seq for r in got] == accepted
    top = cat.users.agg(F.max("user_id")).first()[0]
    assert sorted(r.user_id for r in got) == list(range(top + 1, top + 1 + len(got)))


def test_register_users_example(spark):
    users = spark.createDataFrame([(1, "z", "z@x")], "user_id long, user_name string, user_email string")
    # Made-up sign-up requests for the test.
    reqs = spark.createDataFrame(
        [(1, "2024-01-01 00:00:00", "/create_user", None, None, '{"user_name":"a","user_email":"x"}'),
         (2, "2024-01-01 00:00:01", "/create_user", None, None, '{"user_name":"A","user_email":"y"}'),
         (3, "2024-01-01 00:00:02", "/create_user", None, None, '{"user_name":"b","user_email":"Y"}')],
        "request_seq long, request_ts string, route string, user_id long, hash string, body string") \
        .withColumn("request_ts", F.col("request_ts").cast("timestamp"))
    got = [r.request_seq for r in X.register_users(users, reqs).orderBy("request_seq").collect()]
    assert got == [1, 3]


def test_comment_edits_one_at_a_time(spark, cat):
    state = {r.comment_id: [r.comment_content, r.comment_deleted, r.comment_edited_at] for r in cat.comments.collect()}
    for q in _requests(cat):
        b = q["body"]
        if q["route"] != "/update_comment" or b.get("comment_id") not in state:
            continue
        s = state[b["comment_id"]]
        if b.get("delete") is not None:
            s[1] = b["delete"]
        else:
            s[0] = b.get("comment")
        s[2] = q["ts"]
    got = {r.comment_id: [r.comment_content, r.comment_deleted]
           for r in X.apply_comment_edits(cat.comments, cat.api_requests).collect()}
    assert got == {k: v[:2] for k, v in state.items()}


def test_create_lists_first_name_wins(spark, cat):
    created, _, elements = X.create_lists(cat.lists, cat.list_elements, cat.api_requests)
    taken = {r.list_name for r in cat.lists.collect()}
    expect = []
    for q in _requests(cat):
        b = q["body"]
        if q["route"] != "/create_list" or q["user_id"] is None:
            continue
        if b.get("list_name") in taken:
            continue
        taken.add(b.get("list_name"))
        expect.append((b.get("list_name"), len(b.get("elements") or [])))
    got = sorted((r.list_name, r.elements) for r in created.collect())
    assert got == sorted(expect)
    assert elements.count() == cat.list_elements.count() + sum(n for _, n in expect)
