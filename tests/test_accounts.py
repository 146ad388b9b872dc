"""Accounts over time and whole batches of requests against a model that applies them one at a time."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest

from lectern.operators import accounts
from lectern.operators.changes import apply_user_updates, current_marks, current_ratings
from lectern.operators import changes as X
from lectern.plans import batch
from lectern.sources.requests import parse_bodies
from lectern.sources.tables import SCHEMAS, Catalog
from tests.conftest import data_root
from tests.oracle import assert_same

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_history_matches_sql_and_ends_with_the_updated_users(spark, folder):
    d = os.path.join(data_root(), folder)
    c = Catalog(spark, d)
    history = accounts.run_account_history(spark, d).cache()
    assert assert_same(history, d, accounts.ACCOUNT_HISTORY_SQL) > 3 * c.users.count()
    last = {(r["user_id"], r["field"]): r["value"] for r in history.where("to_seq is null").collect()}
    assert last == {(r["user_id"], f): r[f] for r in apply_user_updates(c.users, c.api_requests).collect() for f in X.USER_FIELDS}


@FOLDERS
def test_mark_batches_match_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    c = Catalog(spark, d)
    found = batch.run_mark_batches_apply(spark, d)
    top = c.interactions.agg({"interaction_id": "max"}).first()[0]
    ids = [r[0] for r in found.select("interaction_id").collect()]
    assert len(ids) == len(set(ids))
    assert_same(found.selectExpr(f"if(interaction_id > {top}, null, interaction_id) as interaction_id", "interaction_kind", "target_id",
                                 "user_id", "interaction_date"), d, batch.MARK_BATCHES_SQL)


@FOLDERS
def test_each_route_writes_a_whole_table(spark, folder):
    d = os.path.join(data_root(), folder)
    for job, sql in [(X.run_apply_interactions, X.APPLY_INTERACTIONS_SQL), (X.run_apply_list_reactions, X.APPLY_LIST_REACTIONS_SQL),
                     (X.run_apply_comment_ratings, X.APPLY_COMMENT_RATINGS_SQL)]:
        assert_same(job(spark, d), d, sql)


def one_at_a_time(users: dict, requests: list) -> tuple[dict, dict, int]:
    """Users, deleted users and highest id after the requests; new users take ids in order."""
    users, deleted, stored, top = {i: list(u) for i, u in users.items()}, {}, set(users), max(users)
    for route, user, body in requests:
        if route == "/update_user_data" and user in users and user in stored:
            users[user][["user_name", "user_email"].index(body["column"])] = body["value"]
        elif route == "/update_user_role" and body["target_user_id"] in users and body["target_user_id"] in stored:
            users[body["target_user_id"]][2] = body["role"]
        elif route == "/delete_user" and body["user_id"] in stored and users.get(body["user_id"], [None])[0] == body["user_name"] is not None:
            deleted[body["user_id"]] = users.pop(body["user_id"])
        elif route == "/create_user":
            name, email = body["user_name"].lower(), body["user_email"].lower()
            if all(name != u[0] and email != u[1] for u in users.values()):
                top += 1
                users[top] = [name, email, "basic"]
    return users, deleted, top


@pytest.mark.parametrize("seed", range(3))
def test_account_requests_equal_one_at_a_time(spark, seed):
    """Made-up renames, sign-ups and deletions over few names, so that they often meet."""
    pick, start = random.Random(seed), dt.datetime(2024, 1, 1)
    stored = {i: [f"n{i}", f"m{i}", None] for i in range(1, 9)}
    requests = []
    for _ in range(120):
        user, name, email = pick.randint(1, 10), f"n{pick.randint(1, 14)}", f"m{pick.randint(1, 14)}"
        requests.append(pick.choice([
            ("/update_user_data", user, {"column": "user_name", "value": name}),
            ("/update_user_data", user, {"column": "user_email", "value": email}),
            ("/update_user_role", 1, {"target_user_id": user, "role": pick.choice(["basic", "moderator"])}),
            ("/delete_user", user, {"user_id": user, "user_name": pick.choice([name, f"n{user}"])}),
            ("/create_user", None, {"user_name": name.upper(), "user_email": email})]))
    users = spark.createDataFrame([(i, *u, start.date(), b"") for i, u in stored.items()], SCHEMAS["users"])
    sessions = spark.createDataFrame([(10 + i, "h", i) for i in stored], SCHEMAS["user_sessions"])
    log = spark.createDataFrame([(seq, start + dt.timedelta(seconds=seq), route, user, "h", json.dumps(body))
                                 for seq, (route, user, body) in enumerate(requests, 1)], SCHEMAS["api_requests"])
    archive = spark.createDataFrame([(20, "old", "old", None, start.date(), b"", start)], "user_id long, user_name string, user_email string, "
                                    "user_role string, user_created date, hashed_password binary, archived_at timestamp")
    now, left, gone = accounts.apply_account_requests(users, sessions, log, archive)
    want, deleted, _ = one_at_a_time(stored, requests)
    want = {i if i in stored else i + 12: u for i, u in want.items()}  # above the deleted user 20
    assert {r["user_id"]: [r["user_name"], r["user_email"], r["user_role"]] for r in now.collect()} == want
    assert {r["user_id"]: [r["user_name"], r["user_email"], r["user_role"]] for r in gone.where("user_id <> 20").collect()} == deleted
    assert gone.count() == len(deleted) + 1
    assert {r["user_id"] for r in left.collect()} == set(stored) - set(deleted)


def test_a_whole_batch_writes_tables_that_agree_with_its_steps(spark, sf_small):
    c = Catalog(spark, sf_small)
    new = batch.change_batch_apply(c)
    valid, _ = X.valid_changes(c.api_requests, c.user_sessions)
    requests = c.api_requests.join(valid.select("request_seq"), "request_seq", "left_semi")
    same = lambda a, b: sorted(map(str, a.select(sorted(a.columns)).collect())) == sorted(map(str, b.select(sorted(b.columns)).collect()))
    kinds = ["checks", "watch", "favorites", "dislikes", "author_watch"]
    assert same(current_marks(new["interactions"], kinds), X.apply_interactions(c.interactions, requests))
    assert same(current_ratings(new["interactions"]), X.apply_comment_ratings(c.interactions, requests))
    assert same(new["texts"], X.apply_soft_deletes(c.authors, c.texts, requests)[1])
    assert new["users"].columns == c.users.columns
    assert new["users"].join(new["deleted_users"], "user_id").isEmpty()


def test_text_after_the_body_is_noticed(spark):
    bodies = ['{"a":1}', ' {"a":[1,{"b":2}]} ', '{"a":1} junk}', '{"a":1},{"b":2}', '{"a":1', "[1]", "{}", None]
    log = spark.createDataFrame([(i, None, "r", 1, "h", b) for i, b in enumerate(bodies)], SCHEMAS["api_requests"])
    good, bad = parse_bodies(log)
    assert {r["request_seq"] for r in good.collect()} == {0, 1, 6}
    assert bad.count() == 5
