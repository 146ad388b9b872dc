"""More operators against reference SQL on the generated and the odd tables."""

from __future__ import annotations

import os

import pytest

from lectern.operators import browse as B
from lectern.operators import catalogue as C
from lectern.operators import changes as X
from lectern.operators import curation as U
from lectern.operators import engagement as E
from lectern.operators import merge as M
from lectern.plans import refresh as P
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (C.run_texts_of_author, C.TEXTS_OF_AUTHOR_SQL),
    (B.run_browse_page, B.BROWSE_PAGE_SQL),
    (E.run_list_authors, E.LIST_AUTHORS_SQL),
    (E.run_list_membership, E.LIST_MEMBERSHIP_SQL),
    (E.run_profile_comments, E.PROFILE_COMMENTS_SQL),
    (M.run_merge_texts, M.merge_texts_sql("deny")),
    (M.run_merge_authors, M.merge_authors_sql()),
    (U.run_author_links, U.AUTHOR_LINKS_SQL),
    (E.run_activity_feed, E.activity_feed_sql(10, E.DEFAULT_NOW)),
    (E.run_comment_page, E.COMMENT_PAGE_SQL),
    (U.run_backfill_titles_by_language, U.BACKFILL_TITLES_BY_LANGUAGE_SQL),
    (P.run_title_backfill_refresh, P.TITLE_BACKFILL_REFRESH_SQL),
    (P.run_insert_new_authors, P.INSERT_NEW_AUTHORS_SQL),
    (P.run_insert_new_texts, P.INSERT_NEW_TEXTS_SQL),
    (P.run_append_with_ids, P.APPEND_WITH_IDS_SQL),
]

CHANGE_CASES = [
    (X.apply_list_reactions, ["interactions", "api_requests"], X.APPLY_LIST_REACTIONS_SQL),
    (lambda a, t, r: X.soft_delete_flags(*X.apply_soft_deletes(a, t, r)), ["authors", "texts", "api_requests"],
     X.APPLY_SOFT_DELETES_SQL),
    (lambda c, r: X.add_comments(c, r)[0], ["comments", "api_requests"], X.ADD_COMMENTS_SQL),
    (X.apply_user_updates, ["users", "api_requests"], X.APPLY_USER_UPDATES_SQL),
    (lambda u, s, r: X.archive_users(u, s, r)[0], ["users", "user_sessions", "api_requests"], X.ARCHIVE_USERS_SQL),
    (X.apply_comment_ratings, ["interactions", "api_requests"], X.APPLY_COMMENT_RATINGS_SQL),
    (X.apply_comment_edits, ["comments", "api_requests"], X.APPLY_COMMENT_EDITS_SQL),
    (lambda l, e, r: X.create_lists(l, e, r)[0], ["lists", "list_elements", "api_requests"], X.CREATE_LISTS_SQL),
    (X.register_users, ["users", "api_requests"], X.REGISTER_USERS_SQL),
    (lambda l, e, r: X.apply_list_edits(l, e, r)[0], ["lists", "list_elements", "api_requests"],
     X.APPLY_LIST_EDITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), d, sql)


@pytest.mark.parametrize("fn,tables,sql", CHANGE_CASES,
                         ids=["list_reactions", "soft_deletes", "add_comments", "user_updates", "archive_users",
                              "comment_ratings", "comment_edits", "create_lists", "register_users",
                              "list_edits"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_changes_match_sql(spark, fn, tables, sql, folder):
    from lectern.sources.tables import Catalog
    d = os.path.join(data_root(), folder)
    c = Catalog(spark, d)
    out = fn(*[getattr(c, t) for t in tables])
    assert_same(out, d, sql)
