"""Merging duplicate authors and removing orphans."""

from __future__ import annotations

import os
import random

import pytest

from lectern.operators.references import with_replies
from lectern.plans import cleanup
from lectern.sources.tables import Catalog
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_authors_match_sql_and_stay_merged(spark, folder):
    d = os.path.join(data_root(), folder)
    c = Catalog(spark, d)
    new = cleanup.merge_duplicate_authors(c.authors, c.texts, c.interactions, c.lists, c.list_elements, c.comments)
    assert assert_same(new["author_merges"], d, cleanup.MERGE_DUPLICATE_AUTHORS_SQL) > 0
    for table in ("texts", "interactions", "list_elements", "comments"):
        old = getattr(c, table)
        assert new[table].columns == old.columns and new[table].count() == old.count()
        changed = new["author_merges"].where(f"table_name = '{table}'").count()
        assert new[table].exceptAll(old).count() == changed
    assert new["authors"].count() + new["merged_authors"].count() == c.authors.count()
    again = cleanup.author_reference_changes(new["authors"], new["texts"], new["interactions"], c.lists, new["list_elements"], new["comments"])
    assert again.isEmpty()


def test_joined_ids_keep_their_first_place(spark):
    authors = spark.createDataFrame([(1, "Ann, A", 1900, "q1"), (2, "Ann", 1900, "q2"), (3, "Ann, B", 1900, None), (4, "Bob", 1900, "q0")],
                                    "author_id long, author_name string, author_birth_year int, author_q string")
    texts = spark.createDataFrame([(1, "4, 2, 1, 3"), (2, "22"), (3, None), (4, ""), (5, "3")], "text_id long, author_id string")
    d = os.path.join(data_root(), "odd")
    c = Catalog(spark, d)
    none = [c.interactions.limit(0), c.lists.limit(0), c.list_elements.limit(0), c.comments.limit(0)]
    found = cleanup.author_reference_changes(authors, texts, *none).where("table_name = 'texts'").collect()
    assert {(r["row_id"], r["new_value"]) for r in found} == {(1, "4, 1"), (5, "1")}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_orphans_match_sql_and_are_gone_after_one_run(spark, folder):
    d = os.path.join(data_root(), folder)
    c = Catalog(spark, d)
    new = cleanup.orphan_cleanup(c)
    assert assert_same(new["orphans"], d, cleanup.ORPHAN_CLEANUP_SQL) > 0
    for table in ("user_sessions", "interactions", "lists", "list_elements", "comments"):
        assert new[table].count() + new[f"{table}_orphans"].count() == getattr(c, table).count()
    cleaned = {name: new.get(name, getattr(c, name)) for name in (
        "users", "user_sessions", "interactions", "lists", "list_elements", "comments", "texts", "authors")}
    assert cleanup.orphan_cleanup(cleaned)["orphans"].isEmpty()


def test_replies_hang_on_orphans_at_any_depth(spark):
    """Chains of 300 replies, random trees and circles of comments that reply to each other."""
    pick = random.Random(7)
    parent = {0: None, **{i: i - 1 for i in range(1, 300)}, **{i: pick.randrange(300, i) if i > 300 else None for i in range(300, 600)},
              600: 602, 601: 600, 602: 601, 603: 602, 700: 700, 701: 702, 702: 701}
    bad = {5, 340, 411, 701}
    rows = spark.createDataFrame(list(parent.items()), "comment_id long, parent_comment_id long")
    found = with_replies(rows, spark.createDataFrame([(i, True) for i in bad], "row_id long, direct boolean")).collect()

    def hangs(i: int) -> bool:
        seen = set()
        while i is not None and i not in seen:
            if i in bad:
                return True
            seen.add(i)
            i = parent[i]
        return False

    assert {r["row_id"]: r["direct"] for r in found} == {i: i in bad for i in parent if hangs(i)}
