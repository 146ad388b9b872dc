"""Trends, retention, the review of a refresh and the nightly release."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lectern.operators import consolidate as K
from lectern.operators import merge as M
from lectern.operators import review, trends
from lectern.plans import nightly
from lectern.plans.snapshots import read_release
from lectern.sources.tables import SCHEMAS, Catalog
from tests.conftest import data_root
from tests.oracle import assert_same

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])


@FOLDERS
def test_trends_match_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert assert_same(trends.run_trending_texts(spark, d), d, trends.TRENDING_TEXTS_SQL) > 0
    assert assert_same(trends.run_reader_retention(spark, d), d, trends.READER_RETENTION_SQL) > 0


def test_a_quiet_week_counts_as_none(spark):
    marks = [(1, "checks", 5, 1, dt.datetime(2024, 1, 7, 23)), (2, "watch", 5, 1, dt.datetime(2024, 1, 8)), (3, "watch", 5, 2, dt.datetime(2024, 1, 9)),
             (4, "watch", 5, 2, dt.datetime(2024, 1, 22)), (5, "watch", 6, 2, dt.datetime(2024, 1, 22)), (6, "watch", 7, 2, dt.datetime(2024, 1, 22))]
    texts = spark.createDataFrame([(5, "T"), (6, None)], "text_id long, text_title string").withColumns(
        {f.name: F.lit(None).cast(f.dataType) for f in SCHEMAS["texts"] if f.name not in ("text_id", "text_title")})
    found = trends.trending_texts(spark.createDataFrame(marks, SCHEMAS["interactions"]), texts).collect()
    assert sorted((str(r["week"]), r["rank"], r["text_id"], r["previous"], r["gain"]) for r in found) == [
        ("2024-01-01", 1, 5, 0, 1), ("2024-01-08", 1, 5, 1, 1), ("2024-01-22", 1, 5, 0, 1), ("2024-01-22", 2, 6, 0, 1)]


@FOLDERS
def test_applying_the_reviewed_changes_gives_the_refreshed_tables(spark, folder):
    d = os.path.join(data_root(), folder)
    c = Catalog(spark, d)
    rows = review.run_refresh_review(spark, d).collect()
    people = K.consolidate_authors(c.wikiauthors)
    books = K.consolidate_texts(c.wikitexts, c.wikiauthors, "deny", consolidated_authors=people)
    for kind, old, new, inserted in [
            ("author", c.authors, M.purge_malformed_authors(M.merge_authors(c.authors, people)), M.new_author_rows(c.authors, people).select("author_q")),
            ("text", c.texts, M.merge_texts(c.texts, books), M.new_text_rows(c.texts, books).select("text_q"))]:
        as_text = lambda df: {r[0]: r.asDict() for r in df.select(df.columns[0], *[F.col(x).cast("string") for x in df.columns[1:]]).collect()}
        state, mine = as_text(old), [r for r in rows if r["kind"] == kind]
        for r in mine:
            if r["change"] == "removed":
                assert state.pop(r["id"])["author_q"] == r["old_value"]
            elif r["change"] != "added":
                assert state[r["id"]][r["column_name"]] == r["old_value"] != r["new_value"]
                assert r["change"] == ("filled" if r["old_value"] is None else "cleared" if r["new_value"] is None else "replaced")
                state[r["id"]][r["column_name"]] = r["new_value"]
        assert state == as_text(new)
        assert sorted(r["new_value"] for r in mine if r["change"] == "added") == sorted(r[0] for r in inserted.collect())


def test_a_failed_night_leaves_the_last_release(spark, sf_small):
    c = Catalog(spark, sf_small)
    first = nightly.nightly_cycle(c)
    current = {name: table.inputFiles() for name, table in read_release(spark).items()}
    assert set(current) == set(nightly.PUBLISHED) == set(first)
    broken = Catalog(spark, sf_small)
    broken._cache["wikitexts"] = c.wikitexts.drop("book")
    with pytest.raises(Exception, match="book"):
        nightly.next_night(spark, broken)
    assert {name: table.inputFiles() for name, table in read_release(spark).items()} == current
    assert read_release(spark)["texts"].count() == first["texts"].count() >= c.texts.count()
