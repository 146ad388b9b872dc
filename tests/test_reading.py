"""Progress in lists, the review of a year and the readership report against SQL, and small cases by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from lectern.operators import reading
from lectern.sources.tables import SCHEMAS
from tests.conftest import data_root
from tests.oracle import assert_same

QUERIES = {
    "list_progress": (reading.run_list_progress, reading.LIST_PROGRESS_SQL),
    "year_in_review": (reading.run_year_in_review, reading.YEAR_IN_REVIEW_SQL),
    "readership_cube": (reading.run_readership_cube, reading.READERSHIP_CUBE_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql(spark, name, folder):
    run, sql = QUERIES[name]
    d = os.path.join(data_root(), folder)
    assert assert_same(run(spark, d), d, sql) > 0


def table(spark, name: str, rows: list[dict]):
    return spark.createDataFrame([tuple(row.get(f) for f in SCHEMAS[name].names) for row in rows], SCHEMAS[name])


def test_year_ends_streaks_and_ties_go_to_the_first(spark):
    days = ["2025-12-30", "2025-12-31", "2026-01-01", "2026-02-10", "2026-02-11", "2026-05-01", "2026-05-02"]
    checks = [{"interaction_kind": "checks", "user_id": 1, "target_id": 1 + i % 2,
               "interaction_date": dt.datetime.fromisoformat(day + "T12:00:00+00:00")} for i, day in enumerate(days)]
    texts = [{"text_id": 1, "author_id": "5, 6", "text_language": "French, English"}, {"text_id": 2, "author_id": "6", "text_language": None}]
    found = reading.year_in_review(table(spark, "interactions", checks), table(spark, "texts", texts)).orderBy("year").collect()
    assert [tuple(row) for row in found] == [
        (1, 2025, 2, 2, "English", 12, 2, dt.date(2025, 12, 30)), (1, 2026, 2, 2, "English", 2, 2, dt.date(2026, 2, 10))]


def test_marks_count_once_in_subtotals(spark):
    marks = [{"interaction_kind": kind, "user_id": user, "target_id": 1, "interaction_date": dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)}
             for kind, user in [("checks", 1), ("watch", 1), ("checks", None)]]
    cube = reading.readership_cube(
        table(spark, "interactions", marks), table(spark, "texts", [{"text_id": 1, "author_id": "7", "text_language": "French,English"}]),
        table(spark, "authors", [{"author_id": 7, "author_nationality": "Chile, Peru"}])).collect()
    assert len(cube) == 2 * 3 * 3
    assert {(row["marks"], row["readers"]) for row in cube} == {(3, 1)}


def test_only_followed_lists_meet_the_readers_of_their_texts(spark):
    """A text that 50 users read and 40 lists hold: each user follows one short and one long list."""
    items = spark.range(40).selectExpr("id AS list_id", "explode(if(id = 0, sequence(1L, 9L), array(1L))) AS text_id")
    checks = spark.range(50).selectExpr("id AS user_id", "explode(array(1L, 2L)) AS text_id", "timestamp'2026-01-01' AS at")
    followers = spark.range(50).selectExpr("id AS user_id", "explode(array((0L, 9L), (1 + id % 39, 1L))) AS f") \
        .selectExpr("user_id", "f.col1 AS list_id", "f.col2 AS items")
    read = reading.items_read(followers, checks, items)
    assert read.groupBy("user_id").count().where("count = 3").count() == 50  # two texts of the long list, one of the other
    assert read.join(followers, ["user_id", "list_id"], "left_anti").isEmpty()
