"""Snapshots that later jobs build on: ids stay unique and keep their meaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lectern.functions.text import first_id, leading_integer
from lectern.operators.changes import change_marks, valid_changes
from lectern.operators.merge import append_with_ids
from lectern.sources.tables import Catalog


def test_ids_of_removed_rows_are_not_given_again(spark):
    left = spark.createDataFrame([(1, "a")], "id long, name string")
    out = append_with_ids(left, spark.createDataFrame([("c",)], "name string"), "id", ["name"], above=2)
    assert {(r["id"], r["name"]) for r in out.collect()} == {(1, "a"), (3, "c")}


def test_long_ids_survive(spark):
    big = 2 ** 63 - 1
    row = spark.createDataFrame([(f"{big}, 5", f"{big}9")], "ids string, too_long string").select(
        first_id("ids"), leading_integer("ids"), first_id("too_long")).first()
    assert tuple(row) == (big, big, None)


def test_requests_without_a_route_are_rejected(spark, sf_small):
    tables = Catalog(spark, sf_small)
    requests = tables.api_requests.limit(1).withColumn("route", F.lit(None).cast("string")).withColumn("hash", F.lit("none"))
    valid, rejected = valid_changes(requests, tables.user_sessions)
    assert (valid.count(), rejected.count()) == (0, 1)


def test_marks_keep_their_ids(spark):
    day = dt.datetime(2024, 1, 1)
    stored = spark.createDataFrame([
        (1, "checks", 5, 1, day), (2, "checks", 5, 1, day), (3, "watch", 5, 1, day), (4, "watch", None, 1, day),
        (9, "checks", 6, 2, day)],
        "interaction_id long, interaction_kind string, target_id long, user_id long, interaction_date timestamp")
    asked = spark.createDataFrame([
        ("watch", 1, 5, None, day, 1), ("checks", 2, 6, None, day, 2), ("checks", 2, 6, "checks", day + dt.timedelta(1), 3),
        ("favorites", 2, 6, "favorites", day, 4)],
        "slot string, user_id long, target_id long, kind string, ts timestamp, seq long")
    found = {r["interaction_id"]: (r["interaction_kind"], r["target_id"]) for r in change_marks(stored, asked).collect()}
    assert found == {1: ("checks", 5), 2: ("checks", 5), 4: ("watch", None), 10: ("checks", 6), 11: ("favorites", 6)}
