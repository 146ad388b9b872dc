"""Streaming jobs reach the batch result, whatever the arrival order, and survive restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lectern.operators import changes as X
from lectern.operators import engagement as E
from lectern.sources.tables import Catalog
from lectern.streaming import jobs as S
from tests.oracle import spark_rows


def _same(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b.select(*ca))
    assert sorted(map(repr, ra)) == sorted(map(repr, rb))


@pytest.fixture(scope="module")
def landing(spark, sf_small):
    """A landing folder where the interaction rows arrive in three shuffled files plus a repeat."""
    base = tempfile.mkdtemp(prefix="lectern-landing-")
    rows = Catalog(spark, sf_small).interactions
    parts = rows.randomSplit([0.3, 0.3, 0.4], seed=7)
    for part in [parts[2], parts[0], parts[1], parts[0].limit(50)]:
        part.coalesce(1).write.mode("append").parquet(f"{base}/interactions.parquet")
    return base


def test_counts_stream_matches_batch_and_restarts(spark, sf_small, landing):
    c = Catalog(spark, sf_small)
    scratch = tempfile.mkdtemp(prefix="lectern-stream-")
    cp, out = f"{scratch}/cp", f"{scratch}/out"
    first = S.interaction_counts_stream(spark, landing, c.texts, cp, out)
    _same(first, E.interaction_counts(c.texts, c.interactions))
    again = S.interaction_counts_stream(spark, landing, c.texts, cp, out)
    _same(again, E.interaction_counts(c.texts, c.interactions))


def test_counts_stream_on_table_folder(spark, sf_small):
    c = Catalog(spark, sf_small)
    _same(S.run_interaction_counts_stream(spark, sf_small), E.interaction_counts(c.texts, c.interactions))


def test_state_stream_matches_batch(spark, sf_small):
    c = Catalog(spark, sf_small)
    base = tempfile.mkdtemp(prefix="lectern-requests-")
    reqs = c.api_requests.orderBy(F.rand(3))
    halves = reqs.randomSplit([0.5, 0.5], seed=11)
    halves[1].coalesce(1).write.mode("append").parquet(f"{base}/api_requests.parquet")
    halves[0].coalesce(1).write.mode("append").parquet(f"{base}/api_requests.parquet")
    scratch = tempfile.mkdtemp(prefix="lectern-stream-")
    got = S.interaction_state_stream(spark, base, c.interactions, f"{scratch}/cp", f"{scratch}/out")
    _same(got, X.apply_interactions(c.interactions, c.api_requests))


def test_feed_stream_matches_batch(spark, sf_small, landing):
    c = Catalog(spark, sf_small)
    scratch = tempfile.mkdtemp(prefix="lectern-stream-")
    got = S.activity_feed_stream(spark, landing, c.texts, c.authors, c.users, 3, E.DEFAULT_NOW,
                                 f"{scratch}/cp", f"{scratch}/out")
    _same(got, E.activity_feed(c.interactions, c.texts, c.authors, c.users, 3, E.DEFAULT_NOW))


def test_feed_stream_keeps_dates_in_another_time_zone(spark, sf_small, landing):
    c = Catalog(spark, sf_small)
    scratch = tempfile.mkdtemp(prefix="lectern-stream-")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = S.activity_feed_stream(spark, landing, c.texts, c.authors, c.users, 3, E.DEFAULT_NOW,
                                     f"{scratch}/cp", f"{scratch}/out")
        _same(got, E.activity_feed(c.interactions, c.texts, c.authors, c.users, 3, E.DEFAULT_NOW))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_counts_stream_resumes_with_new_files(spark, sf_small):
    c = Catalog(spark, sf_small)
    base = tempfile.mkdtemp(prefix="lectern-landing-")
    parts = c.interactions.randomSplit([0.5, 0.5], seed=5)
    parts[1].coalesce(1).write.mode("append").parquet(f"{base}/interactions.parquet")
    scratch = tempfile.mkdtemp(prefix="lectern-stream-")
    cp, out = f"{scratch}/cp", f"{scratch}/out"
    half = S.interaction_counts_stream(spark, base, c.texts, cp, out)
    _same(half, E.interaction_counts(c.texts, parts[1]))
    # More rows arrive, including copies of rows already counted.
    parts[0].coalesce(1).write.mode("append").parquet(f"{base}/interactions.parquet")
    parts[1].limit(40).coalesce(1).write.mode("append").parquet(f"{base}/interactions.parquet")
    full = S.interaction_counts_stream(spark, base, c.texts, cp, out)
    _same(full, E.interaction_counts(c.texts, c.interactions))


def test_streams_on_odd_tables_match_batch(spark, odd_dir):
    c = Catalog(spark, odd_dir)
    _same(S.run_interaction_counts_stream(spark, odd_dir), E.interaction_counts(c.texts, c.interactions))
    _same(S.run_interaction_state_stream(spark, odd_dir), X.apply_interactions(c.interactions, c.api_requests))


def test_state_stream_resumes_and_ignores_retries(spark, sf_small):
    c = Catalog(spark, sf_small)
    base = tempfile.mkdtemp(prefix="lectern-requests-")
    late, early = c.api_requests.randomSplit([0.4, 0.6], seed=23)
    early.coalesce(1).write.mode("append").parquet(f"{base}/api_requests.parquet")
    scratch = tempfile.mkdtemp(prefix="lectern-stream-")
    cp, out = f"{scratch}/cp", f"{scratch}/out"
    first = S.interaction_state_stream(spark, base, c.interactions, cp, out)
    _same(first, X.apply_interactions(c.interactions, early))
    # The rest arrives after a stop, with copies of requests already applied.
    late.coalesce(1).write.mode("append").parquet(f"{base}/api_requests.parquet")
    early.limit(100).coalesce(1).write.mode("append").parquet(f"{base}/api_requests.parquet")
    full = S.interaction_state_stream(spark, base, c.interactions, cp, out)
    _same(full, X.apply_interactions(c.interactions, c.api_requests))


def test_feed_stream_takes_late_rows_after_a_stop(spark, sf_small):
    c = Catalog(spark, sf_small)
    base = tempfile.mkdtemp(prefix="lectern-landing-")
    cutoff = "2023-06-01"
    newer = c.interactions.filter(F.col("interaction_date") >= cutoff)
    older = c.interactions.filter(F.col("interaction_date") < cutoff)
    newer.coalesce(1).write.mode("append").parquet(f"{base}/interactions.parquet")
    scratch = tempfile.mkdtemp(prefix="lectern-stream-")
    cp, out = f"{scratch}/cp", f"{scratch}/out"
    S.activity_feed_stream(spark, base, c.texts, c.authors, c.users, 4, E.DEFAULT_NOW, cp, out).count()
    # Older marks arrive late, after the stop.
    older.coalesce(1).write.mode("append").parquet(f"{base}/interactions.parquet")
    got = S.activity_feed_stream(spark, base, c.texts, c.authors, c.users, 4, E.DEFAULT_NOW, cp, out)
    _same(got, E.activity_feed(c.interactions, c.texts, c.authors, c.users, 4, E.DEFAULT_NOW))


def test_a_batch_is_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def watched(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    path = tempfile.mkdtemp(prefix="lectern-changelog-")
    rows = spark.range(100, numPartitions=4).mapInPandas(watched, "id long")
    log = S.Changelog(path, rows.schema)
    log.write_batch(rows, 0)
    assert (log.history(spark).count(), computed.value) == (100, 100)


def test_feed_state_keeps_nulls_last_and_ids_once(spark):
    marks = spark.createDataFrame([(1, "checks", 7, 5, 10), (2, "checks", 8, 5, None), (1, "checks", 7, 5, 10), (3, "watch", 9, 5, 30)],
                                  "interaction_id long, interaction_kind string, target_id long, user_id long, seconds long") \
        .withColumn("interaction_date", F.timestamp_seconds("seconds")).drop("seconds")
    base = tempfile.mkdtemp(prefix="lectern-feed-")
    marks.coalesce(1).write.parquet(f"{base}/interactions.parquet")
    log = S.Changelog(f"{base}/out", S.FEED_EVENT_SCHEMA)
    S.run_stream(S.feed_updates(S.table_stream(spark, base, "interactions"), 3), log, f"{base}/cp")
    assert [r["interaction_id"] for r in log.latest_groups(spark, ["user_id"]).orderBy("rank").collect()] == [3, 1, 2]
