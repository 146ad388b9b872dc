"""News for each user: on the authors, texts and lists they watch, and replies to their comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.text import split_list
from lectern.sources.tables import Catalog

SINCE = "2026-12-01T00:00:00Z"


def news_of_others(watched: DataFrame, news: DataFrame) -> DataFrame:
    """``user_id, target_id, news, latest`` of ``watched(user_id, target_id)``, without what the user wrote.

    ``news(target_id, id, writer, at)`` is summed up by writer first. All of a target's news less the
    user's own are the news of others, and the latest of these is that of one of its two latest writers,
    so no watcher meets every writer.
    """
    by_writer = news.groupBy("target_id", "writer").agg(F.countDistinct("id").alias("n"), F.max("at").alias("at"))
    turn = F.row_number().over(Window.partitionBy("target_id").orderBy(F.col("at").desc(), "writer"))
    latest = by_writer.withColumn("turn", turn).where(F.col("turn") <= 2)
    of_turn = lambda i, value: F.max(F.when(F.col("turn") == i, F.col(value)))
    latest = latest.groupBy("target_id").agg(of_turn(1, "writer").alias("last_writer"), of_turn(1, "at").alias("last"),
                                             of_turn(2, "at").alias("before"))
    whole = by_writer.groupBy("target_id").agg(F.sum("n").alias("whole")).join(latest, "target_id")
    own = by_writer.select("target_id", F.col("writer").alias("user_id"), F.col("n").alias("own"))
    return watched.join(whole, "target_id").join(own, ["target_id", "user_id"], "left").select(
        "user_id", "target_id", (F.col("whole") - F.coalesce("own", F.lit(0))).alias("news"),
        F.when(F.col("last_writer").eqNullSafe(F.col("user_id")), F.col("before")).otherwise(F.col("last")).alias("latest")) \
        .where(F.col("news") > 0)


def watch_digest(interactions: DataFrame, texts: DataFrame, comments: DataFrame, lists: DataFrame, list_elements: DataFrame,
                 since: str = SINCE) -> DataFrame:
    """``user_id, source, target_id, news, latest``: what is new since an instant, given with its offset from UTC.

    Sources are ``author`` (texts added), ``text`` (comments of others), ``list`` (elements added, by
    day) and ``reply`` (replies of others, by the user's own comment). Only targets with news are listed.
    """
    start = F.lit(since).cast("timestamp")
    midnight = lambda day: F.timestamp_seconds(F.unix_date(day) * F.lit(86400).cast("long"))  # UTC, whatever the session's time zone
    watched = lambda kind: interactions.where(F.col("interaction_kind") == kind).select("user_id", "target_id").dropna().distinct()
    nobody = F.lit(None).cast("long").alias("writer")

    added = texts.where(F.col("text_added_date") >= start).select(
        F.explode(F.array_distinct(split_list("author_id"))).alias("author"), F.col("text_id").alias("id"), nobody, F.col("text_added_date").alias("at"))
    # Only an id written as it is catalogued names an author.
    added = added.withColumn("target_id", F.expr("try_cast(author AS bigint)")).where(F.col("target_id").cast("string") == F.col("author"))
    written = comments.where((F.col("comment_created_at") >= start) & ~F.coalesce("comment_deleted", F.lit(False))).select(
        "comment_type", "comment_type_id", "parent_comment_id", F.col("comment_id").alias("id"), F.col("user_id").alias("writer"),
        F.col("comment_created_at").alias("at"))
    on_texts = written.where(F.col("comment_type") == "text").withColumnRenamed("comment_type_id", "target_id")
    elements = list_elements.where(midnight(F.col("element_added")) >= F.timestamp_seconds(F.floor(F.unix_seconds(start) / 86400) * 86400)) \
        .join(lists.where("list_deleted").select("list_id"), "list_id", "left_anti") \
        .select(F.col("list_id").alias("target_id"), F.col("element_id").alias("id"), nobody, midnight(F.col("element_added")).alias("at"))
    own = comments.select("user_id", F.col("comment_id").alias("target_id")).dropna().distinct()
    replies = written.where(F.col("parent_comment_id").isNotNull()).withColumnRenamed("parent_comment_id", "target_id")

    out = None
    for source, users, news in [("author", watched("author_watch"), added), ("text", watched("watch"), on_texts),
                                ("list", watched("list_watchlist"), elements), ("reply", own, replies)]:
        found = news_of_others(users, news.select("target_id", "id", "writer", "at")) \
            .select("user_id", F.lit(source).alias("source"), "target_id", "news", "latest")
        out = found if out is None else out.unionByName(found)
    return out


WATCH_DIGEST_SQL = f"""
WITH s AS (SELECT TIMESTAMPTZ '{SINCE}' AS since),
c AS (SELECT comments.* FROM comments, s WHERE comment_created_at >= since AND comment_deleted IS NOT TRUE),
t AS (SELECT text_id, text_added_date, unnest(string_split(author_id, ', ')) AS author FROM texts, s WHERE text_added_date >= since)
SELECT i.user_id, 'author' AS source, i.target_id, count(DISTINCT text_id) AS news, max(text_added_date) AS latest
FROM interactions i JOIN t ON author = CAST(i.target_id AS VARCHAR) WHERE interaction_kind = 'author_watch' AND i.user_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT i.user_id, 'text', i.target_id, count(DISTINCT comment_id), max(comment_created_at)
FROM interactions i JOIN c ON comment_type = 'text' AND comment_type_id = i.target_id AND c.user_id IS DISTINCT FROM i.user_id
WHERE interaction_kind = 'watch' AND i.user_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT i.user_id, 'list', i.target_id, count(DISTINCT element_id), max(CAST(element_added AS TIMESTAMP) AT TIME ZONE 'UTC')
FROM interactions i JOIN list_elements e ON e.list_id = i.target_id, s
WHERE interaction_kind = 'list_watchlist' AND i.user_id IS NOT NULL AND element_added >= CAST(since AT TIME ZONE 'UTC' AS DATE)
  AND i.target_id NOT IN (SELECT list_id FROM lists WHERE list_deleted AND list_id IS NOT NULL) GROUP BY ALL
UNION ALL
SELECT p.user_id, 'reply', p.comment_id, count(DISTINCT c.comment_id), max(c.comment_created_at)
FROM comments p JOIN c ON c.parent_comment_id = p.comment_id AND c.user_id IS DISTINCT FROM p.user_id
WHERE p.user_id IS NOT NULL GROUP BY ALL
"""


def run_watch_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return watch_digest(c.interactions, c.texts, c.comments, c.lists, c.list_elements)
