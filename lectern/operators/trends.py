"""Reader activity over time: rising texts and how long new users stay active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.dates import utc_date
from lectern.functions.labels import text_label, text_label_sql
from lectern.sources.tables import TEXT_KINDS, Catalog

TRENDING = 10


def trending_texts(interactions: DataFrame, texts: DataFrame, n: int = TRENDING) -> DataFrame:
    """``week, rank, text_id, label, readers, previous, gain``: for each week, the texts that gain most readers.

    A week begins on Monday (UTC). Readers are counted once a week whatever they mark; a week without
    readers counts 0. Ties go to more readers, then to the smaller id.
    """
    readers = interactions.where(F.col("interaction_kind").isin(TEXT_KINDS)).select(
        F.trunc(utc_date("interaction_date"), "week").alias("week"), F.col("target_id").alias("text_id"), "user_id").dropna() \
        .distinct().groupBy("week", "text_id").agg(F.count(F.lit(1)).alias("readers")) \
        .join(texts.select("text_id"), "text_id", "left_semi")
    before = readers.select(F.date_add("week", 7).alias("week"), "text_id", F.col("readers").alias("previous"))
    gains = readers.join(before, ["week", "text_id"], "left").na.fill(0, ["previous"]) \
        .withColumn("gain", F.col("readers") - F.col("previous")).where(F.col("gain") > 0)
    order = Window.partitionBy("week").orderBy(F.col("gain").desc(), F.col("readers").desc(), "text_id")
    best = gains.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return best.join(texts.select("text_id", text_label("full").alias("label")), "text_id") \
        .select("week", "rank", "text_id", "label", "readers", "previous", "gain")


TRENDING_TEXTS_SQL = text_label_sql("full", "t.", f"""
WITH r AS (SELECT CAST(date_trunc('week', interaction_date AT TIME ZONE 'UTC') AS DATE) AS week, target_id AS text_id, count(DISTINCT user_id) AS readers
           FROM interactions WHERE interaction_kind IN ('checks', 'watch', 'favorites', 'dislikes') AND user_id IS NOT NULL GROUP BY ALL),
g AS (SELECT r.*, coalesce(b.readers, 0) AS previous, r.readers - coalesce(b.readers, 0) AS gain
      FROM r LEFT JOIN r b ON b.text_id = r.text_id AND b.week = r.week - 7 WHERE r.text_id IN (SELECT text_id FROM texts)),
k AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY gain DESC, readers DESC, text_id) AS rank FROM g WHERE gain > 0)
SELECT k.week, CAST(k.rank AS INTEGER) AS rank, k.text_id, {{full_label}} AS label, k.readers, k.previous, k.gain
FROM k JOIN texts t USING (text_id) WHERE k.rank <= {TRENDING}
""")


def reader_retention(users: DataFrame, interactions: DataFrame, comments: DataFrame) -> DataFrame:
    """``cohort, month, users, active, share``: how many of a month's new users are active in each month since.

    Activity is any mark or comment. The grid runs to the last month in which anybody was active, with
    months without activity filled in.
    """
    month = lambda day: F.trunc(day, "month")
    joined = users.select("user_id", month("user_created").alias("cohort"))
    events = interactions.select("user_id", month(utc_date("interaction_date")).alias("month")) \
        .unionByName(comments.select("user_id", month(utc_date("comment_created_at")).alias("month"))).dropna().distinct()
    active = events.join(joined, "user_id").where(F.col("month") >= F.col("cohort")) \
        .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    sizes = joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("users"))
    last = active.agg(F.max("month")).first()[0]
    grid = sizes.where(F.col("cohort") <= F.lit(last)).withColumn(
        "month", F.explode(F.expr(f"sequence(cohort, greatest(cohort, date'{last or '1970-01-01'}'), interval 1 month)")))
    return grid.join(active, ["cohort", "month"], "left").na.fill(0, ["active"]) \
        .select("cohort", "month", "users", "active", (F.col("active") / F.col("users")).alias("share"))


READER_RETENTION_SQL = """
WITH u AS (SELECT user_id, CAST(date_trunc('month', user_created) AS DATE) AS cohort FROM users),
e AS (SELECT user_id, interaction_date AS t FROM interactions UNION ALL SELECT user_id, comment_created_at FROM comments),
a AS (SELECT cohort, CAST(date_trunc('month', t AT TIME ZONE 'UTC') AS DATE) AS month, count(DISTINCT user_id) AS active
      FROM e JOIN u USING (user_id) WHERE date_trunc('month', t AT TIME ZONE 'UTC') >= cohort GROUP BY ALL),
g AS (SELECT cohort, count(*) AS users, unnest(generate_series(cohort, (SELECT max(month) FROM a), INTERVAL 1 MONTH)) AS month FROM u GROUP BY cohort)
SELECT cohort, CAST(g.month AS DATE) AS month, users, coalesce(active, 0) AS active, coalesce(active, 0) / users AS share
FROM g LEFT JOIN a USING (cohort, month)
"""


def run_trending_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return trending_texts(c.interactions, c.texts)


def run_reader_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return reader_retention(c.users, c.interactions, c.comments)
