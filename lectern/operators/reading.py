"""What users have read: progress in lists, a review of each year, and a report table with all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.dates import utc_date
from lectern.functions.text import split_list
from lectern.sources.tables import TEXT_KINDS, Catalog


def pieces(value: str) -> Column:
    """The distinct parts between commas, trimmed, without empty ones; an empty array for null."""
    parts = F.transform(F.split(F.coalesce(value, F.lit("")), ","), lambda x: F.trim(x))
    return F.array_distinct(F.filter(parts, lambda x: x != ""))


def items_read(followers: DataFrame, checks: DataFrame, items: DataFrame) -> DataFrame:
    """``user_id, list_id, at`` for every item of a followed list that its follower has read.

    Each follower and list starts from the fewer: the list's items or all that the user has read. A popular
    text in many lists would otherwise pair all its readers with all those lists, followed or not.
    """
    sized = followers.join(checks.groupBy("user_id").agg(F.count(F.lit(1)).alias("reads")), "user_id")
    short = sized.where(F.col("items") <= F.col("reads")).select("user_id", "list_id").join(items, "list_id").join(checks, ["user_id", "text_id"])
    long = sized.where(F.col("items") > F.col("reads")).select("user_id", "list_id").join(checks, "user_id").join(items, ["list_id", "text_id"])
    return short.select("user_id", "list_id", "at").unionByName(long.select("user_id", "list_id", "at"))


def list_progress(lists: DataFrame, list_elements: DataFrame, texts: DataFrame, interactions: DataFrame) -> DataFrame:
    """``user_id, list_id, items, checked, share, last_checked`` for every text list that a user owns, likes or watches.

    Deleted lists and lists without a catalogued text are left out. Repeated elements and marks count once.
    """
    live = lists.where((F.col("list_type") == "texts") & ~F.coalesce("list_deleted", F.lit(False))).select("list_id", "user_id")
    items = list_elements.select("list_id", F.col("value").alias("text_id")).distinct() \
        .join(texts.select("text_id"), "text_id", "left_semi").join(live, "list_id", "left_semi")
    sizes = items.groupBy("list_id").agg(F.count(F.lit(1)).alias("items"))
    marked = interactions.where(F.col("interaction_kind").isin("list_like", "list_watchlist")) \
        .select(F.col("target_id").alias("list_id"), "user_id")
    followers = live.unionByName(marked).dropna().distinct().join(sizes, "list_id")
    checks = interactions.where(F.col("interaction_kind") == "checks").groupBy("user_id", F.col("target_id").alias("text_id")) \
        .agg(F.max("interaction_date").alias("at")).join(followers, "user_id", "left_semi")
    read = items_read(followers, checks, items).groupBy("user_id", "list_id") \
        .agg(F.count(F.lit(1)).alias("checked"), F.max("at").alias("last_checked"))
    return followers.join(read, ["user_id", "list_id"], "left").na.fill(0, ["checked"]).select(
        "user_id", "list_id", "items", "checked", (F.col("checked") / F.col("items")).alias("share"), "last_checked")


LIST_PROGRESS_SQL = """
WITH l AS (SELECT list_id, user_id FROM lists WHERE list_type = 'texts' AND list_deleted IS NOT TRUE),
i AS (SELECT DISTINCT list_id, value FROM list_elements
      WHERE value IN (SELECT text_id FROM texts) AND list_id IN (SELECT list_id FROM l)),
f AS (SELECT user_id, list_id FROM l UNION
      SELECT user_id, target_id FROM interactions WHERE interaction_kind IN ('list_like', 'list_watchlist'))
SELECT f.user_id, f.list_id, count(DISTINCT i.value) AS items, count(DISTINCT c.target_id) AS checked,
       count(DISTINCT c.target_id) / count(DISTINCT i.value) AS share, max(c.interaction_date) AS last_checked
FROM f JOIN i USING (list_id)
LEFT JOIN interactions c ON c.interaction_kind = 'checks' AND c.user_id = f.user_id AND c.target_id = i.value
WHERE f.user_id IS NOT NULL GROUP BY f.user_id, f.list_id
"""


def year_in_review(interactions: DataFrame, texts: DataFrame) -> DataFrame:
    """``user_id, year, texts, authors, language, busiest_month, streak, streak_start``: a user's reading by calendar year (UTC).

    ``language`` is the one that most of the year's texts hold, ``streak`` the most days in a row with a
    text read. Ties go to the first language in binary order, the earliest month and the earliest run.
    """
    year = ["user_id", "year"]
    read = interactions.where(F.col("interaction_kind") == "checks") \
        .select("user_id", F.col("target_id").alias("text_id"), utc_date("interaction_date").alias("day")).dropna().distinct() \
        .join(texts.select("text_id"), "text_id", "left_semi").withColumn("year", F.year("day"))
    months = read.groupBy(*year, "text_id").agg(F.collect_set(F.month("day")).alias("months"))
    busiest = months.select(*year, F.explode("months").alias("month")).groupBy(*year, "month").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy(*year).agg(F.min(F.struct(-F.col("n"), "month"))["month"].alias("busiest_month"))
    held = months.select(*year, "text_id").join(
        texts.select("text_id", split_list("author_id").alias("by"), split_list("text_language").alias("languages")), "text_id")
    counts = held.select(*year, "text_id", F.explode_outer("by").alias("author")).groupBy(*year) \
        .agg(F.countDistinct("text_id").alias("texts"), F.countDistinct(F.nullif("author", F.lit(""))).alias("authors"))
    language = held.select(*year, "text_id", F.explode("languages").alias("language")).where(F.col("language") != "").distinct() \
        .groupBy(*year, "language").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy(*year).agg(F.min(F.struct(-F.col("n"), "language"))["language"].alias("language"))
    # Days in a row are equally far from their number within the year.
    turn = F.row_number().over(Window.partitionBy(*year).orderBy("day"))
    streak = read.select(*year, "day").distinct().withColumn("run", F.date_sub("day", turn)) \
        .groupBy(*year, "run").agg(F.count(F.lit(1)).alias("days"), F.min("day").alias("start")) \
        .groupBy(*year).agg(F.min(F.struct(-F.col("days"), "start", "days")).alias("best"))
    return counts.join(busiest, year).join(streak, year).join(language, year, "left").select(
        *year, "texts", "authors", "language", "busiest_month", F.col("best.days").cast("int").alias("streak"),
        F.col("best.start").alias("streak_start"))


# A run of days starts on a day without a reading on the day before, and ends likewise.
YEAR_IN_REVIEW_SQL = """
WITH r AS (SELECT DISTINCT user_id, target_id AS text_id, CAST(interaction_date AT TIME ZONE 'UTC' AS DATE) AS day FROM interactions
           WHERE interaction_kind = 'checks' AND user_id IS NOT NULL AND interaction_date IS NOT NULL AND target_id IN (SELECT text_id FROM texts)),
y AS (SELECT *, year(day) AS year, month(day) AS month FROM r),
m AS (SELECT user_id, year, month FROM y GROUP BY user_id, year, month
      QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(DISTINCT text_id) DESC, month) = 1),
p AS (SELECT DISTINCT user_id, year, text_id, unnest(string_split(text_language, ', ')) AS language FROM y JOIN texts USING (text_id)),
l AS (SELECT user_id, year, language FROM p WHERE language <> '' GROUP BY user_id, year, language
      QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY count(*) DESC, language) = 1),
a AS (SELECT user_id, year, count(DISTINCT author) AS authors
      FROM (SELECT user_id, year, unnest(string_split(author_id, ', ')) AS author FROM y JOIN texts USING (text_id)) WHERE author <> '' GROUP BY ALL),
d AS (SELECT DISTINCT user_id, year, day FROM y),
s AS (SELECT user_id, year, b.day AS streak_start, (SELECT min(e.day) FROM d e WHERE e.user_id = b.user_id AND e.year = b.year AND e.day >= b.day
        AND (e.user_id, e.year, e.day + 1) NOT IN (SELECT (user_id, year, day) FROM d)) - b.day + 1 AS streak
      FROM d b WHERE (user_id, year, day - 1) NOT IN (SELECT (user_id, year, day) FROM d)),
t AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY user_id, year ORDER BY streak DESC, streak_start) = 1)
SELECT user_id, CAST(year AS INTEGER) AS year, count(DISTINCT text_id) AS texts, coalesce(any_value(authors), 0) AS authors,
       any_value(language) AS language, CAST(any_value(m.month) AS INTEGER) AS busiest_month, CAST(any_value(streak) AS INTEGER) AS streak,
       any_value(streak_start) AS streak_start
FROM y JOIN m USING (user_id, year) JOIN t USING (user_id, year) LEFT JOIN l USING (user_id, year) LEFT JOIN a USING (user_id, year)
GROUP BY user_id, year
"""


def readership_cube(interactions: DataFrame, texts: DataFrame, authors: DataFrame) -> DataFrame:
    """``marks`` and ``readers`` by month, author nationality and text language, with every subtotal and the total.

    ``by_month``, ``by_nationality`` and ``by_language`` tell what a row is split by. A mark counts in each
    nationality and language of its text, but once where rows are not split by them.
    """
    together = lambda values: F.array_distinct(F.flatten(F.collect_set(values)))  # a repeated key has the values of all its rows
    nations = authors.groupBy(F.col("author_id").cast("string").alias("author_id")) \
        .agg(together(pieces("author_nationality")).alias("nations"))
    described = texts.select("text_id", "author_id", pieces("text_language").alias("languages")).join(nations, "author_id", "left") \
        .groupBy("text_id").agg(together("nations").alias("nations"), together("languages").alias("languages"))
    # One row for each user, month and text; then one for each user and combination of values.
    marks = interactions.where(F.col("interaction_kind").isin(TEXT_KINDS)) \
        .groupBy("user_id", F.col("target_id").alias("text_id"), F.trunc(utc_date("interaction_date"), "month").alias("month")) \
        .agg(F.count(F.lit(1)).alias("marks")).join(described, "text_id")

    def options(values: Column, flag: str, name: str) -> Column:
        """The value's rows split by this dimension, and the one that is not."""
        split = F.transform(values, lambda x: F.struct(F.lit(True).alias(flag), x.alias(name)))
        whole = F.array(F.struct(F.lit(False).alias(flag), F.lit(None).cast("string").alias(name)))
        return F.explode(F.concat(split, whole))

    some = lambda values: F.when(F.size(values) > 0, F.col(values)).otherwise(F.array(F.lit(None).cast("string")))
    split = marks.withColumn("m", options(F.array(F.col("month").cast("string")), "by_month", "month")) \
        .withColumn("n", options(some("nations"), "by_nationality", "nationality")) \
        .withColumn("l", options(some("languages"), "by_language", "language")) \
        .select("user_id", "marks", "m.*", "n.*", "l.*")
    keys = ["by_month", "by_nationality", "by_language", "month", "nationality", "language"]
    return split.groupBy(*keys, "user_id").agg(F.sum("marks").alias("marks")).groupBy(*keys) \
        .agg(F.sum("marks").alias("marks"), F.count("user_id").alias("readers")).withColumn("month", F.col("month").cast("date"))


READERSHIP_CUBE_SQL = """
WITH t AS (SELECT t.text_id, nullif(trim(n), '') AS nationality, nullif(trim(l), '') AS language
           FROM (SELECT text_id, author_id, unnest(string_split(coalesce(text_language, ''), ',')) AS l FROM texts) t
           LEFT JOIN (SELECT author_id, unnest(string_split(coalesce(author_nationality, ''), ',')) AS n FROM authors) a
             ON CAST(a.author_id AS VARCHAR) = t.author_id),
d AS (SELECT DISTINCT text_id, nationality, language FROM t
      QUALIFY (nationality IS NOT NULL OR max(nationality) OVER (PARTITION BY text_id) IS NULL)
          AND (language IS NOT NULL OR max(language) OVER (PARTITION BY text_id) IS NULL)),
m AS (SELECT row_number() OVER () AS mark, user_id, target_id AS text_id,
             CAST(date_trunc('month', interaction_date AT TIME ZONE 'UTC') AS DATE) AS month
      FROM interactions WHERE interaction_kind IN ('checks', 'watch', 'favorites', 'dislikes'))
SELECT grouping(month) = 0 AS by_month, grouping(nationality) = 0 AS by_nationality, grouping(language) = 0 AS by_language,
       month, nationality, language, count(DISTINCT mark) AS marks, count(DISTINCT user_id) AS readers
FROM m JOIN d USING (text_id) GROUP BY CUBE (month, nationality, language)
"""


def run_list_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return list_progress(c.lists, c.list_elements, c.texts, c.interactions)


def run_year_in_review(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return year_in_review(c.interactions, c.texts)


def run_readership_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return readership_cube(c.interactions, c.texts, c.authors)
