"""Reader engagement: mark counts, lists, comments, threads, profiles and feeds.

Marks are rows of the ``interactions`` table, whose kind says what the
target id points at. Counts are aggregated per target before they are
joined, so a hot text contributes one pre-aggregated row to each join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.dates import utc_date

from lectern.functions.entity import last_segment
from lectern.functions.labels import author_label, author_label_sql, text_label, text_label_sql
from lectern.functions.text import contains_ci, leading_integer
from lectern.operators.catalogue import viewer_author_watch, with_text_flags
from lectern.operators.joins import split_hot_join
from lectern.operators.ordering import global_positions, group_positions
from lectern.session import cut_lineage
from lectern.sources.tables import COMMENT_KINDS, LIST_KINDS, TEXT_KINDS, Catalog


def kind_counts(interactions: DataFrame, kinds: list[str], names: list[str] | None = None,
                key: str = "target_id") -> DataFrame:
    """(target, one count column per kind) over marks of those kinds."""
    names = names or kinds
    marks = interactions.filter(F.col("interaction_kind").isin(kinds) & F.col("target_id").isNotNull())
    return marks.groupBy(F.col("target_id").alias(key)).agg(
        *[F.count_if(F.col("interaction_kind") == k).alias(n) for k, n in zip(kinds, names)])


def interaction_counts(texts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Check, watch, favourite and dislike marks per text; 0 when none."""
    counts = kind_counts(interactions, TEXT_KINDS, key="text_id")
    return texts.select("text_id").join(counts, "text_id", "left") \
        .select("text_id", *[F.coalesce(k, F.lit(0)).cast("long").alias(k) for k in TEXT_KINDS])


INTERACTION_COUNTS_SQL = """
SELECT t.text_id, """ + ", ".join(
    f"(SELECT count(*) FROM interactions i WHERE i.target_id = t.text_id AND i.interaction_kind = '{k}') AS {k}"
    for k in TEXT_KINDS) + " FROM texts t"


def reader_counts_approx(texts: DataFrame, interactions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct readers per text over all text marks.

    HyperLogLog++ sketches merge by register maxima, so the estimate does not
    depend on row order or partitioning; small counts are kept exactly by the
    sketch's sparse form, and texts without marks read 0.
    """
    marks = interactions.filter(F.col("interaction_kind").isin(TEXT_KINDS) & F.col("target_id").isNotNull()
                                & F.col("user_id").isNotNull())
    est = marks.groupBy(F.col("target_id").alias("text_id")).agg(
        F.approx_count_distinct("user_id", rsd).alias("readers"))
    return texts.select("text_id").join(est, "text_id", "left") \
        .select("text_id", F.coalesce(F.col("readers"), F.lit(0)).cast("double").alias("readers"))


def interactors(interactions: DataFrame, users: DataFrame, kind: str = "checks") -> DataFrame:
    """Distinct (target_id, user_name) of the users who set marks of ``kind``."""
    marks = interactions.filter((F.col("interaction_kind") == kind) & F.col("target_id").isNotNull()) \
        .select("target_id", "user_id").distinct()
    return marks.join(users.select("user_id", "user_name"), "user_id", "left") \
        .select("target_id", "user_name").distinct()


INTERACTORS_SQL = """
SELECT DISTINCT i.target_id, u.user_name FROM interactions i LEFT JOIN users u USING (user_id)
WHERE i.interaction_kind = 'checks' AND i.target_id IS NOT NULL
"""

_LIST_COUNT_NAMES = ["watchlists", "likes", "dislikes"]


def _list_counts(interactions: DataFrame) -> DataFrame:
    return kind_counts(interactions, LIST_KINDS, _LIST_COUNT_NAMES, key="list_id")


def _false_if_null(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def list_directory(lists: DataFrame, users: DataFrame, interactions: DataFrame) -> DataFrame:
    """Official lists and owned personal lists with reaction counts."""
    official = lists.filter(F.col("list_id") < 0).select(
        "list_id", F.lit("official").alias("tab"), "list_name", "list_description", "list_type", "user_id",
        F.lit(None).cast("string").alias("user_name"),
        F.lit(False).alias("list_deleted"), F.lit(False).alias("list_private"))
    personal = lists.filter(F.col("list_id") > 0).join(users.select("user_id", "user_name"), "user_id").select(
        "list_id", F.lit("user").alias("tab"), "list_name", "list_description", "list_type", "user_id",
        "user_name", _false_if_null("list_deleted").alias("list_deleted"),
        _false_if_null("list_private").alias("list_private"))
    out = official.unionByName(personal).join(_list_counts(interactions), "list_id", "left")
    return out.select(*[c for c in out.columns if c not in _LIST_COUNT_NAMES],
                      *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["likes", "dislikes", "watchlists"]])


def _list_counts_sql() -> str:
    return ("(SELECT target_id AS list_id, count(*) FILTER (WHERE interaction_kind = 'list_like') AS likes, "
            "count(*) FILTER (WHERE interaction_kind = 'list_dislike') AS dislikes, "
            "count(*) FILTER (WHERE interaction_kind = 'list_watchlist') AS watchlists "
            "FROM interactions WHERE target_id IS NOT NULL GROUP BY target_id)")


LIST_DIRECTORY_SQL = f"""
WITH d AS (
  SELECT list_id, 'official' AS tab, list_name, list_description, list_type, user_id,
         CAST(NULL AS VARCHAR) AS user_name, false AS list_deleted, false AS list_private
  FROM lists WHERE list_id < 0
  UNION ALL
  SELECT l.list_id, 'user', l.list_name, l.list_description, l.list_type, l.user_id, u.user_name,
         coalesce(l.list_deleted, false), coalesce(l.list_private, false)
  FROM lists l JOIN users u ON u.user_id = l.user_id WHERE l.list_id > 0)
SELECT d.*, coalesce(c.likes, 0) AS likes, coalesce(c.dislikes, 0) AS dislikes,
       coalesce(c.watchlists, 0) AS watchlists
FROM d LEFT JOIN {_list_counts_sql()} c USING (list_id)
"""


def list_header(lists: DataFrame, users: DataFrame, interactions: DataFrame,
                list_ids: list[int] | None = None) -> DataFrame:
    """Chosen lists with attributes, optional owner and reaction counts."""
    chosen = lists if list_ids is None else lists.filter(F.col("list_id").isin(list(list_ids)))
    official = F.col("list_id") < 0
    out = chosen.join(users.select("user_id", "user_name"), "user_id", "left") \
        .join(_list_counts(interactions), "list_id", "left")
    return out.select(
        "list_id", "list_name", "list_description", "list_type",
        F.when(official, F.col("list_url")).alias("list_url"), "user_id", "user_name",
        F.when(official, F.lit(False)).otherwise(_false_if_null("list_deleted")).alias("list_deleted"),
        F.when(official, F.lit(False)).otherwise(_false_if_null("list_private")).alias("list_private"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["likes", "dislikes", "watchlists"]])


LIST_HEADER_SQL = f"""
SELECT l.list_id, l.list_name, l.list_description, l.list_type,
       CASE WHEN l.list_id < 0 THEN l.list_url END AS list_url, l.user_id, u.user_name,
       CASE WHEN l.list_id < 0 THEN false ELSE coalesce(l.list_deleted, false) END AS list_deleted,
       CASE WHEN l.list_id < 0 THEN false ELSE coalesce(l.list_private, false) END AS list_private,
       coalesce(c.likes, 0) AS likes, coalesce(c.dislikes, 0) AS dislikes, coalesce(c.watchlists, 0) AS watchlists
FROM lists l LEFT JOIN users u ON u.user_id = l.user_id LEFT JOIN {_list_counts_sql()} c USING (list_id)
"""


def user_list_flags(interactions: DataFrame) -> DataFrame:
    """Per (user, list): watchlisted, liked, disliked; one row even for like plus dislike."""
    marks = interactions.filter(F.col("interaction_kind").isin(LIST_KINDS) & F.col("target_id").isNotNull())
    return marks.groupBy("user_id", F.col("target_id").alias("list_id")).agg(
        F.max(F.col("interaction_kind") == "list_watchlist").alias("watchlist"),
        F.max(F.col("interaction_kind") == "list_like").alias("like"),
        F.max(F.col("interaction_kind") == "list_dislike").alias("dislike"))


USER_LIST_FLAGS_SQL = """
SELECT user_id, target_id AS list_id, bool_or(interaction_kind = 'list_watchlist') AS watchlist,
       bool_or(interaction_kind = 'list_like') AS "like", bool_or(interaction_kind = 'list_dislike') AS dislike
FROM interactions WHERE interaction_kind IN ('list_watchlist', 'list_like', 'list_dislike')
  AND target_id IS NOT NULL GROUP BY user_id, target_id
"""


def _elements_of(lists: DataFrame, elements: DataFrame, list_type: str) -> DataFrame:
    typed = lists.filter(F.col("list_type") == list_type).select("list_id")
    return elements.join(typed, "list_id", "left_semi")


def list_texts(lists: DataFrame, elements: DataFrame, texts: DataFrame, interactions: DataFrame,
               user_id: int = 0) -> DataFrame:
    """Items of text lists with label, leading author id, rank and viewer flags."""
    items = _elements_of(lists, elements, "texts")
    t = texts.select(F.col("text_id").alias("value"), text_label("full").alias("label"),
                     leading_integer("author_id").alias("first_author_id"))
    out = split_hot_join(items, t, "value", "inner").select("list_id", "element_id", "value", "order_rank", "label",
                                                           "first_author_id")
    return with_text_flags(out, interactions, user_id, on="value")


LIST_TEXTS_SQL = """
SELECT e.list_id, e.element_id, e.value, e.order_rank,
  t.text_title || CASE WHEN t.text_original_publication_year IS NULL THEN '' ELSE ' (' ||
    CASE WHEN t.text_original_publication_year < 0 THEN CAST(abs(t.text_original_publication_year) AS VARCHAR) || ' BC'
         ELSE CAST(t.text_original_publication_year AS VARCHAR) || ' AD' END || ')' END
    || ' - ' || coalesce(t.text_author, 'Unknown') AS label,
  TRY_CAST(regexp_extract(t.author_id, '^[0-9]+') AS BIGINT) AS first_author_id,
  false AS checks, false AS watch, false AS favorites, false AS dislikes
FROM list_elements e JOIN lists l ON l.list_id = e.list_id AND l.list_type = 'texts'
JOIN texts t ON t.text_id = e.value
"""


def list_authors(lists: DataFrame, elements: DataFrame, authors: DataFrame, interactions: DataFrame,
                 user_id: int = 0) -> DataFrame:
    """Items of author lists with life data, label, rank and the viewer's watch flag."""
    items = _elements_of(lists, elements, "authors")
    a = authors.select(F.col("author_id").alias("value"), author_label().alias("label"),
                       "author_birth_year", "author_death_year", "author_floruit")
    w = viewer_author_watch(interactions, user_id)
    out = items.join(a, "value").join(w, F.col("value") == w["__watch_id"], "left")
    return out.select("list_id", "element_id", "value", "order_rank", "label", "author_birth_year",
                      "author_death_year", "author_floruit", F.col("__watch_id").isNotNull().alias("watch"))


def list_membership(lists: DataFrame, elements: DataFrame, user_id: int, list_type: str,
                    value: int) -> DataFrame:
    """The user's live lists of a type; those holding ``value`` give one row per element."""
    live = lists.filter((F.col("user_id") == user_id) & (F.col("list_type") == list_type)
                        & ~F.col("list_deleted").eqNullSafe(True)).select("list_id", "list_name", "list_type")
    holding = elements.filter(F.col("value") == value).select("list_id", "element_id", "value")
    out = live.join(holding, "list_id", "left")
    return out.select("list_id", "list_name", "list_type",
                      F.coalesce("element_id", F.lit(0)).cast("long").alias("element_id"),
                      F.coalesce("value", F.lit(0)).cast("long").alias("value"),
                      F.col("element_id").isNotNull().alias("in_list"))


def lists_containing(lists: DataFrame, elements: DataFrame, users: DataFrame, kind: str = "text") -> DataFrame:
    """Every occurrence of an item in a list of its kind, with list and owner."""
    typed = lists.filter(F.col("list_type") == kind + "s").select("list_id", "list_name", "user_id")
    out = elements.select("value", "element_id", "list_id").join(typed, "list_id") \
        .join(users.select("user_id", "user_name"), "user_id", "left")
    return out.select("value", "element_id", "list_id", "list_name", "user_id", "user_name")


LISTS_CONTAINING_SQL = """
SELECT e.value, e.element_id, e.list_id, l.list_name, l.user_id, u.user_name
FROM list_elements e JOIN lists l ON l.list_id = e.list_id AND l.list_type = 'texts'
LEFT JOIN users u ON u.user_id = l.user_id
"""


LIST_AUTHORS_SQL = author_label_sql("a.", """
SELECT e.list_id, e.element_id, e.value, e.order_rank, {label} AS label, a.author_birth_year, a.author_death_year,
       a.author_floruit, false AS watch
FROM list_elements e JOIN authors a ON a.author_id = e.value
WHERE e.list_id IN (SELECT list_id FROM lists WHERE list_type = 'authors')
""")

LIST_MEMBERSHIP_SQL = """
WITH live AS (SELECT list_id, list_name, list_type FROM lists
              WHERE user_id = 1 AND list_type = 'texts' AND list_deleted IS NOT TRUE)
SELECT l.list_id, l.list_name, l.list_type, coalesce(e.element_id, 0) AS element_id, coalesce(e.value, 0) AS value,
       e.element_id IS NOT NULL AS in_list
FROM live l LEFT JOIN (SELECT list_id, element_id, value FROM list_elements WHERE value = 1) e USING (list_id)
"""


# --- comments ----------------------------------------------------------------

def comments_with_ratings(comments: DataFrame, interactions: DataFrame, users: DataFrame,
                          texts: DataFrame, user_id: int = 0) -> DataFrame:
    """Comments of users that exist, with rating sums, names, the viewer's rating and rank.

    ``rank`` orders a target's comments newest first; it is computed in one
    range-partitioned order, so a target with very many comments is spread
    over several tasks. Only keys and dates are put in order, not the comments.
    """
    ranks = group_positions(
        comments.select("comment_id", "user_id", "comment_type", "comment_type_id", "comment_created_at")
        .join(users.select("user_id"), "user_id", "left_semi"),
        ["comment_type", "comment_type_id"], [F.col("comment_created_at").desc(), F.col("comment_id").desc()], "rank")
    ratings = kind_counts(interactions, COMMENT_KINDS, ["likes", "dislikes"], key="comment_id")
    viewer = interactions.filter((F.col("user_id") == user_id) & F.lit(user_id != 0)
                                 & F.col("interaction_kind").isin(COMMENT_KINDS) & F.col("target_id").isNotNull()) \
        .groupBy(F.col("target_id").alias("comment_id")).agg(
            F.max(F.col("interaction_kind") == "comment_like").alias("__l"),
            F.max(F.col("interaction_kind") == "comment_dislike").alias("__d"))
    text_owner = texts.select(F.lit("text").alias("comment_type"), F.col("text_id").alias("comment_type_id"),
                              F.col("author_id").alias("author_id"))
    c = split_hot_join(comments, users.select("user_id", "user_name"), "user_id", "inner")
    out = (c.join(ratings, "comment_id", "left").join(viewer, "comment_id", "left")
           .join(text_owner, ["comment_type", "comment_type_id"], "left"))
    out = out.select(
        "comment_id", "comment_type", "comment_type_id", "parent_comment_id", "comment_content",
        "comment_created_at", "comment_deleted", "user_name",
        F.coalesce("likes", F.lit(0)).cast("long").alias("likes"),
        F.coalesce("dislikes", F.lit(0)).cast("long").alias("dislikes"),
        F.when(F.col("__l"), F.lit("like")).when(F.col("__d"), F.lit("dislike")).alias("user_interaction"),
        "author_id")
    return out.join(ranks.select("comment_id", "rank"), "comment_id")


COMMENTS_WITH_RATINGS_SQL = """
SELECT c.comment_id, c.comment_type, c.comment_type_id, c.parent_comment_id, c.comment_content,
       c.comment_created_at, c.comment_deleted, u.user_name,
       (SELECT count(*) FROM interactions i WHERE i.target_id = c.comment_id AND i.interaction_kind = 'comment_like') AS likes,
       (SELECT count(*) FROM interactions i WHERE i.target_id = c.comment_id AND i.interaction_kind = 'comment_dislike') AS dislikes,
       CAST(NULL AS VARCHAR) AS user_interaction,
       CASE WHEN c.comment_type = 'text' THEN t.author_id END AS author_id,
       row_number() OVER (PARTITION BY c.comment_type, c.comment_type_id
                          ORDER BY c.comment_created_at DESC, c.comment_id DESC) AS rank
FROM comments c JOIN users u ON u.user_id = c.user_id
LEFT JOIN texts t ON c.comment_type = 'text' AND t.text_id = c.comment_type_id
"""


def sibling_ranks(comments: DataFrame) -> DataFrame:
    """(comment_id, sibling rank): roots ranked per target, replies per parent, newest first.

    Replies are ranked among the replies to the same parent on the same
    target, since a reply on another target never joins the thread.
    """
    target = F.concat(F.col("comment_type"), F.lit("|"),
                      F.coalesce(F.col("comment_type_id").cast("string"), F.lit("-")))
    group = F.when(F.col("parent_comment_id").isNull(), F.concat(F.lit("r|"), target)) \
        .otherwise(F.concat(F.lit("p|"), F.col("parent_comment_id").cast("string"), F.lit("|"), target))
    keyed = comments.select("comment_id", "parent_comment_id", "comment_type", "comment_type_id",
                            "comment_created_at", group.alias("__sib"))
    return group_positions(keyed, ["__sib"], [F.col("comment_created_at").desc(), F.col("comment_id").desc()],
                           "sibling_rank").drop("__sib")


def without_circles(comments: DataFrame) -> DataFrame:
    """Comments less those that reply to each other in a circle and the replies below them.

    A circle needs a comment that replies to itself or to one with a higher id. Only if there is one are
    all comments followed up to their roots, by ids alone: one step, then two, then four. A comment at
    some distance from its root has a parent one step nearer, so once a round reaches no further root,
    what is left leads to none.
    """
    if comments.filter(F.col("parent_comment_id") >= F.col("comment_id")).isEmpty():
        return comments
    stored = comments.select(F.col("comment_id").alias("up"), F.lit(True).alias("known"))
    up = comments.select("comment_id", F.col("parent_comment_id").alias("up")).join(stored, "up", "left")
    up = cut_lineage(up.select("comment_id", F.when(F.col("known"), F.col("up")).alias("up")))  # a missing parent ends a chain
    left, before = up.filter(F.col("up").isNotNull()).count(), None
    while left and left != before:
        above = up.select(F.col("comment_id").alias("up"), F.col("up").alias("next"))
        up = cut_lineage(up.join(above, "up", "left").select("comment_id", F.col("next").alias("up")))
        left, before = up.filter(F.col("up").isNotNull()).count(), left
    return comments.join(up.filter(F.col("up").isNotNull()), "comment_id", "left_anti") if left else comments


def comment_threads(comments: DataFrame) -> DataFrame:
    """Reply forests as flat rows (comment, target, root_id, depth, path).

    Circles of replies are taken out first. Then pointer doubling: every comment starts with a jump to its parent and a
    path segment holding its own sibling rank. Each round, a comment whose
    jump is unresolved takes over its ancestor's jump and prepends the
    ancestor's segment, so the chain to the root is walked in about
    log2(depth) rounds whatever the depth. A chain that meets a missing
    parent or a reply on another target is invalid. Each
    round is checkpointed so the plan does not grow. In late rounds many
    comments jump to the root of a large thread; that key's shuffle partition
    is split by AQE's skew-join handling rather than by a per-round top-k.
    """
    ranked = sibling_ranks(without_circles(comments))
    nodes = ranked.select("comment_id", "parent_comment_id", "comment_type", "comment_type_id", "sibling_rank")
    parents = nodes.select(F.col("comment_id").alias("parent_comment_id"), F.col("comment_type").alias("__pt"),
                           F.col("comment_type_id").alias("__pid"), F.lit(True).alias("__found"))
    edge_ok = (F.col("parent_comment_id").isNull()
               | (F.coalesce(F.col("__found"), F.lit(False)) & (F.col("comment_type") == F.col("__pt"))
                  & F.col("comment_type_id").eqNullSafe(F.col("__pid"))))
    state = nodes.join(parents, "parent_comment_id", "left").select(
        "comment_id", "comment_type", "comment_type_id",
        F.col("parent_comment_id").alias("jump"),
        F.when(F.col("parent_comment_id").isNull(), F.col("comment_id")).alias("root_id"),
        F.when(F.col("parent_comment_id").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("depth"),
        F.array(F.col("sibling_rank").cast("int")).alias("path"),
        edge_ok.alias("ok"))
    state = cut_lineage(state)
    while not (pending := state.filter(F.col("jump").isNotNull() & F.col("ok"))).isEmpty():
        anc = state.select(F.col("comment_id").alias("jump"), F.col("jump").alias("__aj"),
                           F.col("root_id").alias("__ar"), F.col("depth").alias("__ad"),
                           F.col("path").alias("__ap"), F.col("ok").alias("__aok"))
        moved = pending.join(anc, "jump", "left").select(
            "comment_id", "comment_type", "comment_type_id",
            F.col("__aj").alias("jump"), F.col("__ar").alias("root_id"),
            (F.col("depth") + F.col("__ad")).alias("depth"),
            F.concat(F.col("__ap"), F.col("path")).alias("path"),
            (F.col("ok") & F.coalesce(F.col("__aok"), F.lit(False))).alias("ok"))
        settled = state.join(pending.select("comment_id"), "comment_id", "left_anti")
        state = cut_lineage(settled.unionByName(moved))
    out = state.filter(F.col("jump").isNull() & F.col("ok") & F.col("root_id").isNotNull())
    return out.select("comment_id", "comment_type", "comment_type_id", "root_id",
                      F.col("depth").cast("int").alias("depth"), "path")


COMMENT_THREADS_SQL = """
WITH RECURSIVE r AS (
  SELECT comment_id, parent_comment_id, comment_type, comment_type_id,
    CAST(row_number() OVER (PARTITION BY parent_comment_id IS NULL, parent_comment_id, comment_type, comment_type_id
                            ORDER BY comment_created_at DESC, comment_id DESC) AS INTEGER) AS rk
  FROM comments),
t AS (
  SELECT comment_id, comment_type, comment_type_id, comment_id AS root_id, 0 AS depth, [rk] AS path
  FROM r WHERE parent_comment_id IS NULL
  UNION ALL
  SELECT c.comment_id, c.comment_type, c.comment_type_id, t.root_id, t.depth + 1, list_append(t.path, c.rk)
  FROM r c JOIN t ON c.parent_comment_id = t.comment_id AND c.comment_type = t.comment_type
    AND c.comment_type_id IS NOT DISTINCT FROM t.comment_type_id)
SELECT comment_id, comment_type, comment_type_id, root_id, CAST(depth AS INTEGER) AS depth, path FROM t
"""


def comment_page(comments: DataFrame, interactions: DataFrame, users: DataFrame, texts: DataFrame,
                 comment_type: str, comment_type_id: int | None, user_id: int = 0) -> DataFrame:
    """One target's rated comments arranged as a thread, in display order."""
    if comment_type_id is None:
        mine = comments.filter((F.col("comment_type") == comment_type) & F.col("comment_type_id").isNull())
    else:
        mine = comments.filter((F.col("comment_type") == comment_type) & (F.col("comment_type_id") == comment_type_id))
    rated = comments_with_ratings(mine, interactions, users, texts, user_id)
    threads = comment_threads(mine).select("comment_id", "depth", "path")
    out = rated.join(threads, "comment_id").select(
        "comment_id", "user_name", "comment_content", "likes", "dislikes", "user_interaction", "depth", "path")
    return global_positions(out, [F.col("path").asc(), F.col("comment_id").asc()], "position")


# The comment section of text 1 for the anonymous viewer, in display order.
COMMENT_PAGE_SQL = f"""
WITH RECURSIVE m AS (SELECT * FROM comments WHERE comment_type = 'text' AND comment_type_id = 1),
r AS (SELECT m.*, CAST(row_number() OVER (
        PARTITION BY parent_comment_id IS NULL, parent_comment_id, comment_type, comment_type_id
        ORDER BY comment_created_at DESC, comment_id DESC) AS INTEGER) AS rk FROM m),
t AS (SELECT comment_id, comment_type, comment_type_id, 0 AS depth, [rk] AS path FROM r WHERE parent_comment_id IS NULL
      UNION ALL
      SELECT c.comment_id, c.comment_type, c.comment_type_id, t.depth + 1, list_append(t.path, c.rk)
      FROM r c JOIN t ON c.parent_comment_id = t.comment_id),
x AS (SELECT m.comment_id, u.user_name, m.comment_content,
        (SELECT count(*) FROM interactions i WHERE i.target_id = m.comment_id AND i.interaction_kind = 'comment_like')
          AS likes,
        (SELECT count(*) FROM interactions i WHERE i.target_id = m.comment_id AND i.interaction_kind = 'comment_dislike')
          AS dislikes,
        CAST(NULL AS VARCHAR) AS user_interaction, CAST(t.depth AS INTEGER) AS depth, t.path
      FROM m JOIN users u ON u.user_id = m.user_id JOIN t USING (comment_id))
SELECT *, row_number() OVER (ORDER BY path, comment_id) AS position FROM x
"""


# --- profiles ----------------------------------------------------------------

def profile_authors(interactions: DataFrame, authors: DataFrame) -> DataFrame:
    marks = interactions.filter((F.col("interaction_kind") == "author_watch") & F.col("target_id").isNotNull()) \
        .select("user_id", F.col("target_id").alias("author_id")).distinct()
    a = authors.select("author_id", "author_name", author_label().alias("label"),
                       last_segment("author_q").alias("author_q_bare"))
    return marks.join(a, "author_id", "left").select("user_id", "author_id", "author_name", "label",
                                                     "author_q_bare")


PROFILE_AUTHORS_SQL = author_label_sql("a.", """
SELECT m.user_id, m.author_id, a.author_name,
  CASE WHEN a.author_id IS NOT NULL THEN {label} END AS label,
  regexp_extract(a.author_q, '[^/]*$') AS author_q_bare
FROM (SELECT DISTINCT user_id, target_id AS author_id FROM interactions
      WHERE interaction_kind = 'author_watch' AND target_id IS NOT NULL) m
LEFT JOIN authors a USING (author_id)
""")


def profile_texts(interactions: DataFrame, texts: DataFrame) -> DataFrame:
    marks = interactions.filter(F.col("interaction_kind").isin(TEXT_KINDS)).select(
        "interaction_id", "user_id", F.col("interaction_kind").alias("section"),
        F.col("target_id").alias("text_id"), "interaction_date")
    t = texts.select("text_id", last_segment("text_q").alias("text_q_bare"), "author_id", "text_title")
    out = split_hot_join(marks, t, "text_id", "left")
    return out.select(
        "interaction_id", "user_id", "section", "text_id", "text_q_bare", "author_id",
        F.when(F.col("section").isin("watch", "checks"), F.col("text_title")).alias("text_title"),
        F.when(F.col("section") == "checks", utc_date("interaction_date")).alias("check_date"))


PROFILE_TEXTS_SQL = """
SELECT i.interaction_id, i.user_id, i.interaction_kind AS section, i.target_id AS text_id,
       regexp_extract(t.text_q, '[^/]*$') AS text_q_bare, t.author_id,
       CASE WHEN i.interaction_kind IN ('watch', 'checks') THEN t.text_title END AS text_title,
       CASE WHEN i.interaction_kind = 'checks' THEN CAST(i.interaction_date AT TIME ZONE 'UTC' AS DATE) END AS check_date
FROM interactions i LEFT JOIN texts t ON t.text_id = i.target_id
WHERE i.interaction_kind IN ('checks', 'watch', 'favorites', 'dislikes')
"""

_LIST_SECTIONS = {"list_watchlist": "watchlist", "list_like": "like", "list_dislike": "dislike"}


def profile_lists(lists: DataFrame, interactions: DataFrame, users: DataFrame) -> DataFrame:
    """Owned, watched, liked and disliked lists per user, deleted lists excluded."""
    section = F.create_map(*[x for k, v in _LIST_SECTIONS.items() for x in (F.lit(k), F.lit(v))])
    marked = interactions.filter(F.col("interaction_kind").isin(LIST_KINDS) & F.col("target_id").isNotNull()) \
        .select("user_id", section[F.col("interaction_kind")].alias("section"),
                F.col("target_id").alias("list_id")).distinct()
    owned = lists.filter(F.col("user_id").isNotNull()).select("user_id", F.lit("own").alias("section"), "list_id")
    attrs = lists.select("list_id", "list_name", "list_type", F.col("user_id").alias("owner_id"), "list_deleted")
    out = owned.unionByName(marked).join(attrs, "list_id", "left") \
        .filter(~F.col("list_deleted").eqNullSafe(True))
    owners = users.select(F.col("user_id").alias("owner_id"), F.col("user_name").alias("owner_name"))
    return out.join(owners, "owner_id", "left").select(
        "user_id", "section", "list_id", "list_name", "list_type", "owner_id", "owner_name")


PROFILE_LISTS_SQL = """
WITH m AS (
  SELECT user_id, 'own' AS section, list_id FROM lists WHERE user_id IS NOT NULL
  UNION
  SELECT DISTINCT user_id, CASE interaction_kind WHEN 'list_watchlist' THEN 'watchlist'
         WHEN 'list_like' THEN 'like' ELSE 'dislike' END, target_id
  FROM interactions WHERE interaction_kind IN ('list_watchlist', 'list_like', 'list_dislike') AND target_id IS NOT NULL)
SELECT m.user_id, m.section, m.list_id, l.list_name, l.list_type, l.user_id AS owner_id, u.user_name AS owner_name
FROM m LEFT JOIN lists l ON l.list_id = m.list_id LEFT JOIN users u ON u.user_id = l.user_id
WHERE l.list_deleted IS NOT TRUE
"""


def target_labels(texts: DataFrame, authors: DataFrame, lists: DataFrame) -> DataFrame:
    """(comment_type, comment_type_id, target_label) for every commentable item."""
    return (texts.select(F.lit("text").alias("comment_type"), F.col("text_id").alias("comment_type_id"),
                         text_label("full").alias("target_label"))
            .unionByName(authors.select(F.lit("author").alias("comment_type"),
                                        F.col("author_id").alias("comment_type_id"),
                                        author_label().alias("target_label")))
            .unionByName(lists.select(F.lit("list").alias("comment_type"), F.col("list_id").alias("comment_type_id"),
                                      F.col("list_name").alias("target_label"))))


def profile_comments(comments: DataFrame, texts: DataFrame, authors: DataFrame, lists: DataFrame) -> DataFrame:
    live = comments.filter(~F.col("comment_deleted").eqNullSafe(True))
    parents = comments.select(F.col("comment_id").alias("parent_comment_id"),
                              F.col("comment_content").alias("parent_content"))
    out = live.join(target_labels(texts, authors, lists), ["comment_type", "comment_type_id"], "left") \
        .join(parents, "parent_comment_id", "left")
    return out.select("user_id", "comment_id", "comment_type", "comment_type_id", "comment_content",
                      "comment_created_at", "target_label", "parent_content")


PROFILE_COMMENTS_SQL = text_label_sql("full", "t.", author_label_sql("a.", """
WITH lab AS (SELECT 'text' AS k, t.text_id AS id, {full_label} AS label FROM texts t
             UNION ALL SELECT 'author', a.author_id, {label} FROM authors a
             UNION ALL SELECT 'list', list_id, list_name FROM lists)
SELECT c.user_id, c.comment_id, c.comment_type, c.comment_type_id, c.comment_content, c.comment_created_at,
       lab.label AS target_label, p.comment_content AS parent_content
FROM comments c LEFT JOIN lab ON lab.k = c.comment_type AND lab.id = c.comment_type_id
LEFT JOIN comments p ON p.comment_id = c.parent_comment_id
WHERE c.comment_deleted IS NOT TRUE
"""))


def _nonempty(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr)


def user_profiles(users: DataFrame, interactions: DataFrame, authors: DataFrame, texts: DataFrame,
                  lists: DataFrame, comments: DataFrame) -> DataFrame:
    """One record per user with ten sections, each a sorted array of structs.

    Each family of sections (watched authors, the four text sections, the
    four list sections, comments) is one aggregation per user, joined on the
    user id.
    """
    out = users.select("user_id", "user_name")
    pa = profile_authors(interactions, authors).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("author_id", "author_name", "label", "author_q_bare")))
        .alias("watched_authors"))
    out = out.join(pa, "user_id", "left")
    pt = profile_texts(interactions, texts)
    text_item = F.struct("text_id", "interaction_id", "text_q_bare", "author_id", "text_title", "check_date")
    out = out.join(pt.groupBy("user_id").agg(*[
        _nonempty(F.array_sort(F.collect_list(F.when(F.col("section") == kind, text_item)))).alias(f"texts_{kind}")
        for kind in TEXT_KINDS]), "user_id", "left")
    pl = profile_lists(lists, interactions, users)
    list_item = F.struct("list_id", "list_name", "list_type", "owner_id", "owner_name")
    out = out.join(pl.groupBy("user_id").agg(*[
        _nonempty(F.array_sort(F.collect_list(F.when(F.col("section") == sec, list_item)))).alias(f"lists_{sec}")
        for sec in ["own", "watchlist", "like", "dislike"]]), "user_id", "left")
    pc = profile_comments(comments, texts, authors, lists).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("comment_id", "comment_type", "comment_type_id", "comment_content",
                                             "comment_created_at", "target_label", "parent_content")))
        .alias("comments"))
    return out.join(pc, "user_id", "left")


# --- activity feed and roster ------------------------------------------------

FEED_TYPES = {"watch": "watchlisted", "author_watch": "watchlisted", "checks": "checked",
              "favorites": "favorited", "dislikes": "disliked"}
# Fixed reference time of the default feed, after every stored event.
DEFAULT_NOW = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)


def age_string(event: Column, now: Column) -> Column:
    """``'<d> days <h> hours ago'``; d is UTC calendar days, h whole hours modulo 24."""
    d = F.datediff(utc_date(now), utc_date(event))
    micros = F.unix_micros(now) - F.unix_micros(event)
    h = F.floor(micros / 3_600_000_000) % 24
    return F.concat(F.when(d > 0, F.concat(d.cast("string"), F.lit(" days "))).otherwise(F.lit("")),
                    h.cast("long").cast("string"), F.lit(" hours ago"))


def feed_events(interactions: DataFrame) -> DataFrame:
    kinds = F.create_map(*[x for k, v in FEED_TYPES.items() for x in (F.lit(k), F.lit(v))])
    return interactions.filter(F.col("interaction_kind").isin(list(FEED_TYPES)) & F.col("target_id").isNotNull()) \
        .select("interaction_id", "user_id", "interaction_kind", kinds[F.col("interaction_kind")].alias("type"),
                "target_id", "interaction_date")


def newest_per_user(events: DataFrame, n: int) -> DataFrame:
    """The ``n`` latest events of each user with their rank.

    ``row_number() <= n`` lets Spark keep only n rows per user in each task
    before the shuffle, so a very active user costs n rows per task.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("interaction_date").desc(), F.col("interaction_id").desc())
    return events.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n) \
        .withColumn("rank", F.col("rank").cast("int"))


def feed_rows(top: DataFrame, texts: DataFrame, authors: DataFrame, users: DataFrame,
              now: dt.datetime) -> DataFrame:
    is_author = F.col("interaction_kind") == "author_watch"
    t = texts.select(F.col("text_id").alias("__tid"), "text_title", F.col("author_id").alias("__tauthor"))
    a = authors.select(F.col("author_id").alias("__aid"), "author_name")
    out = (top.join(t, (F.col("target_id") == F.col("__tid")) & ~is_author, "left")
           .join(a, (F.col("target_id") == F.col("__aid")) & is_author, "left")
           .join(users.select("user_id", "user_name"), "user_id", "left"))
    return out.select(
        "user_id", "user_name", "type",
        F.when(~is_author, F.col("target_id")).alias("text_id"),
        F.col("text_title"),
        F.when(is_author, F.col("target_id").cast("string")).otherwise(F.col("__tauthor")).alias("author_id"),
        F.col("author_name"),
        F.col("interaction_date").alias("up_date"),
        age_string(F.col("interaction_date"), F.lit(now).cast("timestamp")).alias("date_diff"),
        "rank")


def activity_feed(interactions: DataFrame, texts: DataFrame, authors: DataFrame, users: DataFrame,
                  n: int = 10, now: dt.datetime = DEFAULT_NOW, user_id: int | None = None,
                  type: str | None = None) -> DataFrame:
    """Each user's ``n`` newest reading events, typed, named and aged relative to ``now``."""
    ev = feed_events(interactions)
    if user_id is not None:
        ev = ev.filter(F.col("user_id") == user_id)
    if type is not None:
        ev = ev.filter(F.col("type") == type)
    return feed_rows(newest_per_user(ev, n), texts, authors, users, now)


def activity_feed_sql(n: int = 10, now: dt.datetime = DEFAULT_NOW) -> str:
    """Reference SQL for the activity feed of every user."""
    epoch = int(now.timestamp())
    day = now.astimezone(dt.timezone.utc).date().isoformat()
    kinds = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in FEED_TYPES.items())
    inlist = ", ".join(f"'{k}'" for k in FEED_TYPES)
    return f"""
WITH ev AS (SELECT interaction_id, user_id, interaction_kind, CASE interaction_kind {kinds} END AS type, target_id,
              interaction_date FROM interactions WHERE interaction_kind IN ({inlist}) AND target_id IS NOT NULL),
top AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY interaction_date DESC, interaction_id DESC)
                       AS INTEGER) AS rank FROM ev QUALIFY rank <= {n}),
x AS (SELECT top.*, date_diff('day', CAST(interaction_date AT TIME ZONE 'UTC' AS DATE), DATE '{day}') AS d,
        CAST(floor(({epoch} - epoch(interaction_date)) / 3600) AS BIGINT) % 24 AS h FROM top)
SELECT x.user_id, u.user_name, x.type, CASE WHEN x.interaction_kind <> 'author_watch' THEN x.target_id END AS text_id,
  t.text_title, CASE WHEN x.interaction_kind = 'author_watch' THEN CAST(x.target_id AS VARCHAR) ELSE t.author_id END
  AS author_id, a.author_name, x.interaction_date AS up_date,
  CASE WHEN x.d > 0 THEN CAST(x.d AS VARCHAR) || ' days ' ELSE '' END || CAST(x.h AS VARCHAR) || ' hours ago' AS date_diff,
  x.rank
FROM x LEFT JOIN texts t ON x.interaction_kind <> 'author_watch' AND t.text_id = x.target_id
LEFT JOIN authors a ON x.interaction_kind = 'author_watch' AND a.author_id = x.target_id
LEFT JOIN users u ON u.user_id = x.user_id
"""


def user_roster(users: DataFrame) -> DataFrame:
    """Users that are not deleted accounts or administrators and have a role."""
    keep = ~contains_ci("user_name", "deleted") & F.col("user_role").isNotNull() \
        & (F.col("user_role") != "administrator")
    return users.filter(keep).select("user_id", "user_name", "user_role", "user_created")


USER_ROSTER_SQL = """
SELECT user_id, user_name, user_role, user_created FROM users
WHERE NOT lower(user_name) LIKE '%deleted%' AND user_role IS NOT NULL AND user_role <> 'administrator'
"""


# --- popularity and counter checks -------------------------------------------

def author_popularity(authors: DataFrame, texts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Authors ranked by the distinct readers of their texts (whole-string author link).

    Marks are reduced to distinct (text, reader) pairs and then to distinct
    (author id string, reader) pairs before the author join, so a hot text
    or author adds one row per reader, not per mark.
    """
    readers = interactions.filter(F.col("interaction_kind").isin(TEXT_KINDS) & F.col("target_id").isNotNull()
                                  & F.col("user_id").isNotNull()) \
        .select(F.col("target_id").alias("text_id"), "user_id").distinct()
    by_key = readers.join(texts.select("text_id", F.col("author_id").alias("link_key"))
                          .filter(F.col("link_key").isNotNull()), "text_id") \
        .select("link_key", "user_id").distinct()
    counts = by_key.groupBy("link_key").agg(F.count(F.lit(1)).alias("readers"))
    a = authors.select("author_id", author_label().alias("label"),
                       F.col("author_id").cast("string").alias("link_key"))
    out = a.join(counts, "link_key").select("author_id", "label", F.col("readers").cast("long").alias("readers"))
    return global_positions(out, [F.col("readers").desc(), F.col("author_id").asc()], "rank")


AUTHOR_POPULARITY_SQL = author_label_sql("a.", """
WITH r AS (SELECT DISTINCT t.author_id AS k, i.user_id FROM interactions i JOIN texts t ON t.text_id = i.target_id
           WHERE i.interaction_kind IN ('checks', 'watch', 'favorites', 'dislikes') AND i.user_id IS NOT NULL
             AND t.author_id IS NOT NULL),
c AS (SELECT k, count(*) AS readers FROM r GROUP BY k)
SELECT a.author_id, {label} AS label, c.readers,
       row_number() OVER (ORDER BY c.readers DESC, a.author_id) AS rank
FROM authors a JOIN c ON c.k = CAST(a.author_id AS VARCHAR)
""")


def stale_comment_counters(comments: DataFrame, interactions: DataFrame) -> DataFrame:
    """Comments whose stored like or dislike counter differs from the count of rating marks."""
    counts = kind_counts(interactions, COMMENT_KINDS, ["likes", "dislikes"], key="comment_id")
    j = comments.select("comment_id", F.col("comment_likes").alias("stored_likes"),
                        F.col("comment_dislikes").alias("stored_dislikes")).join(counts, "comment_id", "left")
    out = j.select("comment_id", "stored_likes", F.coalesce("likes", F.lit(0)).cast("long").alias("likes"),
                   "stored_dislikes", F.coalesce("dislikes", F.lit(0)).cast("long").alias("dislikes"))
    return out.filter(~F.coalesce(F.col("stored_likes"), F.lit(0)).cast("long").eqNullSafe(F.col("likes"))
                      | ~F.coalesce(F.col("stored_dislikes"), F.lit(0)).cast("long").eqNullSafe(F.col("dislikes")))


STALE_COMMENT_COUNTERS_SQL = """
WITH c AS (SELECT target_id AS comment_id, count(*) FILTER (WHERE interaction_kind = 'comment_like') AS likes,
             count(*) FILTER (WHERE interaction_kind = 'comment_dislike') AS dislikes
           FROM interactions WHERE target_id IS NOT NULL GROUP BY target_id)
SELECT m.comment_id, m.comment_likes AS stored_likes, coalesce(c.likes, 0) AS likes,
       m.comment_dislikes AS stored_dislikes, coalesce(c.dislikes, 0) AS dislikes
FROM comments m LEFT JOIN c USING (comment_id)
WHERE coalesce(m.comment_likes, 0) <> coalesce(c.likes, 0) OR coalesce(m.comment_dislikes, 0) <> coalesce(c.dislikes, 0)
"""


# --- jobs --------------------------------------------------------------------

def run_interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return interaction_counts(c.texts, c.interactions)


def run_reader_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return reader_counts_approx(c.texts, c.interactions)


def run_interactors(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return interactors(c.interactions, c.users, "checks")


def run_list_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return list_directory(c.lists, c.users, c.interactions)


def run_list_header(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return list_header(c.lists, c.users, c.interactions)


def run_user_list_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_list_flags(Catalog(spark, data_dir).interactions)


def run_list_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return list_texts(c.lists, c.list_elements, c.texts, c.interactions, 0)


def run_list_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return list_authors(c.lists, c.list_elements, c.authors, c.interactions, 0)


# Default membership check: user 1's text lists, for text 1.
DEFAULT_MEMBERSHIP = (1, "texts", 1)


def run_list_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return list_membership(c.lists, c.list_elements, *DEFAULT_MEMBERSHIP)


def run_lists_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return lists_containing(c.lists, c.list_elements, c.users, "text")


def run_comments_with_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return comments_with_ratings(c.comments, c.interactions, c.users, c.texts, 0)


def run_comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return comment_threads(Catalog(spark, data_dir).comments)


# Default comment section: the comments on text 1.
DEFAULT_COMMENT_TARGET = ("text", 1, 0)


def run_comment_page(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    kind, target, viewer = DEFAULT_COMMENT_TARGET
    return comment_page(c.comments, c.interactions, c.users, c.texts, kind, target, viewer)


def run_profile_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return profile_authors(c.interactions, c.authors)


def run_profile_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return profile_texts(c.interactions, c.texts)


def run_profile_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return profile_lists(c.lists, c.interactions, c.users)


def run_profile_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return profile_comments(c.comments, c.texts, c.authors, c.lists)


def run_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return user_profiles(c.users, c.interactions, c.authors, c.texts, c.lists, c.comments)


def run_activity_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return activity_feed(c.interactions, c.texts, c.authors, c.users, 10, DEFAULT_NOW)


def run_user_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_roster(Catalog(spark, data_dir).users)


def run_author_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return author_popularity(c.authors, c.texts, c.interactions)


def run_stale_comment_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return stale_comment_counters(c.comments, c.interactions)
