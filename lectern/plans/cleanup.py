"""Jobs that keep the references between tables whole: merging duplicate authors, removing orphans."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.references import author_reference_changes, orphan_rows, with_changes
from lectern.plans.snapshots import write_snapshot
from lectern.sources.tables import Catalog


def merge_duplicate_authors(authors: DataFrame, texts: DataFrame, interactions: DataFrame, lists: DataFrame,
                            elements: DataFrame, comments: DataFrame) -> dict[str, DataFrame]:
    """Merge every duplicate author into the one that is kept and write the tables that change.

    The result holds the new tables, the removed authors (``merged_authors``) and the list of changed
    values (``author_merges``). Merging the result again changes nothing.
    """
    changes = write_snapshot(author_reference_changes(authors, texts, interactions, lists, elements, comments), "author_merges")
    gone = changes.where(F.col("table_name") == "authors").select(F.col("row_id").alias("author_id"))
    out = {"author_merges": changes,
           "merged_authors": write_snapshot(authors.join(gone, "author_id", "left_semi"), "merged_authors"),
           "authors": write_snapshot(authors.join(gone, "author_id", "left_anti"), "authors")}
    for table, rows, column in [("texts", texts, "author_id"), ("interactions", interactions, "target_id"),
                                ("list_elements", elements, "value"), ("comments", comments, "comment_type_id")]:
        out[table] = write_snapshot(with_changes(table, rows, column, changes), table)
    return out


# Values changed by merging duplicate authors.
MERGE_DUPLICATE_AUTHORS_SQL = """
WITH g AS (SELECT split_part(author_name, ', ', 1) AS n, author_birth_year AS y,
             arg_min(author_id, (author_q IS NULL, author_q, author_id)) AS kept
           FROM authors WHERE author_name IS NOT NULL AND author_birth_year IS NOT NULL GROUP BY 1, 2),
m AS (SELECT a.author_id AS old, g.kept FROM authors a
      JOIN g ON g.n = split_part(a.author_name, ', ', 1) AND g.y = a.author_birth_year AND g.kept <> a.author_id),
p AS (SELECT text_id, author_id, unnest(string_split(author_id, ', ')) AS piece,
             generate_subscripts(string_split(author_id, ', '), 1) AS place FROM texts WHERE author_id <> ''),
r AS (SELECT text_id, author_id, coalesce(CAST(m.kept AS VARCHAR), piece) AS piece, min(place) AS place,
             bool_or(m.kept IS NOT NULL) AS hit
      FROM p LEFT JOIN m ON CAST(m.old AS VARCHAR) = p.piece GROUP BY ALL)
SELECT 'authors' AS table_name, old AS row_id, CAST(old AS VARCHAR) AS old_value, CAST(kept AS VARCHAR) AS new_value FROM m
UNION ALL SELECT 'texts', text_id, author_id, string_agg(piece, ', ' ORDER BY place) FROM r GROUP BY text_id, author_id HAVING bool_or(hit)
UNION ALL SELECT 'interactions', interaction_id, CAST(old AS VARCHAR), CAST(kept AS VARCHAR) FROM interactions
  JOIN m ON target_id = old WHERE interaction_kind = 'author_watch'
UNION ALL SELECT 'list_elements', element_id, CAST(old AS VARCHAR), CAST(kept AS VARCHAR) FROM list_elements
  JOIN m ON value = old WHERE list_id IN (SELECT list_id FROM lists WHERE list_type = 'authors')
UNION ALL SELECT 'comments', comment_id, CAST(old AS VARCHAR), CAST(kept AS VARCHAR) FROM comments
  JOIN m ON comment_type_id = old WHERE comment_type = 'author'
"""


def orphan_cleanup(c: Catalog | dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Move the orphans of every community table to a side table and write the table without them.

    The result holds the new tables, the side tables (``<table>_orphans``) and one table of all
    ``orphans``. Cleaning the result again finds none.
    """
    stored = {name: c[name] if isinstance(c, dict) else getattr(c, name) for name in (
        "users", "user_sessions", "interactions", "lists", "list_elements", "comments", "texts", "authors")}
    found = orphan_rows(*stored.values())
    orphans = write_snapshot(reduce(DataFrame.unionByName, [
        rows.select(F.lit(table).alias("table_name"), "row_id", "direct") for table, rows in found.items()]), "orphans")
    out = {"orphans": orphans}
    for table in found:
        key = stored[table].columns[0]
        mine = orphans.where(F.col("table_name") == table).select(F.col("row_id").alias(key))
        out[f"{table}_orphans"] = write_snapshot(stored[table].join(mine, key, "left_semi"), f"{table}_orphans")
        out[table] = write_snapshot(stored[table].join(mine, key, "left_anti"), table)
    return out


# Orphans, found by following references from rows whose reference is missing.
ORPHAN_CLEANUP_SQL = """
WITH RECURSIVE refs AS (
  SELECT 'user_sessions' AS t, user_session_id AS id, 'users' AS rt, user_id AS rid FROM user_sessions
  UNION ALL SELECT 'interactions', interaction_id, 'users', user_id FROM interactions
  UNION ALL SELECT 'comments', comment_id, 'users', user_id FROM comments
  UNION ALL SELECT 'lists', list_id, 'users', user_id FROM lists WHERE list_id > 0
  UNION ALL SELECT 'list_elements', element_id, 'lists', list_id FROM list_elements
  UNION ALL SELECT 'list_elements', element_id, list_type, value FROM list_elements JOIN lists USING (list_id)
  UNION ALL SELECT 'comments', comment_id, 'comments', parent_comment_id FROM comments
  UNION ALL SELECT 'comments', comment_id, comment_type || 's', comment_type_id FROM comments
  UNION ALL SELECT 'interactions', interaction_id, CASE
    WHEN interaction_kind IN ('checks', 'watch', 'favorites', 'dislikes') THEN 'texts' WHEN interaction_kind = 'author_watch' THEN 'authors'
    WHEN starts_with(interaction_kind, 'list_') THEN 'lists' WHEN starts_with(interaction_kind, 'comment_') THEN 'comments' END, target_id
  FROM interactions),
known AS (SELECT 'users' AS rt, user_id AS rid FROM users UNION ALL SELECT 'texts', text_id FROM texts UNION ALL SELECT 'authors', author_id FROM authors
  UNION ALL SELECT 'lists', list_id FROM lists UNION ALL SELECT 'comments', comment_id FROM comments),
used AS (SELECT * FROM refs WHERE rid IS NOT NULL AND rt IN ('users', 'texts', 'authors', 'lists', 'comments')),
missing AS (SELECT DISTINCT t, id FROM used ANTI JOIN known USING (rt, rid)),
o AS (SELECT t, id FROM missing UNION SELECT used.t, used.id FROM o JOIN used ON used.rt = o.t AND used.rid = o.id)
SELECT o.t AS table_name, o.id AS row_id, (o.t, o.id) IN (SELECT (t, id) FROM missing) AS direct FROM o
"""


# --- jobs ----------------------------------------------------------------------

def run_merge_duplicate_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return merge_duplicate_authors(c.authors, c.texts, c.interactions, c.lists, c.list_elements, c.comments)["author_merges"]


def run_orphan_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    return orphan_cleanup(Catalog(spark, data_dir))["orphans"]
