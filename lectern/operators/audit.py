"""Constraint audit of the community tables: keys, uniqueness, not-null and references."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources.tables import AUTHOR_KINDS, COMMENT_KINDS, LIST_KINDS, TEXT_KINDS, Catalog

AUDITED = ["users", "user_sessions", "interactions", "lists", "list_elements", "comments"]
OUT = ["table_name", "rule", "column_name", "bad_value"]


def _v(c) -> F.Column:
    return F.col(c).cast("string") if isinstance(c, str) else c.cast("string")


def primary_key_violations(name: str, df: DataFrame) -> DataFrame:
    key = df.columns[0]
    return df.filter(F.col(key).isNotNull()).groupBy(key).count().filter(F.col("count") > 1).select(
        F.lit(name).alias("table_name"), F.lit("primary_key").alias("rule"), F.lit(key).alias("column_name"),
        _v(key).alias("bad_value"))


def not_null_violations(name: str, df: DataFrame, columns: list[str]) -> DataFrame:
    key = df.columns[0]
    parts = [df.filter(F.col(c).isNull()).select(
        F.lit(name).alias("table_name"), F.lit("not_null").alias("rule"), F.lit(c).alias("column_name"),
        _v(key).alias("bad_value")) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unique_violations(name: str, df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNotNull()).groupBy(column).count().filter(F.col("count") > 1).select(
        F.lit(name).alias("table_name"), F.lit("unique").alias("rule"), F.lit(column).alias("column_name"),
        _v(column).alias("bad_value"))


def foreign_key_violations(name: str, df: DataFrame, column: str, ref: DataFrame, ref_col: str) -> DataFrame:
    """Distinct values without a match; a hot value is looked up once."""
    keys = ref.select(F.col(ref_col).alias(column)).filter(F.col(column).isNotNull())
    return df.filter(F.col(column).isNotNull()).select(column).distinct().join(keys, column, "left_anti").select(
        F.lit(name).alias("table_name"), F.lit("foreign_key").alias("rule"), F.lit(column).alias("column_name"),
        _v(column).alias("bad_value"))


def constraint_audit(users: DataFrame, sessions: DataFrame, interactions: DataFrame, lists: DataFrame,
                     elements: DataFrame, comments: DataFrame, texts: DataFrame, authors: DataFrame) -> DataFrame:
    """Distinct (table, rule, column, bad value) rows for every violated constraint."""
    tables = dict(zip(AUDITED, [users, sessions, interactions, lists, elements, comments]))
    parts = [primary_key_violations(n, df) for n, df in tables.items()]
    for n, df in tables.items():
        parts.append(not_null_violations(n, df, [df.columns[0]] + (["user_name", "user_email"] if n == "users" else [])))
    parts += [unique_violations("users", users, "user_name"), unique_violations("users", users, "user_email")]
    for n, df in [("user_sessions", sessions), ("interactions", interactions), ("comments", comments),
                  ("lists", lists.filter(F.col("list_id") > 0))]:
        parts.append(foreign_key_violations(n, df, "user_id", users, "user_id"))
    parts.append(foreign_key_violations("list_elements", elements, "list_id", lists, "list_id"))
    parts.append(foreign_key_violations("comments", comments, "parent_comment_id", comments, "comment_id"))
    for kinds, ref, ref_col in [(TEXT_KINDS, texts, "text_id"), (AUTHOR_KINDS, authors, "author_id"),
                                (LIST_KINDS, lists, "list_id"), (COMMENT_KINDS, comments, "comment_id")]:
        parts.append(foreign_key_violations("interactions", interactions.filter(F.col("interaction_kind").isin(kinds)),
                                            "target_id", ref, ref_col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _audit_sql() -> str:
    firsts = {"users": "user_id", "user_sessions": "user_session_id", "interactions": "interaction_id",
              "lists": "list_id", "list_elements": "element_id", "comments": "comment_id"}
    parts = []
    for t, k in firsts.items():
        parts.append(f"SELECT '{t}', 'primary_key', '{k}', CAST({k} AS VARCHAR) FROM {t} WHERE {k} IS NOT NULL "
                     f"GROUP BY {k} HAVING count(*) > 1")
        cols = [k] + (["user_name", "user_email"] if t == "users" else [])
        for c in cols:
            parts.append(f"SELECT '{t}', 'not_null', '{c}', CAST({k} AS VARCHAR) FROM {t} WHERE {c} IS NULL")
    for c in ("user_name", "user_email"):
        parts.append(f"SELECT 'users', 'unique', '{c}', {c} FROM users WHERE {c} IS NOT NULL GROUP BY {c} "
                     f"HAVING count(*) > 1")
    for t, extra in [("user_sessions", ""), ("interactions", ""), ("comments", ""), ("lists", " AND list_id > 0")]:
        parts.append(f"SELECT '{t}', 'foreign_key', 'user_id', CAST(user_id AS VARCHAR) FROM {t} "
                     f"WHERE user_id IS NOT NULL{extra} AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)")
    parts.append("SELECT 'list_elements', 'foreign_key', 'list_id', CAST(list_id AS VARCHAR) FROM list_elements "
                 "WHERE list_id IS NOT NULL AND list_id NOT IN (SELECT list_id FROM lists WHERE list_id IS NOT NULL)")
    parts.append("SELECT 'comments', 'foreign_key', 'parent_comment_id', CAST(parent_comment_id AS VARCHAR) FROM comments "
                 "WHERE parent_comment_id IS NOT NULL AND parent_comment_id NOT IN "
                 "(SELECT comment_id FROM comments WHERE comment_id IS NOT NULL)")
    for kinds, ref, col in [(TEXT_KINDS, "texts", "text_id"), (AUTHOR_KINDS, "authors", "author_id"),
                            (LIST_KINDS, "lists", "list_id"), (COMMENT_KINDS, "comments", "comment_id")]:
        ks = ", ".join(f"'{k}'" for k in kinds)
        parts.append(f"SELECT 'interactions', 'foreign_key', 'target_id', CAST(target_id AS VARCHAR) FROM interactions "
                     f"WHERE interaction_kind IN ({ks}) AND target_id IS NOT NULL AND target_id NOT IN "
                     f"(SELECT {col} FROM {ref} WHERE {col} IS NOT NULL)")
    return ("SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts) + ") AS v(table_name, rule, column_name, bad_value)")


CONSTRAINT_AUDIT_SQL = _audit_sql()


def run_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return constraint_audit(c.users, c.user_sessions, c.interactions, c.lists, c.list_elements, c.comments,
                            c.texts, c.authors)
