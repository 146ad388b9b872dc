"""Accounts over time: who held which name, email and role, and what a batch of requests makes of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators.changes import USER_FIELDS, accept_sign_ups, parsed_requests_sql, sign_ups, user_field_changes
from lectern.operators.joins import split_hot_join
from lectern.operators.ordering import group_positions, max_id
from lectern.session import cut_lineage
from lectern.sources.requests import field, long_field, parse_bodies, route_changes
from lectern.sources.tables import Catalog


def account_history(users: DataFrame, api_requests: DataFrame) -> DataFrame:
    """``user_id, field, span, value, from_seq, from_ts, to_seq``: the values that each user held in turn.

    A field's first span holds the stored value and has no start; each change to another value begins a
    new span. Rows are numbered by user and field, and each is compared with the one numbered before
    it, so a user with very many changes is spread over many tasks.
    """
    key = ["user_id", "field"]
    parsed, _ = parse_bodies(api_requests)
    stored = [users.select("user_id", F.lit(c).alias("field"), F.col(c).alias("value"), F.lit(None).cast("long").alias("from_seq"),
                           F.lit(None).cast("timestamp").alias("from_ts")) for c in USER_FIELDS]
    changes = user_field_changes(parsed).select("user_id", F.col("column").alias("field"), "value", F.col("seq").alias("from_seq"),
                                                F.col("ts").alias("from_ts"))
    rows = reduce(DataFrame.unionByName, stored).unionByName(changes.join(users.select("user_id"), "user_id", "left_semi"))
    order = [F.col("from_seq").asc_nulls_first()]
    placed = cut_lineage(group_positions(rows, key, order, "place"))
    before = placed.select(*key, (F.col("place") + 1).alias("place"), F.col("value").alias("held"))
    begun = placed.join(before, [*key, "place"], "left").where((F.col("place") == 1) | ~F.col("value").eqNullSafe(F.col("held")))
    spans = cut_lineage(group_positions(begun.drop("place", "held"), key, order, "span"))
    after = spans.select(*key, (F.col("span") - 1).alias("span"), F.col("from_seq").alias("to_seq"))
    return spans.join(after, [*key, "span"], "left").select(
        *key, F.col("span").cast("int").alias("span"), "value", "from_seq", "from_ts", "to_seq")


def held_at(seq: str) -> F.Column:
    """Whether a span of the account history holds at a request."""
    return (F.col("from_seq").isNull() | (F.col("from_seq") < F.col(seq))) & (F.col("to_seq").isNull() | (F.col("to_seq") > F.col(seq)))


def apply_account_requests(users: DataFrame, sessions: DataFrame, api_requests: DataFrame, archive: DataFrame | None = None
                           ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(users, sessions, archive) after all requests on accounts, as if applied one at a time.

    A deletion counts if the user has the given name at that moment; later changes to the user do
    nothing. A sign-up counts if nobody has its name or email at that moment. New users get ids above
    all stored and deleted ones, and no request of the same batch refers to them.
    """
    parsed, _ = parse_bodies(api_requests)
    history = cut_lineage(account_history(users, api_requests))
    names = history.where(F.col("field") == "user_name")
    deletions = route_changes(parsed, "/delete_user", {"who": long_field("user_id"), "name": field("user_name")}, require_user=False) \
        .select(F.col("who").alias("user_id"), F.col("name").alias("value"), "seq", "ts")
    gone = cut_lineage(deletions.join(names, ["user_id", "value"]).where(held_at("seq")).groupBy("user_id")
                       .agg(F.min("seq").alias("gone_seq"), F.min_by("ts", "seq").alias("archived_at")))

    ended = history.join(gone, "user_id", "left").where(
        F.col("gone_seq").isNull() | F.col("from_seq").isNull() | (F.col("from_seq") < F.col("gone_seq"))) \
        .withColumn("to_seq", F.least("to_seq", "gone_seq"))
    last = ended.groupBy("user_id", "gone_seq", "archived_at").agg(*[
        F.max_by(F.struct("value"), F.when(F.col("field") == c, F.col("span")))["value"].alias(f"new_{c}") for c in USER_FIELDS])
    settled = cut_lineage(users.join(last, "user_id").select(
        *[F.col(f"new_{c}").alias(c) if c in USER_FIELDS else F.col(c) for c in users.columns], "archived_at", "gone_seq"))

    free = sign_ups(parsed)
    for name in ("user_name", "user_email"):
        taken = ended.where((F.col("field") == name) & F.col("value").isNotNull()).select(F.col("value").alias(name), "from_seq", "to_seq")
        free = free.join(free.join(taken, name).where(held_at("seq")).select("seq"), "seq", "left_anti")
    top = max(max_id(table, "user_id") for table in (users, archive) if table is not None)
    new = accept_sign_ups(free, top).select(
        *[F.col(c) if c in [*USER_FIELDS, "user_id", "user_created"] else F.lit(None).cast(users.schema[c].dataType).alias(c) for c in users.columns])

    deleted = settled.where(F.col("gone_seq").isNotNull()).select(*users.columns, "archived_at")
    left = sessions.join(deleted.select("user_id"), "user_id", "left_anti").select(sessions.columns)
    kept = deleted if archive is None else deleted.unionByName(archive.join(deleted.select("user_id"), "user_id", "left_anti").select(deleted.columns))
    return settled.where(F.col("gone_seq").isNull()).select(users.columns).unionByName(new), left, kept


# Spans found with window functions over the stored values and all changes.
ACCOUNT_HISTORY_SQL = f"""
WITH c AS (
  SELECT user_id, json_extract_string(j, '$.column') AS field, json_extract_string(j, '$.value') AS value, seq, ts
  FROM {parsed_requests_sql('/update_user_data')}
  UNION ALL SELECT TRY_CAST(json_extract_string(j, '$.target_user_id') AS BIGINT), 'user_role', json_extract_string(j, '$.role'), seq, ts
  FROM {parsed_requests_sql('/update_user_role', False)}),
r AS (SELECT c.* FROM c JOIN users USING (user_id) WHERE field IN ('user_name', 'user_email', 'user_role')
  UNION ALL SELECT user_id, 'user_name', user_name, NULL, NULL FROM users
  UNION ALL SELECT user_id, 'user_email', user_email, NULL, NULL FROM users
  UNION ALL SELECT user_id, 'user_role', user_role, NULL, NULL FROM users),
b AS (SELECT *, seq IS NULL OR value IS DISTINCT FROM lag(value) OVER w AS begins FROM r
      WINDOW w AS (PARTITION BY user_id, field ORDER BY seq NULLS FIRST))
SELECT user_id, field, CAST(row_number() OVER w AS INTEGER) AS span, value, seq AS from_seq, ts AS from_ts, lead(seq) OVER w AS to_seq
FROM b WHERE begins WINDOW w AS (PARTITION BY user_id, field ORDER BY seq NULLS FIRST)
"""


def run_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return account_history(c.users, c.api_requests)
