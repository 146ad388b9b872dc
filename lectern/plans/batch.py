"""Validate a batch of change requests and apply every route to new snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import changes as X
from lectern.operators.accounts import apply_account_requests
from lectern.operators.ordering import max_id
from lectern.plans.layout import read_interactions_by_kind, write_interactions_by_kind
from lectern.plans.refresh import table_counts
from lectern.plans.snapshots import write_snapshot
from lectern.session import cut_lineage
from lectern.sources.requests import parse_bodies
from lectern.sources.tables import Catalog

BATCHES = 4


def valid_requests(c: Catalog) -> tuple[DataFrame, DataFrame]:
    """(valid requests with all columns, rejected ones), both written."""
    valid, rejected = X.valid_changes(c.api_requests, c.user_sessions)
    rejected = write_snapshot(rejected, "api_requests_rejected")
    return write_snapshot(c.api_requests.join(valid.select("request_seq"), "request_seq", "left_semi"), "api_requests_valid"), rejected


def change_batch_apply(c: Catalog, archive: DataFrame | None = None) -> dict[str, DataFrame]:
    """Apply the valid requests of the log to every community table and the catalogue flags.

    Requests whose user and session hash match no issued session are set aside first. Every table is
    then as if the requests had been applied one at a time. Deleted users are added to ``archive``, the
    users deleted before. Generated ids are checkpointed inside the steps that assign them, so only the
    valid requests, which every step reads, and the final tables are written.
    """
    reqs, rejected = valid_requests(c)
    out = {"api_requests_rejected": rejected}
    parsed, _ = parse_bodies(reqs)
    out["interactions"] = write_snapshot(X.change_marks(c.interactions, X.requested_marks(parsed)), "interactions")

    authors, texts = X.apply_soft_deletes(c.authors, c.texts, reqs)
    out["authors"] = write_snapshot(authors, "authors")
    out["texts"] = write_snapshot(texts, "texts")

    _, lists, elements = X.create_lists(c.lists, c.list_elements, reqs)
    _, elements, lists = X.apply_list_edits(lists, elements, reqs)
    out["lists"] = write_snapshot(lists, "lists")
    out["list_elements"] = write_snapshot(elements, "list_elements")

    _, comments = X.add_comments(c.comments, reqs)
    out["comments"] = write_snapshot(X.apply_comment_edits(comments, reqs), "comments")

    users, sessions, archive = apply_account_requests(c.users, c.user_sessions, reqs, archive)
    out["deleted_users"] = write_snapshot(archive, "deleted_users")
    out["users"] = write_snapshot(users, "users")
    out["user_sessions"] = write_snapshot(sessions, "user_sessions")
    return out


def apply_mark_batches(interactions: DataFrame, requests: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Apply the mark requests in ``batches`` runs, each on the table that the run before it wrote.

    Every run writes the whole interactions table with each kind of mark in a folder of its own. Where
    the log is cut only changes the ids of new marks.
    """
    spark = interactions.sparkSession
    parsed, _ = parse_bodies(requests)
    requested = cut_lineage(X.requested_marks(parsed))
    cuts = requested.agg(F.percentile_approx("seq", [i / batches for i in range(1, batches)], 1000)).first()[0] if batches > 1 else []
    table, top = interactions, 0
    for after, upto in zip([None, *(cuts or [])], [*(cuts or []), None]):
        run = requested if after is None else requested.where(F.col("seq") > after)
        run = run if upto is None else run.where(F.col("seq") <= upto)
        top = max(top, max_id(table, "interaction_id"))
        table = read_interactions_by_kind(spark, write_interactions_by_kind(X.change_marks(table, run, top)))
    return table


# The marks of a batch applied at once; new rows without their ids.
MARK_BATCHES_SQL = f"""
WITH v AS (SELECT request_seq FROM ({X.VALID_CHANGES_SQL})),
c AS (SELECT seq, ts, user_id, {X._jstr('type')} AS slot, {X._jlong('id')} AS target_id,
        CASE WHEN {X._jbool('condition')} THEN {X._jstr('type')} END AS kind FROM {X.parsed_requests_sql('/element_interaction')}
      WHERE {X._jstr('type')} IN ('checks', 'watch', 'favorites', 'dislikes', 'author_watch')
  UNION ALL SELECT seq, ts, user_id, 'list_' || {X._jstr('type')}, {X._jlong('list_id')},
        CASE WHEN {X._jbool('condition')} THEN 'list_' || {X._jstr('type')} END FROM {X.parsed_requests_sql('/user_list_interaction')}
      WHERE {X._jstr('type')} IN ('watchlist', 'like', 'dislike')
  UNION ALL SELECT seq, ts, user_id, 'comment', {X._jlong('comment_id')}, 'comment_' || nullif({X._jstr('type')}, '')
      FROM {X.parsed_requests_sql('/comment_interaction')} WHERE {X._jstr('type')} IN ('like', 'dislike', '')),
last AS (SELECT slot, user_id, target_id, arg_max((kind, ts), seq) AS l FROM c JOIN v ON v.request_seq = c.seq
         WHERE target_id IS NOT NULL GROUP BY ALL)
SELECT interaction_id, interaction_kind, target_id, user_id, interaction_date FROM interactions i
WHERE NOT EXISTS (SELECT 1 FROM last WHERE last.user_id = i.user_id AND last.target_id = i.target_id
  AND last.slot = CASE WHEN starts_with(i.interaction_kind, 'comment_') THEN 'comment' ELSE i.interaction_kind END)
UNION ALL SELECT NULL, l[1], target_id, user_id, l[2] FROM last WHERE l[1] IS NOT NULL
"""


def run_change_batch_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_counts(change_batch_apply(Catalog(spark, data_dir)))


def run_mark_batches_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return apply_mark_batches(c.interactions, valid_requests(c)[0])
