"""Apply batches of user change requests to snapshots of the community tables.

Requests arrive one at a time; here a whole batch is applied at once,
with a result equal to applying the requests one by one in
``request_seq`` order: for each key only its last change matters
(``max_by(change, seq)``), and order-dependent rules (removals, name clashes)
compare sequence numbers instead of replaying the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.functions.dates import utc_date

from lectern.operators.ordering import dense_ids, max_id
from lectern.session import cut_lineage
from lectern.sources.requests import (bool_field, dedupe_requests, field, long_field, long_list_field,
                                      parse_bodies, request_log_parse, route_changes)
from lectern.sources.tables import AUTHOR_KINDS, COMMENT_KINDS, LIST_KINDS, TEXT_KINDS, Catalog

MARK_KEY = ["interaction_kind", "user_id", "target_id"]


def _last(value: Column, seq: str = "seq") -> Column:
    """Aggregate: ``value`` of the change with the highest sequence number."""
    return F.max_by(value, F.col(seq))


def apply_marks(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Current marks after set/clear changes (interaction_kind, user_id, target_id, condition, ts, seq).

    A mark with changes is present when its last change sets it, dated by that
    change; a mark without changes keeps its latest stored date.
    """
    stored = state.groupBy(*MARK_KEY).agg(F.max("interaction_date").alias("__stored"))
    last = changes.groupBy(*MARK_KEY).agg(_last(F.struct("condition", "ts")).alias("__last"))
    j = stored.join(last, MARK_KEY, "full_outer")
    changed = F.col("__last").isNotNull()
    present = F.when(changed, F.coalesce(F.col("__last.condition"), F.lit(False))).otherwise(F.lit(True))
    return j.filter(present).select(
        *MARK_KEY, F.when(changed, F.col("__last.ts")).otherwise(F.col("__stored")).alias("interaction_date"))


def interaction_changes(parsed: DataFrame) -> DataFrame:
    kinds = TEXT_KINDS + AUTHOR_KINDS
    return route_changes(parsed, "/element_interaction", {
        "interaction_kind": field("type"), "target_id": long_field("id"),
        "condition": bool_field("condition")}).filter(F.col("interaction_kind").isin(kinds))


def apply_interactions(interactions: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Text and author marks after the batch of set and clear requests."""
    kinds = TEXT_KINDS + AUTHOR_KINDS
    state = interactions.filter(F.col("interaction_kind").isin(kinds) & F.col("target_id").isNotNull())
    parsed, _ = parse_bodies(api_requests)
    return apply_marks(state, interaction_changes(parsed))


# Body type of a list reaction and the interaction kind it sets.
LIST_REACTION_KINDS = {"watchlist": "list_watchlist", "like": "list_like", "dislike": "list_dislike"}


def list_reaction_changes(parsed: DataFrame) -> DataFrame:
    kind = F.create_map(*[x for k, v in LIST_REACTION_KINDS.items() for x in (F.lit(k), F.lit(v))])
    return route_changes(parsed, "/user_list_interaction", {
        "interaction_kind": kind[field("type")], "target_id": long_field("list_id"),
        "condition": bool_field("condition")}).filter(F.col("interaction_kind").isNotNull())


def apply_list_reactions(interactions: DataFrame, api_requests: DataFrame) -> DataFrame:
    """List watchlist, like and dislike marks after the batch, official lists included."""
    state = interactions.filter(F.col("interaction_kind").isin(LIST_KINDS) & F.col("target_id").isNotNull())
    parsed, _ = parse_bodies(api_requests)
    return apply_marks(state, list_reaction_changes(parsed))


def current_ratings(interactions: DataFrame) -> DataFrame:
    """``user_id, comment_id, rating, rated_at``: each user's latest rating of a comment."""
    marks = interactions.filter(F.col("interaction_kind").isin(COMMENT_KINDS) & F.col("target_id").isNotNull())
    latest = marks.groupBy("user_id", F.col("target_id").alias("comment_id")).agg(
        F.max(F.struct("interaction_date", "interaction_id", "interaction_kind")).alias("__s"))
    return latest.select("user_id", "comment_id",
                         F.when(F.col("__s.interaction_kind") == "comment_like", F.lit("like"))
                         .otherwise(F.lit("dislike")).alias("rating"), F.col("__s.interaction_date").alias("rated_at"))


def rating_changes(parsed: DataFrame) -> DataFrame:
    return route_changes(parsed, "/comment_interaction", {
        "comment_id": long_field("comment_id"), "rating": field("type")}) \
        .filter(F.col("rating").isin("like", "dislike", "") & F.col("comment_id").isNotNull())


def apply_comment_ratings(interactions: DataFrame, api_requests: DataFrame) -> DataFrame:
    """One rating per (user, comment) after the batch; an empty type removes it."""
    stored = current_ratings(interactions).withColumnsRenamed({"rating": "__srating", "rated_at": "__sdate"})
    parsed, _ = parse_bodies(api_requests)
    last = rating_changes(parsed).groupBy("user_id", "comment_id").agg(_last(F.struct("rating", "ts")).alias("__l"))
    j = stored.join(last, ["user_id", "comment_id"], "full_outer")
    changed = F.col("__l").isNotNull()
    rating = F.when(changed, F.col("__l.rating")).otherwise(F.col("__srating"))
    return j.select("user_id", "comment_id", rating.alias("rating"),
                    F.when(changed, F.col("__l.ts")).otherwise(F.col("__sdate")).alias("rated_at")) \
        .filter(F.col("rating") != "")


def current_marks(interactions: DataFrame, kinds: list[str]) -> DataFrame:
    """Marks of these kinds in an interactions table, each once with its latest date."""
    return interactions.filter(F.col("interaction_kind").isin(kinds) & F.col("target_id").isNotNull()) \
        .groupBy(*MARK_KEY).agg(F.max("interaction_date").alias("interaction_date"))


def _mark_slot(kind: Column) -> Column:
    """What a request replaces: a mark of the same kind, or either rating of a comment."""
    return F.when(kind.isin(COMMENT_KINDS), F.lit("comment_rating")).otherwise(kind)


def requested_marks(parsed: DataFrame) -> DataFrame:
    """``slot, user_id, target_id, kind, ts, seq`` of all mark requests; ``kind`` is null where a mark is cleared."""
    set_or_clear = interaction_changes(parsed).unionByName(list_reaction_changes(parsed)).select(
        F.col("interaction_kind").alias("slot"), "user_id", "target_id",
        F.when(F.col("condition"), F.col("interaction_kind")).alias("kind"), "ts", "seq")
    rated = rating_changes(parsed).select(
        F.lit("comment_rating").alias("slot"), "user_id", F.col("comment_id").alias("target_id"),
        F.when(F.col("rating") != "", F.concat(F.lit("comment_"), "rating")).alias("kind"), "ts", "seq")
    return set_or_clear.unionByName(rated).filter(F.col("target_id").isNotNull())


def change_marks(interactions: DataFrame, requested: DataFrame, above: int | None = None) -> DataFrame:
    """The whole interactions table after the ``requested`` marks.

    All rows of a mark that is named by a request go; if its last request sets it, it comes back as one
    row with a new id above ``above`` (by default the highest stored id). All other rows stay as they
    are, repeats and rows without a user or target included.
    """
    key = ["slot", "user_id", "target_id"]
    last = cut_lineage(requested.groupBy(*key).agg(_last(F.struct("kind", "ts")).alias("last")))
    stay = interactions.withColumn("slot", _mark_slot(F.col("interaction_kind"))).join(last, key, "left_anti")
    fresh = last.filter(F.col("last.kind").isNotNull()).select(
        F.col("last.kind").alias("interaction_kind"), "user_id", "target_id", F.col("last.ts").alias("interaction_date"))
    fresh = dense_ids(fresh, "interaction_id", max_id(interactions, "interaction_id") if above is None else above, MARK_KEY)
    return stay.select(interactions.columns).unionByName(fresh.select(interactions.columns))


def apply_soft_deletes(authors: DataFrame, texts: DataFrame, api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(authors, texts) with deleted flags set to the negation of the last submitted state."""
    parsed, _ = parse_bodies(api_requests)
    changes = route_changes(parsed, "/delete_data", {
        "kind": field("type"), "id": long_field("id"), "state": bool_field("state")}, require_user=False)
    last = changes.groupBy("kind", "id").agg(_last(F.struct("state")).alias("__l"))

    def apply(df: DataFrame, kind: str, id_col: str, flag: str) -> DataFrame:
        mine = last.filter(F.col("kind") == kind).select(F.col("id").alias("__id"), "__l")
        j = df.join(mine, df[id_col] == mine["__id"], "left")
        new = F.when(F.col("__l").isNotNull(), ~F.col("__l.state")).otherwise(F.col(flag))
        return j.select(*[new.alias(flag) if c == flag else F.col(c) for c in df.columns])
    return (apply(authors, "author", "author_id", "author_deleted"),
            apply(texts, "text", "text_id", "text_deleted"))


def soft_delete_flags(authors: DataFrame, texts: DataFrame) -> DataFrame:
    return (authors.select(F.lit("author").alias("kind"), F.col("author_id").alias("id"),
                           F.col("author_deleted").alias("deleted"))
            .unionByName(texts.select(F.lit("text").alias("kind"), F.col("text_id").alias("id"),
                                      F.col("text_deleted").alias("deleted"))))


def create_lists(lists: DataFrame, elements: DataFrame, api_requests: DataFrame
                 ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(created, lists snapshot, elements snapshot) for list-creation requests.

    A request creates its list unless an existing list or an earlier request
    of the batch has that name, so per name only the first request can win.
    New list and element ids are dense above the current maxima, in request
    order.
    """
    parsed, _ = parse_bodies(api_requests)
    req = route_changes(parsed, "/create_list", {
        "list_name": field("list_name"), "list_description": field("list_description"),
        "list_type": field("list_type"), "__elements": long_list_field("elements")})
    taken = lists.select("list_name").filter(F.col("list_name").isNotNull()).distinct()
    first = req.groupBy("list_name").agg(F.min("seq").alias("seq"))
    winners = req.join(first, ["list_name", "seq"]).join(taken, "list_name", "left_anti")
    created = dense_ids(winners, "list_id", max_id(lists, "list_id"), ["seq"])
    created = cut_lineage(created.select(
        "list_name", "user_id", "list_description", "list_type", utc_date("ts").alias("list_created"),
        F.coalesce(F.size("__elements"), F.lit(0)).cast("int").alias("elements"), "list_id", "seq",
        "__elements"))
    new_lists = created.select(
        "list_id", "list_name", "list_description", "list_type", "list_created",
        F.col("list_created").alias("list_modified"), "user_id", F.lit(None).cast("boolean").alias("list_deleted"),
        F.lit(None).cast("boolean").alias("list_private"), F.lit(None).cast("string").alias("list_url"))
    items = created.select("list_id", "list_created", "seq", F.posexplode("__elements").alias("__pos", "value"))
    items = dense_ids(items, "element_id", max_id(elements, "element_id"), ["seq", "__pos"])
    new_elements = items.select("element_id", "list_id", "value", F.col("list_created").alias("element_added"),
                                F.lit(None).cast("int").alias("order_rank"))
    out = created.drop("seq", "__elements")
    return out, lists.unionByName(new_lists), elements.unionByName(new_elements)


def apply_list_edits(lists: DataFrame, elements: DataFrame, api_requests: DataFrame
                     ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(per-value summary, elements snapshot, lists snapshot) after list edits.

    An element added by request s (stored elements count as added before the
    batch) survives unless a removal of its value in that list comes at s or
    later, since a request adds before it removes. Its rank comes from the
    latest reorder at or after s that lists its value, else it keeps its own.
    """
    parsed, _ = parse_bodies(api_requests)
    req = route_changes(parsed, "/update_user_list", {
        "list_id": long_field("list_id"), "__add": long_list_field("add"), "__remove": long_list_field("remove"),
        "__order": long_list_field("order"), "list_name": field("list_name"), "__delete": bool_field("delete")},
        require_user=False)
    req = req.join(lists.select("list_id"), "list_id", "left_semi")
    stored = elements.select("list_id", "value", "element_id", "element_added", "order_rank",
                             F.lit(-1).cast("long").alias("__added_seq"))
    added = req.select("list_id", "seq", utc_date("ts").alias("element_added"), F.explode("__add").alias("value"))
    added = added.select("list_id", "value", F.lit(None).cast("long").alias("element_id"), "element_added",
                         F.lit(None).cast("int").alias("order_rank"), F.col("seq").alias("__added_seq"))
    removals = req.select("list_id", "seq", F.explode("__remove").alias("value")) \
        .groupBy("list_id", "value").agg(F.max("seq").alias("__rm"))
    orders = req.select("list_id", "seq", F.posexplode("__order").alias("__pos", "value")) \
        .groupBy("list_id", "value").agg(F.max(F.struct("seq", "__pos")).alias("__ord"))
    items = stored.unionByName(added).join(removals, ["list_id", "value"], "left") \
        .filter(F.col("__rm").isNull() | (F.col("__rm") < F.col("__added_seq")))
    items = items.join(orders, ["list_id", "value"], "left")
    reranked = F.when(F.col("__ord").isNotNull() & (F.col("__ord.seq") >= F.col("__added_seq")),
                      F.col("__ord.__pos").cast("int")).otherwise(F.col("order_rank"))
    items = items.withColumn("order_rank", reranked)
    fresh = items.filter(F.col("element_id").isNull())
    fresh = dense_ids(fresh.drop("element_id"), "element_id", max_id(elements, "element_id"),
                      ["__added_seq", "list_id", "value"])
    kept = items.filter(F.col("element_id").isNotNull())
    cols = ["element_id", "list_id", "value", "element_added", "order_rank"]
    new_elements = kept.select(*cols).unionByName(fresh.select(*cols))
    summary = new_elements.groupBy("list_id", "value").agg(F.count(F.lit(1)).alias("copies"),
                                                           F.max("order_rank").alias("order_rank"))
    per_list = req.groupBy("list_id").agg(
        F.max_by(F.col("list_name"), F.when(F.col("list_name").isNotNull(), F.col("seq"))).alias("__name2"),
        F.max(F.coalesce(F.col("__delete"), F.lit(False))).alias("__del"),
        F.max_by(utc_date("ts"), "seq").alias("__modified"))
    j = lists.join(per_list, "list_id", "left")
    new_lists = j.select(*[
        F.coalesce("__name2", "list_name").alias(c) if c == "list_name"
        else F.when(F.col("__del"), F.lit(True)).otherwise(F.col(c)).alias(c) if c == "list_deleted"
        else F.coalesce("__modified", "list_modified").alias(c) if c == "list_modified"
        else F.col(c) for c in lists.columns])
    return summary, new_elements, new_lists


def add_comments(comments: DataFrame, api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(added, comments snapshot): uploaded comments with new ids in request order."""
    parsed, _ = parse_bodies(api_requests)
    new = route_changes(parsed, "/upload_comment", {
        "comment_content": field("comment"), "parent_comment_id": long_field("parent_comment_id"),
        "comment_type": field("type"), "comment_type_id": long_field("type_id")})
    new = dense_ids(new, "comment_id", max_id(comments, "comment_id"), ["seq"])
    added = cut_lineage(new.select(
        F.col("seq").alias("request_seq"), "comment_id", "user_id", "parent_comment_id", "comment_type",
        "comment_type_id", "comment_content", F.col("ts").alias("comment_created_at")))
    rows = added.select(*[F.col(c) if c in added.columns else F.lit(None).cast(comments.schema[c].dataType).alias(c)
                          for c in comments.columns])
    return added, comments.unionByName(rows)


def apply_comment_edits(comments: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Comments after edits: the last delete flag, the last content, the last edit time."""
    parsed, _ = parse_bodies(api_requests)
    ch = route_changes(parsed, "/update_comment", {
        "comment_id": long_field("comment_id"), "comment": field("comment"), "delete": bool_field("delete")},
        require_user=False)
    ch = ch.join(comments.select("comment_id"), "comment_id", "left_semi")
    has_delete = F.col("delete").isNotNull()
    last = ch.groupBy("comment_id").agg(
        F.max_by(F.struct(F.col("delete")), F.when(has_delete, F.col("seq"))).alias("__del"),
        F.max_by(F.struct(F.col("comment")), F.when(~has_delete, F.col("seq"))).alias("__content"),
        _last(F.col("ts")).alias("__ts"))
    j = comments.join(last, "comment_id", "left")
    return j.select(*[
        F.when(F.col("__content").isNotNull(), F.col("__content.comment")).otherwise(F.col(c)).alias(c)
        if c == "comment_content"
        else F.when(F.col("__del").isNotNull(), F.col("__del.delete")).otherwise(F.col(c)).alias(c)
        if c == "comment_deleted"
        else F.coalesce(F.col("__ts"), F.col(c)).alias(c) if c == "comment_edited_at"
        else F.col(c) for c in comments.columns])


def sign_ups(parsed: DataFrame) -> DataFrame:
    """Sign-up requests with a name and an email, both lower-cased."""
    return route_changes(parsed, "/create_user", {
        "user_name": F.lower(field("user_name")), "user_email": F.lower(field("user_email"))},
        require_user=False).filter(F.col("user_name").isNotNull() & F.col("user_email").isNotNull()) \
        .select("seq", "ts", "user_name", "user_email")


def register_users(users: DataFrame, api_requests: DataFrame, archive: DataFrame | None = None) -> DataFrame:
    """Accepted sign-ups with new ids; names and emails are lower-cased.

    In request order a sign-up is accepted unless its name or email is stored
    or already accepted; a rejected one blocks nothing. Ids lie above those of
    ``users`` and of the deleted users in ``archive``.
    """
    parsed, _ = parse_bodies(api_requests)
    free = sign_ups(parsed).join(users.select("user_name"), "user_name", "left_anti") \
        .join(users.select("user_email"), "user_email", "left_anti")
    top = max(max_id(table, "user_id") for table in (users, archive) if table is not None)
    return accept_sign_ups(free, top)


def accept_sign_ups(requests: DataFrame, above: int) -> DataFrame:
    """New users from sign-ups that only clash with each other, with ids above ``above``.

    Requests that come first for both their name and their email are accepted
    in rounds, and the requests they clash with are dropped, until none are left.
    """
    pending = cut_lineage(requests)
    accepted = pending.limit(0)
    while not pending.isEmpty():  # the first pending request is accepted in every round
        by_name = pending.groupBy("user_name").agg(F.min("seq").alias("__n"))
        by_email = pending.groupBy("user_email").agg(F.min("seq").alias("__e"))
        firsts = cut_lineage(pending.join(by_name, "user_name").join(by_email, "user_email")
                             .filter((F.col("seq") == F.col("__n")) & (F.col("seq") == F.col("__e"))).select(*pending.columns))
        accepted = accepted.unionByName(firsts)
        pending = cut_lineage(
            pending.join(firsts.select("user_name"), "user_name", "left_anti")
            .join(firsts.select("user_email"), "user_email", "left_anti"))
    numbered = dense_ids(accepted, "user_id", above, ["seq"])
    return numbered.select(F.col("seq").alias("request_seq"), "user_id", "user_name", "user_email",
                           F.lit("basic").alias("user_role"), utc_date("ts").alias("user_created"))


USER_FIELDS = ["user_name", "user_email", "user_role"]


def user_field_changes(parsed: DataFrame) -> DataFrame:
    """``seq, ts, user_id, column, value`` of all requested name, email and role changes."""
    data = route_changes(parsed, "/update_user_data", {"column": field("column"), "value": field("value")}) \
        .filter(F.col("column").isin("user_name", "user_email"))
    roles = route_changes(parsed, "/update_user_role", {"target": long_field("target_user_id"),
                                                        "value": field("role")}, require_user=False) \
        .select("seq", "ts", F.col("target").alias("user_id"), F.lit("user_role").alias("column"), "value")
    return data.unionByName(roles)


def apply_user_updates(users: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Users after name, email and role changes; each field takes its last change."""
    parsed, _ = parse_bodies(api_requests)
    last = user_field_changes(parsed).groupBy("user_id").agg(*[
        F.max_by(F.struct("value"), F.when(F.col("column") == c, F.col("seq"))).alias(f"__{c}")
        for c in USER_FIELDS])
    j = users.join(last, "user_id", "left")
    return j.select(*[F.when(F.col(f"__{c}").isNotNull(), F.col(f"__{c}.value")).otherwise(F.col(c)).alias(c)
                      if c in USER_FIELDS else F.col(c) for c in users.columns])


def archive_users(users: DataFrame, sessions: DataFrame, api_requests: DataFrame,
                  archive: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(archived, archive snapshot, users snapshot, sessions snapshot) for deletion requests.

    A request applies when a user has exactly that id and name; the archive
    keeps one copy per user, the latest replacing an earlier one.
    """
    parsed, _ = parse_bodies(api_requests)
    req = route_changes(parsed, "/delete_user", {"__uid": long_field("user_id"), "__name": field("user_name")},
                        require_user=False)
    hits = req.join(users, (F.col("__uid") == users["user_id"]) & (F.col("__name") == users["user_name"]))
    latest = hits.groupBy("__uid").agg(F.max_by(F.col("ts"), F.col("seq")).alias("archived_at"))
    archived = users.join(latest, users["user_id"] == latest["__uid"]).drop("__uid")
    gone = archived.select("user_id")
    cols = ["user_id", "user_name", "user_email", "user_role", "user_created", "hashed_password", "archived_at"]
    new_archive = archived.select(*cols)
    if archive is not None:
        new_archive = archive.join(gone, "user_id", "left_anti").select(*cols).unionByName(new_archive)
    return (archived.select("user_id", "user_name", "user_email", "user_role", "user_created", "archived_at"),
            new_archive, users.join(gone, "user_id", "left_anti"), sessions.join(gone, "user_id", "left_anti"))


def valid_changes(api_requests: DataFrame, sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) requests: the user and hash must match an issued session.

    Sign-up requests carry no user and are kept.
    """
    reqs = dedupe_requests(api_requests).select("request_seq", "request_ts", "route", "user_id", "hash")
    issued = sessions.select("user_id", "hash").filter(F.col("user_id").isNotNull() & F.col("hash").isNotNull()) \
        .distinct().withColumn("__ok", F.lit(True))
    j = reqs.join(issued, ["user_id", "hash"], "left")
    ok = F.coalesce(F.col("__ok"), F.lit(False)) | F.col("route").eqNullSafe("/create_user")
    cols = ["request_seq", "request_ts", "route", "user_id"]
    return j.filter(ok).select(*cols), j.filter(~ok).select(*cols)


VALID_CHANGES_SQL = """
SELECT DISTINCT r.request_seq, r.request_ts, r.route, r.user_id FROM api_requests r
WHERE r.route = '/create_user'
   OR EXISTS (SELECT 1 FROM user_sessions s WHERE s.user_id = r.user_id AND s.hash = r.hash)
"""

# Marks after the batch, in SQL: last stored date per mark combined with the last change per mark.
APPLY_INTERACTIONS_SQL = """
WITH req AS (SELECT DISTINCT request_seq, request_ts, route, user_id, body FROM api_requests),
p AS (SELECT request_seq AS seq, request_ts AS ts, user_id, TRY_CAST(body AS JSON) AS j FROM req
      WHERE route = '/element_interaction' AND user_id IS NOT NULL AND regexp_matches(body, '^\\s*\\{.*\\}\\s*$')),
c AS (SELECT seq, ts, user_id, json_extract_string(j, '$.type') AS interaction_kind,
        TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) AS target_id,
        CASE json_extract_string(j, '$.condition') WHEN 'true' THEN true WHEN 'false' THEN false END AS cond
      FROM p WHERE j IS NOT NULL AND json_type(j) = 'OBJECT'
        AND json_extract_string(j, '$.type') IN ('checks', 'watch', 'favorites', 'dislikes', 'author_watch')),
last AS (SELECT interaction_kind, user_id, target_id, arg_max(cond, seq) AS cond, arg_max(ts, seq) AS ts
         FROM c GROUP BY ALL),
stored AS (SELECT interaction_kind, user_id, target_id, max(interaction_date) AS d FROM interactions
           WHERE interaction_kind IN ('checks', 'watch', 'favorites', 'dislikes', 'author_watch')
             AND target_id IS NOT NULL GROUP BY ALL)
SELECT interaction_kind, user_id, target_id, CASE WHEN l.ts IS NOT NULL OR l.cond IS NOT NULL OR l.interaction_kind
  IS NOT NULL THEN l.ts ELSE s.d END AS interaction_date
FROM stored s FULL OUTER JOIN last l USING (interaction_kind, user_id, target_id)
WHERE CASE WHEN l.interaction_kind IS NOT NULL THEN coalesce(l.cond, false) ELSE true END
"""


def parsed_requests_sql(route: str, require_user: bool = True) -> str:
    """Reference SQL: deduplicated requests of one route with a parseable JSON-object body ``j``."""
    user = " AND user_id IS NOT NULL" if require_user else ""
    return (f"(SELECT request_seq AS seq, request_ts AS ts, user_id, j FROM (SELECT *, TRY_CAST(body AS JSON) AS j FROM "
            f"(SELECT DISTINCT request_seq, request_ts, route, user_id, body FROM api_requests) "
            f"WHERE route = '{route}'{user} AND regexp_matches(body, '^\\s*\\{{.*\\}}\\s*$')) "
            f"WHERE j IS NOT NULL AND json_type(j) = 'OBJECT')")


def _jstr(key: str) -> str:
    return f"json_extract_string(j, '$.{key}')"


def _jlong(key: str) -> str:
    return f"TRY_CAST(json_extract_string(j, '$.{key}') AS BIGINT)"


def _jbool(key: str) -> str:
    return f"CASE json_extract_string(j, '$.{key}') WHEN 'true' THEN true WHEN 'false' THEN false END"


APPLY_LIST_REACTIONS_SQL = f"""
WITH c AS (SELECT seq, ts, user_id,
    CASE {_jstr('type')} WHEN 'watchlist' THEN 'list_watchlist' WHEN 'like' THEN 'list_like'
         WHEN 'dislike' THEN 'list_dislike' END AS interaction_kind,
    {_jlong('list_id')} AS target_id, {_jbool('condition')} AS cond
  FROM {parsed_requests_sql('/user_list_interaction')}),
last AS (SELECT interaction_kind, user_id, target_id, arg_max(cond, seq) AS cond, arg_max(ts, seq) AS ts, true AS hit
         FROM c WHERE interaction_kind IS NOT NULL GROUP BY ALL),
stored AS (SELECT interaction_kind, user_id, target_id, max(interaction_date) AS d FROM interactions
           WHERE interaction_kind IN ('list_watchlist', 'list_like', 'list_dislike') AND target_id IS NOT NULL GROUP BY ALL)
SELECT interaction_kind, user_id, target_id, CASE WHEN l.hit THEN l.ts ELSE s.d END AS interaction_date
FROM stored s FULL OUTER JOIN last l USING (interaction_kind, user_id, target_id)
WHERE CASE WHEN l.hit THEN coalesce(l.cond, false) ELSE true END
"""

APPLY_SOFT_DELETES_SQL = f"""
WITH c AS (SELECT {_jstr('type')} AS kind, {_jlong('id')} AS id, arg_max({_jbool('state')}, seq) AS state, true AS hit
           FROM {parsed_requests_sql('/delete_data', False)} GROUP BY ALL)
SELECT 'author' AS kind, a.author_id AS id, CASE WHEN c.hit THEN NOT c.state ELSE a.author_deleted END AS deleted
FROM authors a LEFT JOIN c ON c.kind = 'author' AND c.id = a.author_id
UNION ALL
SELECT 'text', t.text_id, CASE WHEN c.hit THEN NOT c.state ELSE t.text_deleted END
FROM texts t LEFT JOIN c ON c.kind = 'text' AND c.id = t.text_id
"""

ADD_COMMENTS_SQL = f"""
SELECT seq AS request_seq, (SELECT max(comment_id) FROM comments) + row_number() OVER (ORDER BY seq) AS comment_id,
  user_id, {_jlong('parent_comment_id')} AS parent_comment_id, {_jstr('type')} AS comment_type,
  {_jlong('type_id')} AS comment_type_id, {_jstr('comment')} AS comment_content, ts AS comment_created_at
FROM {parsed_requests_sql('/upload_comment')}
"""

APPLY_USER_UPDATES_SQL = f"""
WITH d AS (SELECT seq, user_id, {_jstr('column')} AS col, {_jstr('value')} AS value
           FROM {parsed_requests_sql('/update_user_data')}),
r AS (SELECT seq, {_jlong('target_user_id')} AS user_id, 'user_role' AS col, {_jstr('role')} AS value
      FROM {parsed_requests_sql('/update_user_role', False)}),
ch AS (SELECT * FROM d WHERE col IN ('user_name', 'user_email') UNION ALL SELECT * FROM r),
last AS (SELECT user_id, col, arg_max(value, seq) AS value FROM ch GROUP BY ALL)
SELECT u.user_id,
  CASE WHEN n.col IS NOT NULL THEN n.value ELSE u.user_name END AS user_name,
  CASE WHEN e.col IS NOT NULL THEN e.value ELSE u.user_email END AS user_email,
  CASE WHEN ro.col IS NOT NULL THEN ro.value ELSE u.user_role END AS user_role
FROM users u LEFT JOIN last n ON n.user_id = u.user_id AND n.col = 'user_name'
LEFT JOIN last e ON e.user_id = u.user_id AND e.col = 'user_email'
LEFT JOIN last ro ON ro.user_id = u.user_id AND ro.col = 'user_role'
"""

ARCHIVE_USERS_SQL = f"""
WITH r AS (SELECT seq, ts, {_jlong('user_id')} AS uid, {_jstr('user_name')} AS name
           FROM {parsed_requests_sql('/delete_user', False)}),
hits AS (SELECT u.user_id, arg_max(r.ts, r.seq) AS archived_at FROM users u
         JOIN r ON r.uid = u.user_id AND r.name = u.user_name GROUP BY u.user_id)
SELECT u.user_id, u.user_name, u.user_email, u.user_role, u.user_created, h.archived_at
FROM users u JOIN hits h USING (user_id)
"""


APPLY_COMMENT_RATINGS_SQL = f"""
WITH c AS (SELECT seq, ts, user_id, {_jlong('comment_id')} AS comment_id, {_jstr('type')} AS rating
           FROM {parsed_requests_sql('/comment_interaction')}),
last AS (SELECT user_id, comment_id, arg_max(rating, seq) AS rating, arg_max(ts, seq) AS ts, true AS hit FROM c
         WHERE rating IN ('like', 'dislike', '') AND comment_id IS NOT NULL GROUP BY ALL),
stored AS (SELECT user_id, target_id AS comment_id,
             arg_max(CASE interaction_kind WHEN 'comment_like' THEN 'like' ELSE 'dislike' END,
                     (interaction_date, interaction_id)) AS rating, max(interaction_date) AS d
           FROM interactions WHERE interaction_kind IN ('comment_like', 'comment_dislike') AND target_id IS NOT NULL
           GROUP BY ALL)
SELECT user_id, comment_id, CASE WHEN l.hit THEN l.rating ELSE s.rating END AS rating,
       CASE WHEN l.hit THEN l.ts ELSE s.d END AS rated_at
FROM stored s FULL OUTER JOIN last l USING (user_id, comment_id)
WHERE (CASE WHEN l.hit THEN l.rating ELSE s.rating END) <> ''
"""

APPLY_COMMENT_EDITS_SQL = f"""
WITH c AS (SELECT seq, ts, {_jlong('comment_id')} AS comment_id, {_jstr('comment')} AS comment,
             {_jbool('delete')} AS del FROM {parsed_requests_sql('/update_comment', False)}),
a AS (SELECT comment_id, arg_max(del, seq) FILTER (WHERE del IS NOT NULL) AS del,
        bool_or(del IS NOT NULL) AS has_del, arg_max_null(comment, seq) FILTER (WHERE del IS NULL) AS content,
        bool_or(del IS NULL) AS has_content, arg_max(ts, seq) AS ts
      FROM c WHERE comment_id IN (SELECT comment_id FROM comments) GROUP BY comment_id)
SELECT m.comment_id, CASE WHEN a.has_content THEN a.content ELSE m.comment_content END AS comment_content,
       CASE WHEN a.has_del THEN a.del ELSE m.comment_deleted END AS comment_deleted,
       coalesce(a.ts, m.comment_edited_at) AS comment_edited_at
FROM comments m LEFT JOIN a USING (comment_id)
"""

CREATE_LISTS_SQL = f"""
WITH r AS (SELECT seq, ts, user_id, {_jstr('list_name')} AS list_name, {_jstr('list_description')} AS list_description,
             {_jstr('list_type')} AS list_type, TRY_CAST(json_extract(j, '$.elements') AS BIGINT[]) AS els
           FROM {parsed_requests_sql('/create_list')}),
f AS (SELECT * FROM r WHERE seq IN (SELECT min(seq) FROM r GROUP BY list_name)
        AND list_name NOT IN (SELECT list_name FROM lists WHERE list_name IS NOT NULL))
SELECT list_name, user_id, list_description, list_type, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS list_created,
       CAST(coalesce(len(els), 0) AS INTEGER) AS elements,
       (SELECT max(list_id) FROM lists) + row_number() OVER (ORDER BY seq) AS list_id
FROM f
"""


# Sign-ups replayed one at a time with a recursive query carrying the names and emails taken so far.
REGISTER_USERS_SQL = f"""
WITH RECURSIVE r AS (
  SELECT row_number() OVER (ORDER BY seq) AS i, seq, ts, lower({_jstr('user_name')}) AS n,
         lower({_jstr('user_email')}) AS e
  FROM {parsed_requests_sql('/create_user', False)}
  WHERE {_jstr('user_name')} IS NOT NULL AND {_jstr('user_email')} IS NOT NULL),
s(i, names, emails, ok) AS (
  SELECT 0, (SELECT list(user_name) FROM users), (SELECT list(user_email) FROM users), false
  UNION ALL
  SELECT r.i,
    CASE WHEN list_contains(s.names, r.n) OR list_contains(s.emails, r.e) THEN s.names
         ELSE list_append(s.names, r.n) END,
    CASE WHEN list_contains(s.names, r.n) OR list_contains(s.emails, r.e) THEN s.emails
         ELSE list_append(s.emails, r.e) END,
    NOT (list_contains(s.names, r.n) OR list_contains(s.emails, r.e))
  FROM s JOIN r ON r.i = s.i + 1)
SELECT r.seq AS request_seq, (SELECT max(user_id) FROM users) + row_number() OVER (ORDER BY r.seq) AS user_id,
       r.n AS user_name, r.e AS user_email, 'basic' AS user_role, CAST(r.ts AT TIME ZONE 'UTC' AS DATE) AS user_created
FROM s JOIN r USING (i) WHERE s.ok
"""


# List edits replayed request by request per list with a recursive query over element lists.
APPLY_LIST_EDITS_SQL = f"""
WITH RECURSIVE q AS (
  SELECT {_jlong('list_id')} AS list_id, seq,
    coalesce(TRY_CAST(json_extract(j, '$.add') AS BIGINT[]), []) AS adds,
    coalesce(TRY_CAST(json_extract(j, '$.remove') AS BIGINT[]), []) AS removes,
    coalesce(TRY_CAST(json_extract(j, '$.order') AS BIGINT[]), []) AS ord
  FROM {parsed_requests_sql('/update_user_list', False)}),
r AS (SELECT q.*, row_number() OVER (PARTITION BY list_id ORDER BY seq) AS i FROM q
      WHERE list_id IN (SELECT list_id FROM lists)),
init AS (SELECT l.list_id, coalesce((SELECT list({{'v': e.value, 'r': e.order_rank}} ORDER BY e.element_id)
                                     FROM list_elements e WHERE e.list_id = l.list_id),
                                    []::STRUCT(v BIGINT, r INTEGER)[]) AS els
         FROM (SELECT DISTINCT list_id FROM lists) l),
s(list_id, i, els) AS (
  SELECT list_id, 0, els FROM init
  UNION ALL
  SELECT s.list_id, r.i,
    list_transform(
      list_filter(list_concat(s.els, list_transform(r.adds, lambda a: {{'v': a, 'r': NULL::INTEGER}})),
                  lambda x: NOT list_contains(r.removes, x.v)),
      lambda x: CASE WHEN list_contains(r.ord, x.v)
                THEN {{'v': x.v, 'r': CAST(len(r.ord) - list_position(list_reverse(r.ord), x.v) AS INTEGER)}}
                ELSE x END)
  FROM s JOIN r ON r.list_id = s.list_id AND r.i = s.i + 1),
final AS (SELECT list_id, arg_max(els, i) AS els FROM s GROUP BY list_id)
SELECT list_id, u.x.v AS value, count(*) AS copies, max(u.x.r) AS order_rank
FROM (SELECT list_id, unnest(els) AS x FROM final) u GROUP BY list_id, u.x.v
"""


# --- jobs --------------------------------------------------------------------

def run_request_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    from lectern.plans.snapshots import write_snapshot
    fields, bad = request_log_parse(Catalog(spark, data_dir).api_requests)
    write_snapshot(bad, "api_requests_quarantine")
    return fields


def run_valid_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    from lectern.plans.snapshots import write_snapshot
    c = Catalog(spark, data_dir)
    ok, rejected = valid_changes(c.api_requests, c.user_sessions)
    write_snapshot(rejected, "api_requests_rejected")
    return ok


def _write_marks(c: Catalog, route: str) -> DataFrame:
    """Write the whole interactions table after the mark requests of one route."""
    from lectern.plans.snapshots import write_snapshot
    parsed, _ = parse_bodies(c.api_requests.filter(F.col("route") == route))
    return write_snapshot(change_marks(c.interactions, requested_marks(parsed)), "interactions")


def run_apply_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_marks(_write_marks(Catalog(spark, data_dir), "/element_interaction"), TEXT_KINDS + AUTHOR_KINDS)


def run_apply_list_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_marks(_write_marks(Catalog(spark, data_dir), "/user_list_interaction"), LIST_KINDS)


def run_apply_comment_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_ratings(_write_marks(Catalog(spark, data_dir), "/comment_interaction"))


def run_apply_soft_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    from lectern.plans.snapshots import write_snapshot
    c = Catalog(spark, data_dir)
    a, t = apply_soft_deletes(c.authors, c.texts, c.api_requests)
    return soft_delete_flags(write_snapshot(a, "authors"), write_snapshot(t, "texts"))


def run_create_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    from lectern.plans.snapshots import write_snapshot
    c = Catalog(spark, data_dir)
    created, lists, elements = create_lists(c.lists, c.list_elements, c.api_requests)
    write_snapshot(lists, "lists")
    write_snapshot(elements, "list_elements")
    return created


def run_apply_list_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    from lectern.plans.snapshots import write_snapshot
    c = Catalog(spark, data_dir)
    _, elements, lists = apply_list_edits(c.lists, c.list_elements, c.api_requests)
    elements = write_snapshot(elements, "list_elements")
    write_snapshot(lists, "lists")
    return elements.groupBy("list_id", "value").agg(F.count(F.lit(1)).alias("copies"),
                                                    F.max("order_rank").alias("order_rank"))


def run_add_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    from lectern.plans.snapshots import write_snapshot
    c = Catalog(spark, data_dir)
    added, snap = add_comments(c.comments, c.api_requests)
    write_snapshot(snap, "comments")
    return added


def run_apply_comment_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    from lectern.plans.snapshots import write_snapshot
    c = Catalog(spark, data_dir)
    return write_snapshot(apply_comment_edits(c.comments, c.api_requests), "comments").select(
        "comment_id", "comment_content", "comment_deleted", "comment_edited_at")


def run_register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    from lectern.plans.snapshots import write_snapshot
    c = Catalog(spark, data_dir)
    new = cut_lineage(register_users(c.users, c.api_requests))
    rows = new.select("user_id", "user_name", "user_email", "user_role", "user_created",
                      F.lit(None).cast("binary").alias("hashed_password"))
    write_snapshot(c.users.unionByName(rows), "users")
    return new


def run_apply_user_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    from lectern.plans.snapshots import write_snapshot
    c = Catalog(spark, data_dir)
    return write_snapshot(apply_user_updates(c.users, c.api_requests), "users").select(
        "user_id", "user_name", "user_email", "user_role")


def run_archive_users(spark: SparkSession, data_dir: str, archive: DataFrame | None = None) -> DataFrame:
    """Users deleted by the requests; they are added to ``archive``, the users deleted before."""
    from lectern.plans.snapshots import write_snapshot
    c = Catalog(spark, data_dir)
    archived, archive, users, sessions = archive_users(c.users, c.user_sessions, c.api_requests, archive)
    write_snapshot(archive, "deleted_users")
    write_snapshot(users, "users")
    write_snapshot(sessions, "user_sessions")
    return archived
