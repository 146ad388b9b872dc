"""References between the community tables and the catalogue: merging authors and finding orphans.

A reference is a pair of the table it points to and an id. Every table states its references as an
array of such pairs, so one join settles all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import split_list
from lectern.operators.curation import duplicate_keepers
from lectern.operators.joins import split_hot_join
from lectern.session import cut_lineage
from lectern.sources.tables import AUTHOR_KINDS, COMMENT_KINDS, LIST_KINDS, TEXT_KINDS

CHANGES = ["table_name", "row_id", "old_value", "new_value"]

# Table that a mark's, comment's or list's target lies in.
MARK_TARGETS = {**{k: "texts" for k in TEXT_KINDS}, **{k: "authors" for k in AUTHOR_KINDS},
                **{k: "lists" for k in LIST_KINDS}, **{k: "comments" for k in COMMENT_KINDS}}
COMMENT_TARGETS = {"text": "texts", "author": "authors", "list": "lists"}
LIST_TARGETS = {"texts": "texts", "authors": "authors"}


# --- merging duplicate authors -------------------------------------------------

def author_reference_changes(authors: DataFrame, texts: DataFrame, interactions: DataFrame, lists: DataFrame,
                             elements: DataFrame, comments: DataFrame) -> DataFrame:
    """``table_name, row_id, old_value, new_value`` of every row that merging duplicate authors changes.

    Each duplicate is a row of table ``authors`` with its id and the kept one. In the other tables the
    duplicate's id becomes the kept one: in the joined ids of texts, author watches, items of author
    lists and comments on authors. The values are those of the whole column, as text.
    """
    merged = cut_lineage(duplicate_keepers(authors))

    def moved(table: str, rows: DataFrame, key: str, value: str) -> DataFrame:
        named = rows.select(F.col(key).alias("row_id"), F.col(value).alias("author_id"))
        return split_hot_join(named, merged, "author_id", "inner").select(
            F.lit(table).alias("table_name"), "row_id", F.col("author_id").cast("string").alias("old_value"),
            F.col("kept_id").cast("string").alias("new_value"))

    items = elements.join(lists.where(F.col("list_type") == "authors").select("list_id"), "list_id", "left_semi")
    return (merged.select(F.lit("authors").alias("table_name"), F.col("author_id").alias("row_id"),
                          F.col("author_id").cast("string").alias("old_value"), F.col("kept_id").cast("string").alias("new_value"))
            .unionByName(_moved_texts(texts, merged))
            .unionByName(moved("interactions", interactions.where(F.col("interaction_kind").isin(AUTHOR_KINDS)),
                               "interaction_id", "target_id"))
            .unionByName(moved("list_elements", items, "element_id", "value"))
            .unionByName(moved("comments", comments.where(F.col("comment_type") == "author"), "comment_id", "comment_type_id")))


def _moved_texts(texts: DataFrame, merged: DataFrame) -> DataFrame:
    """Texts whose joined author ids name a duplicate; an id that then occurs twice keeps its first place."""
    pieces = texts.select("text_id", "author_id", F.explode(F.array_distinct(split_list("author_id"))).alias("piece"))
    known = merged.select(F.col("author_id").cast("string").alias("piece"), F.col("kept_id").cast("string").alias("kept"))
    found = split_hot_join(pieces, known, "piece", "inner").groupBy("text_id", "author_id") \
        .agg(F.map_from_entries(F.collect_list(F.struct("piece", "kept"))).alias("kept"))
    replaced = F.transform(split_list("author_id"), lambda piece: F.coalesce(F.col("kept")[piece], piece))
    return found.select(F.lit("texts").alias("table_name"), F.col("text_id").alias("row_id"), F.col("author_id").alias("old_value"),
                        F.array_join(F.array_distinct(replaced), ", ").alias("new_value"))


def with_changes(table: str, rows: DataFrame, column: str, changes: DataFrame) -> DataFrame:
    """``rows`` with the new values that ``changes`` holds for ``column`` of this table."""
    key = rows.columns[0]
    new = changes.where(F.col("table_name") == table).select(F.col("row_id").alias(key), F.col("new_value").alias("__new"))
    kind = rows.schema[column].dataType
    return rows.join(new, key, "left").select(
        *[F.coalesce(F.col("__new").cast(kind), F.col(c)).alias(c) if c == column else F.col(c) for c in rows.columns])


# --- orphans -------------------------------------------------------------------

def target(kind: Column | str, tables: dict[str, str], value: Column | str) -> Column:
    """Reference to the table that ``kind`` stands for; null for another kind or a null id."""
    kind, value = [F.col(c) if isinstance(c, str) else c for c in (kind, value)]
    table = F.create_map(*[F.lit(x) for pair in tables.items() for x in pair])[F.coalesce(kind, F.lit(""))]
    return F.when(table.isNotNull() & value.isNotNull(), F.struct(table.alias("table"), value.cast("long").alias("id")))


def to(table: str, value: Column | str) -> Column:
    return target(F.lit(table), {table: table}, value)


def keys_of(table: str, rows: DataFrame, orphans: DataFrame | None = None) -> DataFrame:
    """``ref, orphan`` of every row of a table that others refer to."""
    key = rows.columns[0]
    refs = rows.select(F.col(key).alias("row_id"))
    refs = refs.withColumn("orphan", F.lit(False)) if orphans is None else \
        refs.join(orphans.select("row_id", F.lit(True).alias("orphan")), "row_id", "left").na.fill(False, ["orphan"])
    return refs.select(F.struct(F.lit(table).alias("table"), F.col("row_id").cast("long").alias("id")).alias("ref"), "orphan")


def broken(rows: DataFrame, references: list[Column], known: DataFrame) -> DataFrame:
    """``row_id, direct`` of the rows with a reference that names no row in ``known``, or an orphan.

    The references are made distinct first, so a hot target is looked up once; the rows then only meet
    the broken ones.
    """
    refs = rows.select(F.col(rows.columns[0]).alias("row_id"), F.explode(F.array(*references)).alias("ref")).dropna(subset=["ref"])
    bad = refs.select("ref").distinct().join(known, "ref", "left").where(F.coalesce("orphan", F.lit(True))) \
        .select("ref", F.col("orphan").isNull().alias("direct"))
    return split_hot_join(refs, cut_lineage(bad), "ref", "inner").groupBy("row_id").agg(F.max("direct").alias("direct"))


def with_replies(comments: DataFrame, orphans: DataFrame) -> DataFrame:
    """``orphans(row_id, direct)`` of comments and all replies that hang on them, at any depth.

    Every comment looks one step up, then two, then four, so the rounds grow with the logarithm of the
    depth. As each reply stands one step below its parent, a round that finds no new orphan is the last,
    also where comments reply to each other in a circle.
    """
    state = comments.select(F.col("comment_id").alias("row_id"), F.col("parent_comment_id").alias("up")) \
        .join(orphans, "row_id", "left").withColumn("orphan", F.col("direct").isNotNull())
    state = cut_lineage(state.withColumn("up", F.when(~F.col("orphan"), F.col("up"))))
    found = state.where("orphan").count()
    while found:
        above = state.select(F.col("row_id").alias("up"), F.col("up").alias("next"), F.col("orphan").alias("hangs"))
        open_ = split_hot_join(state.where(F.col("up").isNotNull()), above, "up", "left").withColumn("orphan", F.coalesce("hangs", F.lit(False)))
        state = cut_lineage(state.where(F.col("up").isNull()).unionByName(open_.select(
            "row_id", F.when(~F.col("orphan"), F.col("next")).alias("up"), "direct", "orphan")))
        before, found = found, state.where("orphan").count()
        if found == before:
            break
    return state.where("orphan").select("row_id", F.coalesce("direct", F.lit(False)).alias("direct"))


def orphan_rows(users: DataFrame, sessions: DataFrame, interactions: DataFrame, lists: DataFrame, elements: DataFrame,
                comments: DataFrame, texts: DataFrame, authors: DataFrame) -> dict[str, DataFrame]:
    """For each community table, ``row_id, direct`` of the rows whose user, list, parent or target is gone.

    ``direct`` tells rows with a reference that names no stored row from those that only hang on other
    orphans. Tables are settled in the order in which they refer to each other. Official lists
    (negative ids) need no owner.
    """
    people = keys_of("users", users)
    known = people.unionByName(keys_of("texts", texts)).unionByName(keys_of("authors", authors))
    out = {"user_sessions": broken(sessions, [to("users", "user_id")], people)}
    owner = to("users", F.when(F.col("list_id") > 0, F.col("user_id")))
    out["lists"] = cut_lineage(broken(lists, [owner], people))
    known = known.unionByName(keys_of("lists", lists, out["lists"]))
    own = broken(comments, [to("users", "user_id"), to("comments", "parent_comment_id"),
                            target("comment_type", COMMENT_TARGETS, "comment_type_id")],
                 known.unionByName(keys_of("comments", comments)))
    out["comments"] = with_replies(comments, own)
    known = known.unionByName(keys_of("comments", comments, out["comments"]))
    typed = split_hot_join(elements, lists.select("list_id", "list_type"), "list_id", "left").select(*elements.columns, "list_type")
    out["list_elements"] = broken(typed, [to("lists", "list_id"), target("list_type", LIST_TARGETS, "value")], known)
    out["interactions"] = broken(interactions, [to("users", "user_id"), target("interaction_kind", MARK_TARGETS, "target_id")], known)
    return out
