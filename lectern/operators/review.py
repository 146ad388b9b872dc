"""What a catalogue refresh would change, value by value, for review before it is published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.operators import consolidate as K
from lectern.operators import merge as M
from lectern.session import cut_lineage
from lectern.sources.tables import Catalog

CHANGE = ["kind", "id", "column_name", "old_value", "new_value", "change"]


def changed_values(old: DataFrame, new: DataFrame) -> DataFrame:
    """``id, column_name, old_value, new_value, change`` of every value that differs between two versions of a table.

    Rows are matched by the first column, which both versions hold once. Values are compared as they
    are stored, a null differing from any value, and returned as text.
    """
    key, *columns = old.columns
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"old.{c}").cast("string").alias("old_value"),
                               F.col(f"new.{c}").cast("string").alias("new_value"),
                               (~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))).alias("differs")) for c in columns])
    both = old.alias("old").join(new.alias("new"), F.col(f"old.{key}") == F.col(f"new.{key}"))
    change = F.when(F.col("old_value").isNull(), "filled").when(F.col("new_value").isNull(), "cleared").otherwise("replaced")
    return both.select(F.col(f"old.{key}").alias("id"), F.inline(F.filter(pairs, lambda pair: pair["differs"]))) \
        .select("id", "column_name", "old_value", "new_value", change.alias("change"))


def refresh_review(authors: DataFrame, texts: DataFrame, wikiauthors: DataFrame, wikitexts: DataFrame, profile: str = "deny") -> DataFrame:
    """``kind, id, column_name, old_value, new_value, change`` of all that merging the extracts would do.

    ``change`` is ``filled``, ``cleared`` or ``replaced`` for a value, ``removed`` for an author with a
    malformed entity id and ``added`` for a new author or text, each given by its entity id. No table is
    written.
    """
    people = cut_lineage(K.consolidate_authors(wikiauthors))
    books = cut_lineage(K.consolidate_texts(wikitexts, wikiauthors, profile, consolidated_authors=people))
    kept = M.purge_malformed_authors(authors)
    removed = authors.join(kept.select("author_id"), "author_id", "left_anti")
    nothing = F.lit(None).cast("string")

    def entity(kind: str, rows: DataFrame, key, column: str, change: str) -> DataFrame:
        value = F.col(column)
        return rows.select(F.lit(kind).alias("kind"), key.cast("long").alias("id"), F.lit(column).alias("column_name"),
                           (value if change == "removed" else nothing).alias("old_value"),
                           (value if change == "added" else nothing).alias("new_value"), F.lit(change).alias("change"))

    parts = [changed_values(kept, M.merge_authors(kept, people)).withColumn("kind", F.lit("author")).select(CHANGE),
             changed_values(texts, M.merge_texts(texts, books)).withColumn("kind", F.lit("text")).select(CHANGE),
             entity("author", removed, F.col("author_id"), "author_q", "removed"),
             entity("author", M.new_author_rows(authors, people), F.lit(None), "author_q", "added"),
             entity("text", M.new_text_rows(texts, books), F.lit(None), "text_q", "added")]
    return reduce(DataFrame.unionByName, parts)


def run_refresh_review(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return refresh_review(c.authors, c.texts, c.wikiauthors, c.wikitexts)
