"""How a text's stored ``author_id`` string refers to author ids.

``texts.author_id`` holds one id, several ids joined by ', ', or null, and
may name ids that are not catalogued. Three readings exist:

* ``exact``: the whole string equals the id written in decimal (co-authored
  texts link to nobody);
* ``first``: its first ', ' piece equals the id;
* ``any``: any piece equals the id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.functions.text import first_segment, split_list
from lectern.operators.joins import split_hot_join

LINKS = ("exact", "first", "any")


def text_author_keys(texts: DataFrame, link: str = "exact", key: str = "link_key") -> DataFrame:
    """Texts with a string column ``key`` holding each author id the text refers to.

    ``any`` gives one row per piece. Joining ``key`` to the decimal text of
    ``authors.author_id`` is a plain equi-join, so Spark can hash-partition or
    broadcast it and AQE can split a hot author's partition.
    """
    if link == "exact":
        return texts.withColumn(key, F.col("author_id"))
    if link == "first":
        return texts.withColumn(key, first_segment("author_id"))
    if link == "any":
        return texts.withColumn(key, F.explode(split_list("author_id")))
    raise ValueError(f"unknown link {link!r}; expected one of {LINKS}")


def author_key(authors: DataFrame, key: str = "link_key") -> DataFrame:
    """Authors with ``key`` = author_id as decimal text."""
    return authors.withColumn(key, F.col("author_id").cast("string"))


def linked_pairs(texts: DataFrame, authors: DataFrame, link: str = "exact",
                 text_cols: list[str] | None = None, author_cols: list[str] | None = None) -> DataFrame:
    """Inner join of texts to the authors they refer to under ``link``.

    ``text_cols`` (default ``text_id``) must not include ``author_id``; the
    result's ``author_id`` is the author's long id. The most frequent author
    keys are joined by broadcast, so a hot author does not load one task.
    """
    tcols = text_cols or ["text_id"]
    acols = author_cols or ["author_id"]
    if "author_id" not in acols:
        acols = ["author_id", *acols]
    t = text_author_keys(texts.select(*tcols, "author_id"), link).drop("author_id")
    a = author_key(authors.select(*acols))
    return split_hot_join(t, a, "link_key", "inner").drop("link_key")
