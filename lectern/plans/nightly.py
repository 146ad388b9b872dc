"""The night's work in order, published as one set of tables."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession

from lectern.plans.batch import change_batch_apply
from lectern.plans.refresh import (author_bookcount_refresh, catalogue_refresh, label_rollup_refresh, search_index_refresh,
                                   table_counts)
from lectern.plans.snapshots import publish, read_release
from lectern.sources.tables import Catalog

#: Tables that a night's work changes or derives; the extracts and the request log are its input.
PUBLISHED = ["authors", "texts", "users", "user_sessions", "deleted_users", "interactions", "lists", "list_elements", "comments",
             "author_bookcount", "entity_labels", "search_index"]


def nightly_cycle(c: Catalog | SimpleNamespace, archive: DataFrame | None = None) -> dict[str, DataFrame]:
    """Apply the change batch, refresh the catalogue from its extracts and rebuild the derived tables.

    Each step reads the tables that the step before wrote. The new versions become current together at
    the end, so after a failure readers keep the whole of the last night's set.
    """
    changed = change_batch_apply(c, archive)
    tables = changed | catalogue_refresh(changed["authors"], changed["texts"], c.wikiauthors, c.wikitexts)
    tables["author_bookcount"] = author_bookcount_refresh(tables["authors"], tables["texts"])
    tables["entity_labels"] = label_rollup_refresh(c.wikilabels)
    tables["search_index"] = search_index_refresh(tables["authors"], tables["texts"], c.wikilabels)
    published = {name: tables[name] for name in PUBLISHED}
    publish(published)
    return published


def next_night(spark: SparkSession, extracts: Catalog) -> dict[str, DataFrame]:
    """A night's work on the tables of the last release, with new extracts and requests from ``extracts``."""
    last = read_release(spark)
    inputs = {name: getattr(extracts, name) for name in ("wikiauthors", "wikitexts", "wikilabels", "api_requests")}
    return nightly_cycle(SimpleNamespace(**last, **inputs), last["deleted_users"])


def run_nightly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """``table_name, rows`` of the published tables."""
    return table_counts(nightly_cycle(Catalog(spark, data_dir)))
