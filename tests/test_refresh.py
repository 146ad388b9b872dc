"""Jobs that write snapshots: refreshes, inserts, quarantine and renumbering."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from lectern.operators import consolidate as K
from lectern.operators import curation as U
from lectern.operators import reports as R
from lectern.plans import refresh as P
from lectern.sources.tables import Catalog
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (P.run_author_bookcount_refresh, R.AUTHOR_BOOKCOUNT_SQL),
    (P.run_label_rollup_refresh, K.LABEL_ROLLUP_SQL),
    (P.run_quarantine_duplicates, P.QUARANTINE_DUPLICATES_SQL),
    (P.run_renumber_ids, U.RENUMBER_IDS_SQL),
    (P.run_catalogue_refresh, P.CATALOGUE_REFRESH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), d, sql)


def test_title_backfill_refresh(spark, odd_dir):
    sql = U.BACKFILL_TITLES_SQL.replace("FROM texts t", "FROM (SELECT * FROM texts WHERE text_type IS DISTINCT "
                                        "FROM 'translation') t")
    assert_same(P.run_title_backfill_refresh(spark, odd_dir), odd_dir, sql)


def test_catalogue_refresh_runs_and_third_refresh_is_stable(spark, sf_small):
    c = Catalog(spark, sf_small)
    first = P.catalogue_refresh(c.authors, c.texts, c.wikiauthors, c.wikitexts)
    second = P.catalogue_refresh(first["authors"], first["texts"], c.wikiauthors, c.wikitexts)
    third = P.catalogue_refresh(second["authors"], second["texts"], c.wikiauthors, c.wikitexts)
    for name in ("authors", "texts"):
        a, b = second[name], third[name]
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0
    ids = [r.author_id for r in first["authors"].collect()]
    assert len(ids) == len(set(ids))
    assert first["authors"].filter(F.col("author_q").isNotNull()).count() >= c.authors.filter(
        F.col("author_q").isNotNull() & F.col("author_q").startswith("http://kg.example.net/entity/")).count()


def test_insert_jobs_give_dense_new_ids(spark, sf_small):
    c = Catalog(spark, sf_small)
    new = P.run_insert_new_texts(spark, sf_small)
    top = c.texts.agg(F.max("text_id")).first()[0]
    ids = sorted(r.text_id for r in new.collect())
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    assert new.filter(F.col("author_id").isNotNull()).count() == 0
    authors = P.run_insert_new_authors(spark, sf_small)
    assert authors.select("author_q").distinct().count() == authors.count()


def test_derived_refresh_keeps_versions_and_reads_newest(spark, sf_small):
    from lectern.plans.snapshots import read_current, version_paths
    first = P.run_author_bookcount_refresh(spark, sf_small).count()
    P.run_author_bookcount_refresh(spark, sf_small)
    versions = version_paths(spark, "author_bookcount")
    assert len(versions) >= 2 and versions == sorted(versions)
    assert read_current(spark, "author_bookcount").count() == first


def test_interactions_by_kind_prune_and_agree(spark, sf_small):
    from lectern.operators import engagement as E
    from lectern.plans.layout import read_interactions_by_kind, write_interactions_by_kind
    c = Catalog(spark, sf_small)
    path = write_interactions_by_kind(c.interactions)
    by_kind = read_interactions_by_kind(spark, path)
    assert by_kind.count() == c.interactions.count()
    plan = E.user_list_flags(by_kind)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [interaction_kind" in plan and "list_watchlist" in plan
    a = sorted(map(tuple, E.interaction_counts(c.texts, by_kind).collect()))
    b = sorted(map(tuple, E.interaction_counts(c.texts, c.interactions).collect()))
    assert a == b
