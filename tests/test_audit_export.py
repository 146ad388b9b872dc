"""Constraint audit and JSON exports."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from lectern.operators import audit as A
from lectern.sources import sinks
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_matches_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same(A.run_constraint_audit(spark, d), d, A.CONSTRAINT_AUDIT_SQL)


def test_export_records_null_and_empty(spark):
    df = spark.createDataFrame([(1, None), (2, "x")], "a long, b string")
    base = tempfile.mkdtemp(prefix="lectern-export-")
    assert sinks.export_records(df, base + "/n", "null") == 2
    assert sinks.export_records(df, base + "/e", "empty") == 2
    recs = [json.loads(r[0]) for r in spark.read.text(base + "/n").collect()]
    assert sorted(recs, key=lambda r: r["a"]) == [{"a": 1, "b": None}, {"a": 2, "b": "x"}]
    recs = [json.loads(r[0]) for r in spark.read.text(base + "/e").collect()]
    assert sorted(recs, key=lambda r: r["a"]) == [{"a": "1", "b": ""}, {"a": "2", "b": "x"}]


def test_catalogue_export_counts(spark, sf_small):
    got = dict(sinks.run_catalogue_export(spark, sf_small).collect())
    from lectern.sources.tables import Catalog
    c = Catalog(spark, sf_small)
    assert got == {"authors": c.authors.count(), "texts": c.texts.count()}


def test_typed_scan_fails_on_mismatch(spark):
    base = tempfile.mkdtemp(prefix="lectern-typed-")
    spark.createDataFrame([("x",)], "author_id string").write.parquet(base + "/authors.parquet")
    from lectern.sources.tables import load_table
    with pytest.raises(Exception):
        load_table(spark, base, "authors").collect()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_export_counts_match_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert_same(sinks.run_catalogue_export(spark, d), d, sinks.CATALOGUE_EXPORT_SQL)
    assert_same(sinks.run_export_records(spark, d), d, sinks.export_records_sql())
    assert_same(sinks.run_profile_export(spark, d), d, sinks.PROFILE_EXPORT_SQL)
