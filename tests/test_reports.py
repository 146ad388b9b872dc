"""Catalogue reports against reference SQL on the generated tables."""

from __future__ import annotations

import pytest

from lectern.operators import reports as R
from tests.oracle import assert_same

CASES = [
    ("run_authors_by_text_count", R.AUTHORS_BY_TEXT_COUNT_SQL),
    ("run_authors_without_texts", R.AUTHORS_WITHOUT_TEXTS_SQL),
    ("run_author_text_coverage", R.AUTHOR_TEXT_COVERAGE_SQL),
    ("run_texts_by_nationality", R.TEXTS_BY_NATIONALITY_SQL),
    ("run_texts_by_century", R.TEXTS_BY_CENTURY_SQL),
    ("run_undated_authors", R.UNDATED_AUTHORS_SQL),
    ("run_texts_missing_author", R.TEXTS_MISSING_AUTHOR_SQL),
    ("run_authors_by_birth_country", R.AUTHORS_BY_BIRTH_COUNTRY_SQL),
    ("run_authors_by_citizenship", R.AUTHORS_BY_CITIZENSHIP_SQL),
    ("run_texts_by_author_country", R.TEXTS_BY_AUTHOR_COUNTRY_SQL),
    ("run_texts_without_country", R.TEXTS_WITHOUT_COUNTRY_SQL),
    ("run_books_by_language", R.BOOKS_BY_LANGUAGE_SQL),
    ("run_books_by_country", R.BOOKS_BY_COUNTRY_SQL),
    ("run_staged_author_text_counts", R.STAGED_AUTHOR_TEXT_COUNTS_SQL),
    ("run_load_audit", R.LOAD_AUDIT_SQL.replace("{day}", R.LOAD_AUDIT_DAY)),
    ("run_language_mismatches", R.LANGUAGE_MISMATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0][4:] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_matches_sql(spark, job, sql, folder):
    import os
    from tests.conftest import data_root
    d = os.path.join(data_root(), folder)
    assert_same(getattr(R, job)(spark, d), d, sql)


def test_century_rounds_toward_zero(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(1900,), (-450,), (-50,)], "y int")
    y = F.col("y")
    got = [r[0] for r in df.select(((y - y % 100) / 100 + 1).cast("int")).collect()]
    assert got == [20, -3, 1]
