"""Extract consolidation against reference SQL and built rows."""

from __future__ import annotations

import os

import pytest

from lectern.operators import consolidate as K
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (K.run_consolidate_authors, K.CONSOLIDATE_AUTHORS_SQL),
    (K.run_consolidate_texts, K.consolidate_texts_sql("deny")),
    (K.run_consolidate_labelled_authors, K.CONSOLIDATE_LABELLED_AUTHORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same(job(spark, d), d, sql)


def test_allow_profile_matches_sql(spark, odd_dir):
    from lectern.sources.tables import Catalog
    c = Catalog(spark, odd_dir)
    assert_same(K.consolidate_texts(c.wikitexts, c.wikiauthors, "allow"), odd_dir, K.consolidate_texts_sql("allow"))


def test_junk_date_takes_death_year(spark):
    from lectern.sources.tables import SCHEMAS
    wa = spark.createDataFrame([("a1", "A", None, "1616-04-23T00:00:00Z", None, None, None, None, None, None,
                                 None, None, None, "X", None, None)], SCHEMAS["wikiauthors"])
    wt = spark.createDataFrame([("b1", "B", "a1", "T", None, None, None, "http://x/.well-known/genid/1", "t1", "poem",
                                 None),
                                ("b2", "C", "a1", "T", None, None, None, "1900-12-01T00:00:00Z", "t1", "poem", None),
                                ("b2", "C", "a1", "T", None, None, None, "1950-01-31T00:00:00Z", "t1", "poem", None)],
                               SCHEMAS["wikitexts"])
    got = {r.book: (r.year, r.month, r.day) for r in K.consolidate_texts(wt, wa, "deny", []).collect()}
    assert got == {"b1": (1616, None, None), "b2": (1950, 12, 31)}
