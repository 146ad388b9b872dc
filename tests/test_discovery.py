"""The word index, search that reads it, and list recommendations."""

from __future__ import annotations

import os
import random

import pytest

from lectern.operators import search, word_index
from lectern.plans import refresh
from lectern.sources.tables import Catalog
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_index_matches_sql_and_search_finds_the_same_with_it(spark, folder):
    d = os.path.join(data_root(), folder)
    c = Catalog(spark, d)
    index = refresh.search_index_refresh(c.authors, c.texts, c.wikilabels)
    assert assert_same(index, d, word_index.WORD_INDEX_SQL) > 0
    for query in ["ar", "ar an", "odes, a", "-", "a_b", "no such words at all"]:
        found = word_index.search_indexed(index, c.texts, c.authors, c.wikilabels, query)
        want = search.search_terms(c.texts, c.authors, c.wikilabels, query)
        assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
