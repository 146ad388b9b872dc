"""News for each user against SQL, and against going through all news one by one."""

from __future__ import annotations

import os
import random

import pytest

from lectern.operators import digest
from tests.conftest import data_root
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, folder):
    d = os.path.join(data_root(), folder)
    assert assert_same(digest.run_watch_digest(spark, d), d, digest.WATCH_DIGEST_SQL) > 0


def test_news_of_others_equal_going_through_all(spark):
    pick = random.Random(6)
    news = [(pick.randrange(20), i, pick.choice([None, 1, 2, 3, 4]), pick.randrange(50)) for i in range(70)]
    watched = [(user, target) for user in range(6) for target in range(20)]
    want = []
    for user, target in watched:
        others = [at for t, _, writer, at in news if t == target and writer != user]
        if others:
            want.append((user, target, len(others), max(others)))
    found = digest.news_of_others(spark.createDataFrame(watched, "user_id long, target_id long"),
                                  spark.createDataFrame(news, "target_id long, id long, writer long, at long"))
    assert sorted(map(tuple, found.collect())) == sorted(want)
