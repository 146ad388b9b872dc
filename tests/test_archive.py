"""Deleted users stay in the archive when later requests delete others."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import functions as F

from lectern.operators import changes as X
from lectern.plans.snapshots import read_current, read_if_written
from lectern.sources.tables import Catalog


def test_archive_keeps_users_of_earlier_runs(spark, sf_small):
    c = Catalog(spark, sf_small)
    chosen = c.users.filter(F.col("user_name").isNotNull()).orderBy("user_id").limit(2).collect()
    for user in chosen:
        # A deletion request made up for the test.
        body = json.dumps({"user_id": user["user_id"], "user_name": user["user_name"]})
        request = c.api_requests.limit(1).withColumn("route", F.lit("/delete_user")).withColumn("body", F.lit(body))
        folder = tempfile.mkdtemp(prefix="lectern-archive-")
        for name, table in [("users", c.users), ("user_sessions", c.user_sessions), ("api_requests", request)]:
            table.write.parquet(f"{folder}/{name}.parquet")
        assert [r["user_id"] for r in X.run_archive_users(spark, folder, read_if_written(spark, "deleted_users")).collect()] == [user["user_id"]]
    kept = [r["user_id"] for r in read_current(spark, "deleted_users").select("user_id").collect()]
    assert len(kept) == len(set(kept)) and {u["user_id"] for u in chosen} <= set(kept)
