"""Session construction and the shared folders a job writes to."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

# Settings every lectern session wants. AQE re-plans joins and partition counts
# at runtime, splits skewed join partitions (hot texts, authors and users hold
# a large share of the activity rows) and coalesces small shuffle outputs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming deduplication keeps every seen id; RocksDB holds that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "lectern",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with lectern's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Reliable checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster names a shared folder in that setting; it is only filled in
    from the warehouse folder when the session leaves it unset.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = _warehouse(spark) + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def output_root(spark: SparkSession) -> str:
    """Root folder for snapshots and derived tables written by jobs.

    ``lectern.output.dir`` names it; otherwise a folder in the warehouse.
    """
    path = spark.conf.get("lectern.output.dir", None)
    if not path:
        path = _warehouse(spark) + "/lectern"
    return path.rstrip("/")


def new_snapshot_path(spark: SparkSession, table: str) -> str:
    """A fresh folder for a new version of ``table``, named to sort by write time.

    Every run writes a new version, so no job reads and overwrites one path.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"{output_root(spark)}/{table}/v={stamp}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return the stored copy.

    Used where later steps refer to generated ids, so that a lost executor
    cannot recompute them differently.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
