"""Writing new versions of catalogue and community tables.

A job never overwrites or deletes a table: each run writes a fresh version
folder, named so that versions sort by the time they were written, and
reads it back, so downstream steps see exactly what was stored. The current
version of a table is its newest complete version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lectern.session import new_snapshot_path, output_root


def write_snapshot(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and return the stored copy."""
    spark = df.sparkSession
    path = new_snapshot_path(spark, table)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def replace_derived(df: DataFrame, table: str) -> DataFrame:
    """Replace a derived table as a whole: its new content becomes the newest version.

    The previous versions stay where they are; readers use ``read_current``.
    """
    return write_snapshot(df, table)


def version_paths(spark: SparkSession, table: str) -> list[str]:
    """Complete versions of ``table`` (those with a success marker), oldest first."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{output_root(spark)}/{table}")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        p = status.getPath()
        if status.isDirectory() and p.getName().startswith("v=") and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            out.append(p.toString())
    return sorted(out)


def read_if_written(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest complete version of ``table``, or None if no job has written one."""
    return read_current(spark, table) if version_paths(spark, table) else None


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of ``table``."""
    versions = version_paths(spark, table)
    if not versions:
        raise FileNotFoundError(f"no version of {table} under {output_root(spark)}")
    return spark.read.parquet(versions[-1])


RELEASES = "releases"
_RELEASE = T.StructType([T.StructField(name, T.StringType()) for name in ("table_name", "path")])


def publish(tables: dict[str, DataFrame]) -> DataFrame:
    """Make stored tables current together and return ``table_name, path`` of the new release.

    A release is one small table that names a version of each table, so readers see either all new
    versions or all old ones. A job that fails before this step leaves the last release as it was.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = [(name, table.inputFiles()[0].rsplit("/", 1)[0]) for name, table in sorted(tables.items())]
    return write_snapshot(spark.createDataFrame(rows, _RELEASE).coalesce(1), RELEASES)


def read_release(spark: SparkSession) -> dict[str, DataFrame]:
    """The tables of the newest release; empty before the first one."""
    release = read_if_written(spark, RELEASES)
    return {} if release is None else {r["table_name"]: spark.read.parquet(r["path"]) for r in release.collect()}
