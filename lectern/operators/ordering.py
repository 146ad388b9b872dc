"""Distributed positions: global ranks and dense ids without a single-task window.

A window with no partition key sorts every row in one task. Instead rows are
range-partitioned on the sort key, numbered inside each partition and shifted
by the row counts of the partitions before them. The per-partition count table
has one row per partition, so its size is bounded by the partition count and it
may be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lectern.session import cut_lineage

_PID, _LOCAL = "__pid", "__local"


def _sort_exprs(order: list[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def global_positions(df: DataFrame, order: list[Column | str], name: str = "position",
                     start: int = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based (or ``start``-based) position of each row in ``order``.

    ``order`` must be a total order (end with a unique key) for positions to be
    reproducible. The numbered rows are checkpointed before the partition
    counts are taken, so a recomputed task cannot renumber them.
    """
    exprs = _sort_exprs(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *exprs)
                .sortWithinPartitions(*exprs)
                .withColumn(_PID, F.spark_partition_id())
                .withColumn(_LOCAL, F.monotonically_increasing_id()))
    numbered = numbered.withColumn(_LOCAL, F.col(_LOCAL) - F.shiftleft(F.col(_PID).cast("long"), 33))
    numbered = cut_lineage(numbered)
    counts = numbered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"))
    out = numbered.join(F.broadcast(offsets), _PID, "left")
    out = out.withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col(_LOCAL)
                                + F.lit(start)).cast("long"))
    return out.drop(_PID, _LOCAL, "__offset")


def dense_ids(df: DataFrame, id_col: str, above: Column | int, order: list[Column | str]) -> DataFrame:
    """Give every row an id ``above + 1, above + 2, …`` with no gaps, in ``order``."""
    with_pos = global_positions(df, order, name="__pos", start=1)
    base = above if isinstance(above, Column) else F.lit(above)
    return with_pos.withColumn(id_col, (F.col("__pos") + base).cast("long")).drop("__pos")


def max_id(df: DataFrame, id_col: str) -> int:
    """Largest id of a table (0 for an empty table); a single aggregated value."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def group_positions(df: DataFrame, group: list[str], order: list[Column | str],
                    name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position of each row within its group, in ``order``.

    The rows are numbered in one global order of (group, order), which range
    partitioning spreads over many tasks even when one group is very large,
    and the group's first position is subtracted. Null group keys form groups.
    """
    keyed = df.withColumn("__gkey", F.struct(*[F.col(g) for g in group]))
    ranked = global_positions(keyed, [F.col("__gkey").asc_nulls_first(), *_sort_exprs(order)], "__gpos")
    first = ranked.groupBy("__gkey").agg(F.min("__gpos").alias("__gfirst"))
    out = ranked.join(first, ranked["__gkey"].eqNullSafe(first["__gkey"])).drop(first["__gkey"])
    return out.withColumn(name, (F.col("__gpos") - F.col("__gfirst") + 1).cast("long")) \
        .drop("__gkey", "__gpos", "__gfirst")
