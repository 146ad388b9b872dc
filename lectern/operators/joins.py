"""Joins of a large fact table to a dimension keyed uniquely, with hot keys salted.

When a few key values hold a large share of the fact rows (one text can hold
a tenth of all marks), a shuffle join sends each of them to a single task. The
hot keys are found with a distributed top-k over per-key counts (map-side
combined), so their number is bounded by ``hot_keys`` and they can be
broadcast. Fact rows of a hot key get one of ``salts`` salt values from a hash
of the row; the dimension row of a hot key is repeated once per salt. The join
on (key, salt) then spreads a hot key over ``salts`` tasks, reads the fact
side once more than a plain join (for the top-k) and replicates at most
``hot_keys * salts`` dimension rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_key_values(fact: DataFrame, key: str, hot_keys: int = 32) -> DataFrame:
    """The ``hot_keys`` most frequent non-null values of ``key`` in ``fact``."""
    return (fact.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
            .orderBy(F.col("__n").desc(), F.col(key).asc()).limit(hot_keys).select(key))


def split_hot_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                   hot_keys: int = 32, salts: int = 16) -> DataFrame:
    """``fact.join(dim, key, how)`` for a ``dim`` with at most one row per key.

    ``how`` is ``inner`` or ``left``. The salt is a hash of the whole fact row,
    so a recomputed task puts every row under the same salt again.
    """
    if how not in ("inner", "left"):
        raise ValueError("split_hot_join supports inner and left joins")
    hot = F.broadcast(hot_key_values(fact, key, hot_keys).withColumn("__hot", F.lit(True)))
    flagged = fact.join(hot, key, "left")
    salt = F.when(F.col("__hot"), F.pmod(F.xxhash64(*[F.col(c) for c in fact.columns]), F.lit(salts))) \
        .otherwise(F.lit(0)).cast("int")
    fact_salted = flagged.withColumn("__salt", salt).drop("__hot")
    dim_salted = dim.join(hot, key, "left").withColumn(
        "__salt", F.explode(F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                            .otherwise(F.array(F.lit(0))))).drop("__hot")
    return fact_salted.join(dim_salted, [key, "__salt"], how).drop("__salt")
