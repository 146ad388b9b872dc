"""Near-duplicate vectors by a pivot-permutation index.

Every vector is described by its nearest reference points (pivots), in order. Two vectors are
candidates if they share at least two of them, so each vector is filed under every pair of its
nearest pivots; a long list is cut into blocks and all pairs of blocks are compared in separate
tasks. Candidates are verified by their exact cosine. A pair found under several pairs of pivots
counts only under the first. No pair leaves its task: a task returns, for each vector, how many
links it has there and the smallest vector it reaches there.

The number of pivots grows with the square root of the number of vectors, and that of their pairs with
the number itself, so lists stay short and ten times the vectors give about ten times the comparisons.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.llm.components import components
from lectern.llm.inputs import bounded_sample, read_table
from lectern.session import cut_lineage

#: Vectors of one block; a task compares two blocks.
BLOCK = 2048
#: The least number of pivots, and how many vectors it serves: with more pivots, the lists of so few are too short to be worth a group.
PIVOTS, SERVED = 64, 60_000


def index_size(vectors: int) -> tuple[int, int]:
    """Number of pivots for so many vectors, and under how many of the nearest a vector is filed.

    Among more pivots, close vectors agree less often on the nearest few, so slightly more are taken.
    """
    pivots = max(PIVOTS, round(PIVOTS * math.sqrt(vectors / SERVED)))
    return pivots, 3 + int(math.log(pivots, 16))


def choose_pivots(vectors: DataFrame, most: int, sample: int) -> dict[int, np.ndarray]:
    """Unit pivots by vector length: from at most about ``sample`` vectors, each next pivot the one
    farthest from those chosen before."""
    rows = bounded_sample(vectors, F.col("rep"), sample).orderBy("rep").select("embedding").collect()
    pivots = {}
    for length in {len(r["embedding"]) for r in rows}:
        points = unit(np.array([r["embedding"] for r in rows if len(r["embedding"]) == length], float))
        chosen, closest = [0], points @ points[0]
        while len(chosen) < min(most, len(points)):
            chosen.append(int(np.argmin(closest)))
            closest = np.maximum(closest, points @ points[chosen[-1]])
        pivots[length] = points[chosen]
    return pivots


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True, initial=1e-300)  # squares neither overflow nor vanish
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def compare(cell: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Links between two blocks of one list, or within one block."""
    first, second = int(cell.first_block.iloc[0]), int(cell.second_block.iloc[0])
    a, b = cell[cell.block == first], cell[cell.block == second]
    if a.empty or b.empty:
        return pd.DataFrame({"rep": [], "links": [], "least": []})
    linked = unit(np.stack(a.embedding).astype(float)) @ unit(np.stack(b.embedding).astype(float)).T >= threshold
    if first == second:
        np.fill_diagonal(linked, False)
    # The pair counts here only if the two share no pivot that would make an earlier pair of pivots.
    low, high = int(cell.low.iloc[0]), int(cell.high.iloc[0])
    earlier = np.zeros(linked.shape, bool)
    a_near, b_near = np.stack(a.nearest), np.stack(b.nearest)
    for x in a_near.T:
        for y in b_near.T:
            earlier |= np.where((x < high) & (x != low), x, -1)[:, None] == np.where((y < high) & (y != low), y, -2)
    counted = linked & ~earlier
    a_ids, b_ids = a.rep.to_numpy(), b.rep.to_numpy()
    a_least, b_least = a_ids.copy(), b_ids.copy()
    while True:  # the smallest vector reachable by links within these blocks
        before = a_least.copy(), b_least.copy()
        for i in np.flatnonzero(linked.any(1)):
            a_least[i] = min(a_least[i], b_least[linked[i]].min())
        for j in np.flatnonzero(linked.any(0)):
            b_least[j] = min(b_least[j], a_least[linked[:, j]].min())
        if first == second:
            a_least = b_least = np.minimum(a_least, b_least)
        if np.array_equal(before[0], a_least) and np.array_equal(before[1], b_least):
            break
    found = pd.DataFrame({"rep": a_ids, "links": counted @ b.copies.to_numpy(), "least": a_least})
    if first != second:
        found = pd.concat([found, pd.DataFrame({"rep": b_ids, "links": a.copies.to_numpy() @ counted, "least": b_least})])
    return found[(found.links > 0) | (found.least < found.rep)]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95, sample: int = 4_000) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors(vec_id, embedding)``.

    Vectors link if their cosine, in double precision, is at least ``threshold``; vectors that are
    null, zero or hold null or non-finite components, and vectors of different lengths, don't. Equal
    vectors are compared once and count as often as they occur. Pivots come from a sample of
    about ``sample`` vectors, or of four for each pivot if that is more; every vector is indexed.
    """
    spark = vectors.sparkSession
    usable = (F.size("embedding") > 0) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x)
                                                  & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("embedding"))
    distinct = cut_lineage(rows.where(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull()).groupBy("embedding")
                           .agg(F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")))
    pivots, nearest = index_size(distinct.count())
    points = spark.sparkContext.broadcast(choose_pivots(distinct, pivots, max(sample, 4 * pivots)))

    def describe(batches):
        for batch in batches:
            lengths = batch.embedding.map(len)
            for length, part in batch.groupby(lengths):
                known = points.value.get(length)
                if known is None:  # a length missing from the sample: all such vectors share one list
                    near = np.tile([0, 1], (len(part), 1))
                else:
                    close = unit(np.stack(part.embedding).astype(float)) @ known.T
                    most = min(nearest, close.shape[1])
                    near = np.argpartition(-close, most - 1, axis=1)[:, :most]
                    if near.shape[1] < 2:
                        near = np.tile([0, 1], (len(part), 1))
                yield part.assign(nearest=list(near.astype(np.int32)))

    described = distinct.mapInPandas(describe, "embedding array<double>, rep long, copies long, nearest array<int>")
    pair = F.explode(F.flatten(F.transform("nearest", lambda x: F.transform(
        F.filter("nearest", lambda y: y > x), lambda y: F.struct(x.alias("low"), y.alias("high"))))))
    filed = described.withColumn("pair", pair).withColumn("size", F.size("embedding")) \
        .select("*", "pair.low", "pair.high").drop("pair")
    # One row for each pair of pivots and vector length, whatever the number of vectors.
    blocks = (filed.groupBy("size", "low", "high").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
              .select("size", "low", "high", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")))
    cells = (filed.join(blocks, ["size", "low", "high"])
             .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("first_block", F.least("block", "with")).withColumn("second_block", F.greatest("block", "with")))
    found = cut_lineage(
        cells.select("size", "low", "high", "first_block", "second_block", "block", "rep", "copies", "embedding", "nearest")
        .groupBy("size", "low", "high", "first_block", "second_block")
        .applyInPandas(lambda cell: compare(cell, threshold), "rep long, links long, least long"))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    reached = components(found.select(F.col("rep").alias("a"), F.col("least").alias("b")))
    groups = (distinct.join(links, "rep", "left").join(reached, distinct["rep"] == reached["node"], "left")
              .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "rep").alias("component_id")))
    out = rows.join(groups, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
