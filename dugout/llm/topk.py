"""Exact top-k search by inner product.

Vectors are dealt into shards and queries into tiles, both of bounded size.
Each pair of a tile and a shard is one matrix product, from which every query
keeps its best ``k``; those short lists are then merged level by level, FAN
lists at a time, so no task ever sees all lists of a large collection.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD, TILE, FAN = 4096, 2048, 16
#: Sums below these are exact in double precision and in 64-bit integers.
_EXACT, _LONG = float(1 << 53), float(1 << 63)
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def scaled(vector: str | Column, factor: int = 256) -> Column:
    """Each component as a whole number: ``floor(factor * x)`` with x as double."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("double"))


def usable(vector: str | Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf"))),
                      F.lit(False))


def top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for each query, or
    all if there are fewer: ``query_id``, ``rank`` (from 1), ``vec_id``,
    ``score``. Both inputs have ``vec_id`` and ``vector``, whole numbers held as
    doubles. A query does not find its own id; equal scores go to the smaller
    id. Only vectors of the query's length are compared. Rows without an id are
    ignored; of rows that share an id, each counts, and each query row has a list of its own. A
    score beyond 64 bits counts as the greatest or least 64-bit number."""
    vectors, queries = (x.where("vec_id is not null").select("vec_id", "vector", F.size("vector").alias("length"))
                        for x in (vectors, queries))
    copy = F.row_number().over(Window.partitionBy("vec_id").orderBy("vector"))
    queries = queries.withColumn("copy", copy)
    shards, tiles = max(1, -(-vectors.count() // SHARD)), max(1, -(-queries.count() // TILE))
    keys = ["length", "tile", "shard"]
    right = vectors.select("vec_id", "vector", "length", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard"),
                           _each(tiles).alias("tile"))
    left = queries.select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), "copy", "length", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).alias("tile"),
                          _each(shards).alias("shard"))

    def product(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if some.empty or others.empty:
            return pd.DataFrame({"query_id": [], "copy": [], "vec_id": [], "score": [], "shard": []})
        others = others.sort_values("vec_id", kind="stable")
        ids, own = others["vec_id"].to_numpy(), some["query_id"].to_numpy()
        a, b = np.stack(some["query"].to_numpy()), np.stack(others["vector"].to_numpy())
        scores = np.where(own[:, None] == ids, _LEAST, _products(a, b))
        best = _first_greatest(scores, k)
        found = np.take_along_axis(scores, best, 1)
        real = found > _LEAST
        rows = np.broadcast_to(np.arange(len(own))[:, None], best.shape)[real]
        return pd.DataFrame({"query_id": own[rows], "copy": some["copy"].to_numpy()[rows], "vec_id": ids[best][real],
                             "score": found[real], "shard": others["shard"].iloc[0]})

    lists = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(
        product, "query_id bigint, copy int, vec_id bigint, score bigint, shard bigint")
    while shards > 1:
        shards = -(-shards // FAN)
        lists = _ranked(lists.withColumn("shard", F.floor(F.col("shard") / FAN)), ["query_id", "copy", "shard"], k).drop("rank")
    return _ranked(lists, ["query_id", "copy"], k).select("query_id", "rank", "vec_id", "score")


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, in the fastest arithmetic that is exact."""
    most = np.abs(a).max() * np.abs(b).max() * a.shape[1] if a.size else 0
    if most < _EXACT:
        return (a @ b.T).astype(np.int64)
    if most < _LONG:
        return a.astype(np.int64) @ b.astype(np.int64).T
    whole = [np.array([[int(x) for x in row] for row in side], object) for side in (a, b)]
    return np.clip(whole[0] @ whole[1].T, _LEAST + 1, _MOST).astype(np.int64)


def _each(count: int) -> Column:
    """One row for each number below ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(count - 1).cast("bigint")))


def _ranked(lists: DataFrame, keys: list[str], k: int) -> DataFrame:
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _first_greatest(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the ``k`` greatest values of each row, the first ones of equals."""
    count = scores.shape[1]
    if count <= k:
        return np.broadcast_to(np.arange(count), scores.shape)
    border = np.partition(scores, count - k, 1)[:, count - k, None]
    above, level = scores > border, scores == border
    room = k - above.sum(1, keepdims=True)
    chosen = above | (level & (np.cumsum(level, 1) <= room))
    return np.nonzero(chosen)[1].reshape(len(scores), k)
