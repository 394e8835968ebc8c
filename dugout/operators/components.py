"""Connected components of an undirected graph held as an edge table.

Alternates two steps until the edges stop changing: every node's larger
neighbours are linked to the node's smallest neighbour, then its smaller
ones are. Chains at least halve each time, so the number of rounds grows with
the logarithm of the longest path, not with its length. Minima are plain
map-side combined aggregates, stored before they are joined back: Spark splits a hot
key only if both sides come from a shuffle of their own, so that is how a node with very
many neighbours is shared by several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``edges`` has two bigint columns, in any direction and with repeats.
    Returns ``node`` and ``component``, the smallest node reachable from it,
    for every node with a link to another node. Each round is written below
    ``work_dir``, so a lost executor recomputes one round only."""
    spark = edges.sparkSession
    first, second = edges.columns
    a, b = F.col(first), F.col(second)
    links = (edges.where(a != b)
             .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    before, step = None, 0
    while True:
        path = f"{work_dir}/components-{step}"
        links.write.mode("overwrite").parquet(path)
        links = spark.read.parquet(path)
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if after == before:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
                links.select(F.col("lo").alias("node"), F.col("lo").alias("component"))).distinct()
        before, step = after, step + 1
        links = _link_smaller(_link_larger(links, f"{path}-larger"), f"{path}-smaller")


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.mode("overwrite").parquet(path)
    return table.sparkSession.read.parquet(path)


def _link_larger(links: DataFrame, path: str) -> DataFrame:
    """Each node hands its larger neighbours over to the least of its neighbours and itself."""
    both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        links.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = _stored(least.select("node", F.least("node", "least").alias("least")), f"{path}/least")
    # A link's smaller end hands over its larger one.
    moved = links.join(least.withColumnRenamed("node", "lo"), "lo").select("hi", F.col("least").alias("lo"))
    return _stored(moved.distinct(), f"{path}/links")


def _link_smaller(links: DataFrame, path: str) -> DataFrame:
    """Each node hands its smaller neighbours, and itself, over to the least of them."""
    least = _stored(links.groupBy("hi").agg(F.min("lo").alias("least")), f"{path}/least")
    moved = (links.join(least, "hi").where("lo > least")
             .select(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return moved.unionByName(least.select("hi", F.col("least").alias("lo"))).distinct()
