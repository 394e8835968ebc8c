"""Mixing sources to target weights by Pfair scheduling.

A source that owns ``units`` of the ``period`` slots of a cycle has a block to
place every ``period / units`` slots: block ``j`` may come from slot
``floor(j * period / units)`` on and must come before ``ceil((j + 1) * period /
units)``. Giving each slot to the block that is due first keeps every source
within one block of its share at every point of the mix. The cycle repeats, so
one cycle is scheduled and all blocks are placed by a join with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS, CHUNK_DOCS = 16_384, 2_048


def capped_units(documents: DataFrame, cap: float = 0.25, resolution: int = 1000) -> DataFrame:
    """``source`` and ``units`` of a cycle: shares of the corpus's characters, save
    that no source counts for more than ``cap`` of it. Every source gets a unit
    at least. A null source counts as one named by the empty string."""
    sizes = documents.groupBy(_source()).agg(F.sum(_chars()).alias("chars"))
    share = F.least(F.col("chars") / F.sum("chars").over(Window.partitionBy()), F.lit(cap))
    sizes = sizes.withColumn("share", share)
    units = F.round(F.col("share") / F.sum("share").over(Window.partitionBy()) * resolution)
    return sizes.select("source", F.greatest(units, F.lit(1)).cast("int").alias("units"))


def _source() -> Column:
    return F.coalesce("source", F.lit("")).alias("source")


def _chars() -> Column:
    return F.coalesce(F.length("text"), F.lit(0)) + 1


def cycle(units: DataFrame) -> DataFrame:
    """The slots of one cycle: ``source``, ``units``, ``period``, ``turn`` (the number of
    the source's block in the cycle) and ``slot``. One row holds all sources while
    the cycle is scheduled, so it suits thousands of sources, not millions."""
    sources = units.agg(F.array_sort(F.collect_list(F.struct("source", "units"))).alias("sources"),
                        F.sum("units").cast("int").alias("period")).where("period > 0")
    due_first = """array_min(filter(
        transform(sources, (s, i) -> named_struct(
            'due', ceil((state.done[i] + 1) * period / s.units), 'source', i,
            'open', state.done[i] < s.units and floor(state.done[i] * period / s.units) <= slot)),
        block -> block.open)).source"""
    order = F.expr(f"""
        aggregate(sequence(0, period - 1),
            named_struct('done', transform(sources, s -> 0L), 'order', cast(array() as array<int>)),
            (state, slot) -> aggregate(array({due_first}), state, (same, pick) -> named_struct(
                'done', transform(same.done, (n, i) -> if(i = pick, n + 1L, n)),
                'order', concat(same.order, array(pick)))),
            state -> state.order)""")
    slots = sources.select("sources", "period", F.posexplode(order).alias("slot", "pick"))
    slots = slots.select("period", "slot", F.get("sources", F.col("pick")).alias("own"))
    turn = F.row_number().over(Window.partitionBy("own.source").orderBy("slot")) - 1
    return slots.select("own.source", "own.units", "period", turn.alias("turn"), "slot")


def mix(documents: DataFrame, units: DataFrame, work_dir: str, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``source``, ``block`` (of its source), ``slot`` (of the mix), ``place`` (the
    character of the block at which the document begins) and ``mixed``.

    Documents of a source are shuffled by hash and fill its blocks one after the other; a
    document longer than a block delays the source's next one. Every document
    gets its slot. ``mixed`` tells which of them come before the mix ends: when
    the sources that still have documents own no more units than the largest source
    of all and a fiftieth, too few to keep to the weights. Documents of sources without units are not mixed and
    have no slot. Null texts are one character long; rows with equal ids or
    texts are placed one by one."""
    spark = documents.sparkSession
    rows = documents.select("doc_id", _source(), _chars().cast("bigint").alias("chars"))
    chunks = rows.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / CHUNK_DOCS).alias("chunks"))
    rows = rows.join(F.broadcast(chunks), "source").select(
        "doc_id", "source", "chars", F.pmod(F.xxhash64("doc_id", F.lit(1)), "chunks").alias("chunk"))
    within = Window.partitionBy("source", "chunk").orderBy(F.xxhash64("doc_id", F.lit(2)), "doc_id", "chars")
    rows = rows.withColumn("start", F.sum("chars").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("chars"))
    path = f"{work_dir}/chunks"
    rows.write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)

    sizes = rows.groupBy("source", "chunk").agg(F.sum("chars").alias("chars"))
    ahead = Window.partitionBy("source").orderBy("chunk").rowsBetween(Window.unboundedPreceding, 0)
    offsets = sizes.select("source", "chunk", (F.sum("chars").over(ahead) - F.col("chars")).alias("offset"))
    slots = cycle(units)
    slots.write.mode("overwrite").parquet(f"{work_dir}/cycle")
    slots = spark.read.parquet(f"{work_dir}/cycle")
    shares = slots.select("source", "units", "period").distinct()

    start = F.col("start") + F.col("offset")
    placed = rows.join(offsets, ["source", "chunk"]).join(shares, "source", "left").select(
        "doc_id", "source", "units", "period", F.floor(start / block_chars).alias("block"), (start % block_chars).alias("place"))
    placed = placed.withColumn("turn", F.pmod("block", F.col("units"))).join(
        slots.select("source", "turn", "slot"), ["source", "turn"], "left")
    slot = F.floor(F.col("block") / F.col("units")) * F.col("period") + F.col("slot")
    placed = placed.withColumn("slot", slot)

    ends = placed.where("slot is not null").groupBy("source", "units", "period").agg(F.max("slot").alias("last"))
    gone = F.sum("units").over(Window.partitionBy().orderBy("last", "source"))
    most = F.max("units").over(Window.partitionBy())
    ends = ends.select("last", "period", gone.alias("gone"), most.alias("most")).where("gone + most >= 0.98 * period")
    return placed.join(F.broadcast(ends.agg(F.min("last").alias("end"))), how="left").select(
        "doc_id", "source", "block", "slot", "place", F.coalesce(F.col("slot") <= F.col("end"), F.lit(False)).alias("mixed"))
