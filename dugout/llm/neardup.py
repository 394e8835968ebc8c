"""Near-duplicate documents by an LSH forest of MinHash signatures.

Documents are near copies when their sets of word shingles overlap by the
given share or more. The search has four steps:

1. Every text becomes its set of shingle hashes, a signature of MinHash values
   and a 128-bit sketch. Texts with equal sets count once from here on.
2. The forest: each tree sorts all signatures by its own sequence of values.
   Neighbours in that order with a long common prefix are candidates if their
   sketches agree. Runs that share the base prefix are compared as a whole;
   a longer run is descended, value by value, until its parts are small, so the
   depth follows how crowded a region is.
3. Candidates linked in any tree form a region. A region's whole sets meet in
   blocks of bounded size, and every pair of blocks meets, so each
   pair of its documents is tested exactly and none is emitted unless it links.
4. The links' connected components give each document its group.

A pair that overlaps by 80 % shares the base prefix of a tree with probability
0.41; over 20 trees it is missed with probability 0.00003.

The work grows in proportion to the texts, save in a region of more than
BLOCK_DOCS different texts: there it grows with the square of the number of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.streams import whole_groups
from dugout.llm.words import distinct_sets, mix, shingle_hashes, word_slices
from dugout.operators.components import connected_components

TREES, BASE_DEPTH, DEPTH = 20, 4, 8
SKETCH_BITS, SKETCH_APART = 128, 28
RUN_ROWS, BLOCK_DOCS, BLOCK_SHINGLES = 2048, 1024, 4_000_000
_SEEDS = mix(np.arange(1, 2 * TREES * DEPTH + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_SIGNATURE = ("doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch_a bigint, "
              "sketch_b bigint, upper array<bigint>, lower array<bigint>")


def near_duplicates(documents: DataFrame, work_dir: str, words: int = 5, percent: int = 80,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (the size of its set),
    ``component_id`` (the smallest id it is linked to, directly or not, its own
    included) and ``kept`` (whether that is its own).

    A-Z count as a-z; words are separated by ASCII white space. A text of fewer
    than ``words`` words is one shingle; a null or blank text has none and is
    linked to nothing. Rows without an id are linked to nothing and kept, with
    a null component. Rows that share an id count as one document. Other
    columns are ignored."""
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("bigint").alias("doc_id"),
                             F.col(text_column).alias("text"))
    _signatures(texts, words).write.mode("overwrite").parquet(f"{work_dir}/signatures")
    signatures = spark.read.parquet(f"{work_dir}/signatures")
    sets = signatures.select("doc_id", "n_shingles", "set_a", "set_b")
    # Joined from a stored table, the copies of one text can be shared by several tasks.
    (sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b", "n_shingles")
     .agg(F.min("doc_id").alias("class_id")).write.mode("overwrite").parquet(f"{work_dir}/classes"))
    classes = spark.read.parquet(f"{work_dir}/classes")

    candidates = _forest(signatures.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi"))
    regions = connected_components(candidates, f"{work_dir}/regions")
    members = _blocks(regions.select(F.col("node").alias("doc_id"), F.col("component").alias("region")), sets)
    links = _confirmed(texts.join(members, "doc_id"), words, percent)
    components = connected_components(links, f"{work_dir}/links")

    found = (sets.join(classes, ["set_a", "set_b", "n_shingles"], "left")
             .join(components.withColumnRenamed("node", "class_id"), "class_id", "left"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def _signatures(texts: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(1)):
                sets, bounds = distinct_sets(*shingle_hashes(part.hashes, part.bounds, words))
                ids = batch.column(0).slice(part.first, len(bounds) - 1)
                yield _signed(ids, sets, bounds)

    return texts.mapInArrow(sign, _SIGNATURE)


def _signed(ids: pa.Array, sets: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Signature rows of the documents ``ids``. Empty sets get zeros."""
    count = len(bounds) - 1
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    least = np.zeros((TREES * DEPTH, count), np.uint32)
    prints = np.zeros((2, count), np.uint64)
    if len(full):
        starts, keys = bounds[:-1][full], sets.astype(np.uint32)
        for k in range(TREES * DEPTH):
            value = keys * _SEEDS[2 * k]
            value ^= value >> np.uint32(15)
            value *= _SEEDS[2 * k + 1]
            least[k, full] = np.minimum.reduceat(value, starts)
        prints[0, full] = np.add.reduceat(sets, starts)
        prints[1, full] = np.add.reduceat(mix(sets), starts)
    values = mix(least.astype(np.uint64) + np.uint64(1))
    bits = (values[:SKETCH_BITS] & np.uint64(1)).reshape(2, 64, count)
    sketch = (bits << np.arange(64, dtype=np.uint64)[None, :, None]).sum(1, dtype=np.uint64)
    short = (values >> np.uint64(48)).reshape(TREES, 2, BASE_DEPTH, count)
    packed = (short << np.array([48, 32, 16, 0], np.uint64)[None, None, :, None]).sum(2, dtype=np.uint64)
    offsets = pa.array(np.arange(count + 1, dtype=np.int32) * TREES)
    lists = [pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(packed[:, half].T).ravel().view(np.int64)))
             for half in (0, 1)]
    longs = [pa.array(x.view(np.int64)) for x in (*prints, *sketch)]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes.astype(np.int64)), *longs, *lists],
        ["doc_id", "n_shingles", "set_a", "set_b", "sketch_a", "sketch_b", "upper", "lower"])


def _forest(signatures: DataFrame) -> DataFrame:
    """Candidate links (a, b): documents of one run of a tree whose sketches agree."""
    rows = signatures.select("doc_id", "sketch_a", "sketch_b",
                             F.posexplode(F.arrays_zip("upper", "lower")).alias("tree", "key"))
    rows = rows.select("tree", F.col("key.upper").alias("upper"), F.col("key.lower").alias("lower"),
                       "doc_id", "sketch_a", "sketch_b")
    order = ["tree", "upper", "lower"]
    return (rows.repartitionByRange(*order, "doc_id").sortWithinPartitions(*order)
            .mapInArrow(_run_links, "a bigint, b bigint"))


def _run_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, bounds in whole_groups(batches, ["tree", "upper"]):
        ids, lower, one, two = (table.column(c).combine_chunks().to_numpy()
                                for c in ("doc_id", "lower", "sketch_a", "sketch_b"))
        sizes = np.diff(bounds)
        pairs = bounds[:-1][sizes == 2]
        near = _apart(one[pairs], two[pairs], one[pairs + 1], two[pairs + 1]) <= SKETCH_APART
        found = [(ids[pairs[near]], ids[pairs[near] + 1])]
        for at, size in zip(bounds[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            for a, b in _region_links(one[at:at + size], two[at:at + size], lower[at:at + size].view(np.uint64)):
                found.append((ids[at + a], ids[at + b]))
        left, right = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["a", "b"])


def _apart(one, two, other_one, other_two) -> np.ndarray:
    return np.bitwise_count((one ^ other_one).view(np.uint64)).astype(np.int32) + np.bitwise_count(
        (two ^ other_two).view(np.uint64))


def _region_links(one, two, lower, depth: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect the rows of a run whose sketches agree, as positions.
    A run over RUN_ROWS is split by its next signature value; its rows are also
    compared with their nearest neighbours across the parts."""
    count = len(one)
    if count <= RUN_ROWS:
        near = _apart(one[:, None], two[:, None], one[None], two[None]) <= SKETCH_APART
        label = np.arange(count)
        while True:
            new = np.where(near, label[None], count).min(1)
            new = new[new]
            if (new == label).all():
                break
            label = new
        rest = np.flatnonzero(label != np.arange(count))
        yield rest, label[rest]
        return
    for lag in range(1, 9):
        near = np.flatnonzero(_apart(one[lag:], two[lag:], one[:-lag], two[:-lag]) <= SKETCH_APART)
        yield near + lag, near
    if depth < DEPTH - BASE_DEPTH:
        value = lower >> np.uint64(48 - 16 * depth)
        cuts = np.flatnonzero(value[1:] != value[:-1]) + 1
    else:
        cuts = np.arange(RUN_ROWS, count, RUN_ROWS)
    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), count]):
        if b - a > 1:
            for x, y in _region_links(one[a:b], two[a:b], lower[a:b], depth + 1):
                yield x + a, y + a


def _blocks(regions: DataFrame, sets: DataFrame) -> DataFrame:
    """Each document of a region once for every pair of blocks it is in."""
    rows = regions.join(sets.select("doc_id", "n_shingles"), "doc_id")
    blocks = F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    rows = rows.join(rows.groupBy("region").agg(blocks.cast("int").alias("blocks")), "region")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (rows.select("doc_id", "region", own.alias("own"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
            .select("doc_id", "region", F.least("own", "other").alias("block_a"),
                    F.greatest("own", "other").alias("block_b")).distinct())


def _confirmed(rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between documents of one pair of blocks, tested on whole sets."""
    keys = ["region", "block_a", "block_b"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, keys):
            ids = table.column("doc_id").combine_chunks().to_numpy()
            parts, sizes = [], []
            for part in word_slices(table.column("text")):
                sets, ends = distinct_sets(*shingle_hashes(part.hashes, part.bounds, words))
                parts.append(sets)
                sizes.append(np.diff(ends))
            sets, ends = np.concatenate(parts), np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
            found = [links for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()) if b - a > 1
                     for links in [_set_links(ids[a:b], sets[ends[a]:ends[b]], ends[a:b + 1] - ends[a], percent)]]
            if found:
                left, right = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["a", "b"])

    return (rows.select(*keys, "doc_id", "text").repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(link, "a bigint, b bigint"))


def _set_links(ids, sets, ends, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(document, smallest document of its group) for all linked documents.
    Each set is compared with all sets of a fitting size in one pass."""
    sizes = np.diff(ends)
    order = np.argsort(sizes, kind="stable")
    _, codes = np.unique(sets, return_inverse=True)
    codes = np.concatenate([codes[ends[i]:ends[i + 1]] for i in order.tolist()])
    ids, sizes = ids[order], sizes[order]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    last = np.searchsorted(sizes * percent, sizes * 100, "right")
    label = np.arange(len(ids))
    marked = np.zeros(codes.max(initial=0) + 1, np.int32)
    for i in range(len(ids) - 1):
        to = int(last[i])
        if to <= i + 1 or not sizes[i]:
            continue
        own = codes[ends[i]:ends[i + 1]]
        marked[own] = 1
        common = np.add.reduceat(marked[codes[ends[i + 1]:ends[to]]], ends[i + 1:to] - ends[i + 1])
        marked[own] = 0
        hits = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1:to] - common)) + i + 1
        if len(hits):
            joined = np.unique(label[np.append(hits, i)])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, label, ids)
    least = least[label]
    return ids[ids != least], least[ids != least]
