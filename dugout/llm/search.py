"""Ranked lexical search of all documents for each of a set of items.

Both sides have a hierarchy. A node over documents holds, for each term, the most
that the term counts in any document below it; a node over items holds the union of
their terms. Multiplied, the two give a bound on every score between them. Where that
bound is below the weakest of the items' kth best scores so far, the whole pair of
nodes is left out, which can't change the result.

Scores are whole numbers, so every order of adding them up gives the same ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.words import PUNCTUATED, word_slices

#: Terms are runs of ASCII letters and digits and of characters beyond ASCII.
TERMS = (PUNCTUATED == 1).astype(np.int8)
TERMS[[*range(9), *range(14, 32), 127]] = 0
#: Items searched for in one pass over the documents, and terms they have in all.
BLOCK_ITEMS, BLOCK_TERMS = 1 << 12, 1 << 20
#: One document in SAMPLE is searched first, for scores that the best must reach.
SAMPLE = 64
DOCUMENT_FAN, ITEM_FAN, LEVELS = 16, 8, 3
COMMON_TERMS = 40
_NO_ID = np.iinfo(np.int64).min


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions from each start to its end, and which span each comes from."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + (starts - np.cumsum(sizes) + sizes)[owner], owner


def _alike(owners: np.ndarray, terms: np.ndarray, count: int) -> np.ndarray:
    """An order in which those that have the same common terms lie side by side, which
    keeps the bounds of a tree over them close."""
    common = np.argsort(-np.bincount(terms), kind="stable")[:COMMON_TERMS]
    bits = np.zeros(terms.max(initial=0) + 1, np.int64)
    bits[common] = 1 << np.arange(COMMON_TERMS)[::-1][:len(common)]
    key = np.zeros(count, np.int64)
    np.bitwise_or.at(key, owners, bits[terms])
    return np.argsort(key, kind="stable")


@dataclass
class Items:
    """Items in the order of their tree: ``ids``, and for each level, from single
    items up, the terms of every node as ``terms[starts[n]:starts[n + 1]]``."""

    ids: list
    vocabulary: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, ids: list, owners: np.ndarray, hashes: np.ndarray) -> Items:
        vocabulary, terms = np.unique(hashes, return_inverse=True)
        order = _alike(owners, terms, len(ids))
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        levels, nodes = [], place[owners]
        for _ in range(LEVELS + 1):
            pairs = np.unique(nodes * len(vocabulary) + terms)
            nodes, terms = np.divmod(pairs, len(vocabulary))
            levels.append((terms, np.searchsorted(nodes, np.arange(nodes[-1] + 2))))
            nodes = nodes // ITEM_FAN
        return cls([ids[k] for k in order], vocabulary, levels)


class Documents:
    """A tree over a batch of documents. At each level, from single documents up,
    the entries of term ``t`` are ``starts[t]:starts[t + 1]``: ``nodes`` that have it and
    its ``peaks`` there. ``below`` is where each entry's own entries begin a level down."""

    def __init__(self, owners: np.ndarray, terms: np.ndarray, impacts: np.ndarray, vocabulary: int, count: int):
        order = _alike(owners, terms, count)
        place = np.empty(count, np.int64)
        place[order] = np.arange(count)
        self.order, self.levels = order, []
        nodes, below = place[owners], None
        by_term = np.lexsort((nodes, terms))
        nodes, terms, peaks = nodes[by_term], terms[by_term], impacts[by_term]
        for _ in range(LEVELS + 1):
            starts = np.searchsorted(terms, np.arange(vocabulary + 1))
            self.levels.append((nodes, peaks, starts, below))
            upper = nodes // DOCUMENT_FAN
            first = np.flatnonzero((np.diff(upper, prepend=-1) != 0) | (np.diff(terms, prepend=-1) != 0))
            peaks = np.maximum.reduceat(peaks, first) if len(first) else peaks
            nodes, terms, below = upper[first], terms[first], np.append(first, len(upper))


class Search:
    """The ``k`` best documents of every item among the batches seen so far."""

    def __init__(self, items: Items, weights: np.ndarray, floors: np.ndarray, k: int):
        self.items, self.weights, self.k = items, weights, k
        self.floors = np.maximum(floors, 1)
        self.scores = [np.zeros(0, np.int64)] * len(items.ids)
        self.found = [np.zeros(0, np.int64)] * len(items.ids)

    def add(self, ids: np.ndarray, documents: Documents) -> None:
        self.ids, self.documents = ids[documents.order], documents
        top = np.ones(1 + len(ids) // DOCUMENT_FAN ** LEVELS, bool)
        for node in range(len(self.items.levels[LEVELS][1]) - 1):
            self._visit(LEVELS, node, top)

    def _visit(self, level: int, node: int, open_above: np.ndarray) -> None:
        """Scores the node of items against the nodes of documents below those
        still open one level up, and goes down where the bound allows."""
        terms, bounds = self.items.levels[level]
        terms = terms[bounds[node]:bounds[node + 1]]
        nodes, peaks, starts, _ = self.documents.levels[level]
        if level == LEVELS:
            at, owner = _spans(starts[terms], starts[terms + 1])
        else:
            above, _, starts, below = self.documents.levels[level + 1]
            at, owner = _spans(starts[terms], starts[terms + 1])
            still = open_above[above[at]]
            at, own = _spans(below[at[still]], below[at[still] + 1])
            owner = owner[still][own]
        totals = np.zeros(1 + len(self.ids) // DOCUMENT_FAN ** level, np.int64)
        np.add.at(totals, nodes[at], peaks[at] * self.weights[terms][owner])
        if level == 0:
            self._offer(node, totals[:len(self.ids)])
            return
        first, size = node * ITEM_FAN, ITEM_FAN ** (level - 1)
        open_here = totals >= self.floors[node * ITEM_FAN ** level:(node + 1) * ITEM_FAN ** level].min()
        if open_here.any():
            for child in range(first, min(first + ITEM_FAN, -(-len(self.items.ids) // size))):
                self._visit(level - 1, child, open_here)

    def _offer(self, item: int, totals: np.ndarray) -> None:
        reached = np.flatnonzero(totals >= self.floors[item])
        if not len(reached):
            return
        scores = np.concatenate([self.scores[item], totals[reached]])
        found = np.concatenate([self.found[item], self.ids[reached]])
        best = np.lexsort((found, -scores))[:self.k]
        self.scores[item], self.found[item] = scores[best], found[best]
        if len(best) == self.k:
            self.floors[item] = max(self.floors[item], scores[best[-1]])


def _item_terms(items: DataFrame) -> DataFrame:
    """``item_id`` and the hash of each term of its texts, once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(1), kinds=TERMS):
                owner = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds)) + part.first
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner)), pa.array(part.hashes.view(np.int64))], ["item_id", "term"])

    return items.select(F.col("item_id").cast("bigint"), "text").mapInArrow(run, "item_id bigint, term bigint").distinct()


def _counted(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """For every document ``doc_id``, ``length`` (all its terms), and ``terms`` and ``counts``
    of those in the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(1), kinds=TERMS):
                count = len(part.bounds) - 1
                spots = np.minimum(np.searchsorted(vocabulary, part.hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[spots] == part.hashes)
                owner = np.repeat(np.arange(count), np.diff(part.bounds))[known]
                pairs, counts = np.unique(owner * len(vocabulary) + spots[known], return_counts=True)
                owner, terms = np.divmod(pairs, len(vocabulary))
                bounds = pa.array(np.searchsorted(owner, np.arange(count + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, count), pa.array(np.diff(part.bounds).astype(np.int64)),
                     pa.ListArray.from_arrays(bounds, pa.array(terms.astype(np.int32))),
                     pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32)))],
                    ["doc_id", "length", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, length bigint, terms array<int>, counts array<int>")


def _best(counted: DataFrame, items: Items, weights: np.ndarray, floors: np.ndarray, texts: int, total: int, k: int) -> DataFrame:
    """The ``k`` best documents of each item in every task that reach its floor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Search(items, weights, floors, k)
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy(zero_copy_only=False)
            lengths, sizes = batch.column(1).to_numpy(), batch.column(2).value_lengths().to_numpy()
            terms, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in (2, 3))
            owners = np.repeat(np.arange(len(ids)), sizes)
            damping = 50 + 50 * lengths * texts // total
            impacts = 1_000_000_000 * counts // (1000 * counts + 20 * damping[owners])
            search.add(ids, Documents(owners, terms, impacts, len(weights), len(ids)))
        owner = np.repeat(np.arange(len(items.ids)), [len(s) for s in search.scores])
        found = np.concatenate(search.found)
        yield pa.RecordBatch.from_arrays(
            [pa.array(items.ids, pa.int64()).take(pa.array(owner)), pa.array(found, mask=found == _NO_ID),
             pa.array(np.concatenate(search.scores))], ["item_id", "doc_id", "score"])

    found = counted.where(F.size("terms") > 0).mapInArrow(run, "item_id bigint, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(documents: DataFrame, items: DataFrame, work_dir: str, k: int = 50) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` documents that score
    highest for each item, above 0; equal scores by ``doc_id``, null first.

    A term is a run of letters, digits and characters beyond ASCII, only A-Z in lower
    case. Rare terms weigh more, repeated ones add less and less, and long documents need
    more of them. Rows of ``items`` that share an id are one item with the terms of all.
    Rows of ``documents`` that repeat each count and rank. Null and empty texts have no terms;
    an item without any has no rows. Other columns are ignored."""
    spark = documents.sparkSession
    _item_terms(items).write.parquet(f"{work_dir}/items")
    wanted = spark.read.parquet(f"{work_dir}/items")
    terms, count = wanted.agg(F.count(F.lit(1)), F.count_distinct(F.coalesce("item_id", F.lit(_NO_ID)))).first()
    blocks = max(1, -(-terms // BLOCK_TERMS), -(-count // BLOCK_ITEMS))
    ranked = []
    for block in range(blocks if terms else 0):
        own = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if not own.num_rows:
            continue
        ids = own["item_id"].combine_chunks().dictionary_encode("encode")
        tree = Items.of(ids.dictionary.to_pylist(), ids.indices.to_numpy().astype(np.int64),
                        own["term"].to_numpy().astype(np.int64).view(np.uint64))
        path = f"{work_dir}/counted-{block}"
        _counted(documents, tree.vocabulary).write.parquet(path)
        counted = spark.read.parquet(path)
        texts, total = counted.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
        if not texts:
            continue
        spread = np.zeros(len(tree.vocabulary), np.int64)
        for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            spread[term] = holders
        weights = np.array([math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in spread.tolist()])
        floors = np.zeros(len(tree.ids), np.int64)
        sample = counted.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
        weakest = {i: score for i, score in _best(sample, tree, weights, floors, texts, total, k)
                   .where(F.col("rank") == k).select("item_id", "score").toLocalIterator()}
        floors = np.array([weakest.get(i, 0) for i in tree.ids])
        ranked.append(_best(counted, tree, weights, floors, texts, total, k))
    if not ranked:
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionAll, ranked).select("item_id", "rank", "doc_id", "score")
