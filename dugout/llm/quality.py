"""Document quality by importance resampling.

Two generative models over hashed one- and two-word features are counted, one
from documents labelled good and one from all documents. The log ratio of a
document's probability under the two, scaled to a short stretch of the text so
that length does not count, is its importance weight. Toxic documents
read like good ones but for a few words, so words are also weighed by how surely
more toxic texts than clean ones hold them; texts with enough of these are never
kept. The others are drawn without replacement by Gumbel top-k: the ``k`` greatest
sums of log weight and Gumbel noise, ``k`` being the number of documents that the good
model explains about as well as the raw one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.words import PUNCTUATED, Words, mix, word_slices

BUCKETS, WORD_BUCKETS = 1 << 16, 1 << 20
#: Standard errors taken off a word's log odds of being toxic, and evidence that each
#: distinct word has to add on average: in long clean texts some words look toxic by chance.
DOUBT, ALLOWANCE = 2.5, 0.01
#: Words that a weight speaks for: long texts weigh as much as that many of their words
#: on average, short ones less.
SPAN = 20
#: Labels of documents that the target model learns from.
GOOD = "quality = 1 and coalesce(toxic, 0) = 0"
_REPEATED, _OPENING = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def features(words: Words) -> np.ndarray:
    """Buckets of each word and of each word with the one before it, one row
    each. A word that repeats its predecessor counts as a repeat mark."""
    own = words.hashes.copy()
    own[1:][words.hashes[1:] == words.hashes[:-1]] = _REPEATED
    before = np.full(len(own), _OPENING)
    before[1:] = own[:-1]
    first = words.bounds[:-1]
    before[first[first < len(own)]] = _OPENING
    return np.stack([mix(own), mix(before * np.uint64(3) + own)]) % np.uint64(BUCKETS)


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text and the bucket of each distinct word of each text."""
    texts = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    pairs = np.unique(texts * WORD_BUCKETS + (mix(words.hashes) % np.uint64(WORD_BUCKETS)).astype(np.int64))
    return pairs // WORD_BUCKETS, pairs % WORD_BUCKETS


def toxic_words(documents: DataFrame, labels: DataFrame, fit_rows: int = 100_000) -> tuple[np.ndarray, float]:
    """The evidence of each word bucket that a text is toxic, and how much of it a text
    needs: the log odds of a clean label. ``labels`` has ``doc_id`` and ``toxic``, 0 or 1;
    at most ``fit_rows`` labelled documents, chosen by hash, are counted. Only words that
    stand in twice as many toxic texts as clean ones are evidence, so those of a language
    with more toxic texts than others are not. Without labels of both kinds no word is."""
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    counts = (documents.join(F.broadcast(known), "doc_id").select("text", (F.col("toxic") > 0).alias("toxic"))
              .mapInArrow(_texts_with, "bucket int, clean bigint, toxic bigint")
              .groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
              .where(f"toxic > 0 or bucket = {WORD_BUCKETS}").toArrow())
    texts = np.zeros((2, WORD_BUCKETS + 1))
    texts[:, counts["bucket"].to_numpy()] = counts["clean"].to_numpy(), counts["toxic"].to_numpy()
    clean, toxic = texts[:, -1]
    if not clean or not toxic:
        return np.zeros(WORD_BUCKETS), 0.0
    texts = texts[:, :-1] + 0.5
    odds = np.log(texts[1] / (toxic + 1)) - np.log(texts[0] / (clean + 1)) - DOUBT * np.sqrt((1 / texts).sum(0))
    return np.where(texts[1] > 2 * texts[0], np.maximum(odds, 0), 0), float(np.log(clean / toxic))


def _texts_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many clean and toxic texts of a partition hold each word bucket; the
    bucket after the last one counts all texts."""
    counts = np.zeros((2, WORD_BUCKETS + 1), np.int64)
    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False)
        counts[:, -1] += np.bincount(toxic, minlength=2)
        for part in word_slices(batch.column(0), kinds=PUNCTUATED):
            texts, buckets = distinct_words(part)
            np.add.at(counts, (toxic[part.first + texts].astype(np.int64), buckets), 1)
    seen = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *(pa.array(c[seen]) for c in counts)],
                                     ["bucket", "clean", "toxic"])


def importance(documents: DataFrame, good: DataFrame, labels: DataFrame | None = None, fit_rows: int = 100_000) -> DataFrame:
    """``doc_id``, ``log_weight`` and ``toxic_weight`` for every document. ``good`` names good
    documents by ``doc_id``; at most ``fit_rows`` of them, chosen by hash,
    form the target model, so the ids that every task receives are bounded.
    ``labels`` are those of ``toxic_words``; a text is toxic if its ``toxic_weight`` is above 0.

    A null or blank text weighs 0, as does every text if no good document
    is known. Labels of unknown documents and null labels are ignored."""
    texts = documents.select("doc_id", "text")
    target = (good.where("doc_id is not null").select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows).withColumn("good", F.lit(True)))
    counts = np.zeros((2, BUCKETS))
    for row in (texts.join(F.broadcast(target), "doc_id", "left")
                .select("text", F.coalesce("good", F.lit(False)).alias("good"))
                .mapInArrow(_counted, "bucket int, n bigint, n_good bigint")
                .groupBy("bucket").agg(F.sum("n"), F.sum("n_good")).toLocalIterator()):
        counts[:, row[0]] = row[1], row[2]
    raw, wanted = np.log(counts + 1) - np.log(counts.sum(1, keepdims=True) + BUCKETS)
    ratio = wanted - raw if counts[1].any() else np.zeros(BUCKETS)
    evidence, needed = toxic_words(texts, labels, fit_rows) if labels is not None else (np.zeros(WORD_BUCKETS), 0.0)
    evidence = (evidence - ALLOWANCE).astype(np.float32)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column(1), kinds=PUNCTUATED):
                sums = np.concatenate([[0.0], np.cumsum(ratio[features(part)].sum(0))])
                sizes = np.diff(part.bounds)
                at, buckets = distinct_words(part)
                toxic = np.bincount(at, evidence[buckets], len(sizes)) - needed
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(sizes)), pa.array(np.diff(sums[part.bounds]) * SPAN / (sizes + SPAN)),
                     pa.array(toxic)],
                    ["doc_id", "log_weight", "toxic_weight"])

    return texts.mapInArrow(weigh, "doc_id bigint, log_weight double, toxic_weight double")


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feature counts of a partition: of all its texts, and of the good ones."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        good = batch.column(1).to_numpy(zero_copy_only=False)
        for part in word_slices(batch.column(0), kinds=PUNCTUATED):
            sizes = np.diff(part.bounds)
            wanted = np.repeat(good[part.first:part.first + len(sizes)], sizes)
            for buckets in features(part).astype(np.int64):
                counts[0] += np.bincount(buckets, minlength=BUCKETS)
                counts[1] += np.bincount(buckets[wanted], minlength=BUCKETS)
    seen = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), *(pa.array(c[seen]) for c in counts)],
                                     ["bucket", "n", "n_good"])


def resample(weights: DataFrame, floor: float = -20.0, seed: int = 7) -> DataFrame:
    """Adds ``priority`` (log weight plus Gumbel noise drawn from the id) and
    ``kept``. Toxic documents are not kept. Of the others, as many are kept as weigh ``floor``
    or more; those with the greatest priorities are. Equal priorities at the border all stay."""
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    drawn = weights.withColumn("priority", F.col("log_weight") - F.log(-F.log(uniform)))
    clean = F.col("toxic_weight") <= 0
    wanted = weights.where(clean & (F.col("log_weight") >= floor)).count()
    border = kth_greatest(drawn.where(clean), "priority", wanted)
    return drawn.withColumn("kept", F.lit(False) if border is None else clean & (F.col("priority") >= border))


def kth_greatest(rows: DataFrame, column: str, k: int, bins: int = 1024) -> float | None:
    """The ``k``-th greatest value, found by counting in ever finer bins; null
    for ``k`` = 0 or no rows. The driver sees ``bins`` counts at a time."""
    value, inside = F.col(column), F.lit(True)
    while k > 0:
        low, high, count = rows.where(inside).agg(F.min(value), F.max(value), F.count(value)).first()
        if count <= k or low == high:
            return low
        width = (high - low) / bins
        bin_of = F.least(F.floor((value - low) / width), F.lit(bins - 1)) if width else F.lit(0)
        if not width:
            return low
        for index, size in sorted(map(tuple, rows.where(inside).groupBy(bin_of).count().collect()), reverse=True):
            if k <= size:
                inside = inside & (bin_of == index)
                break
            k -= size
    return None
