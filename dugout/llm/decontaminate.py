"""Benchmark items found in documents, also when their numbers, names or
units were changed.

Texts become templates: numbers, units after numbers and words with a capital, names
among them, are replaced by typed placeholders. Windows of template words are
hash-joined between documents and items. A document is reported for an
item if their windows, aligned at about one offset, cover enough of the item and
each value that the item has in a placeholder always meets the same value in
the document, as it does in a question asked anew with other parameters.

Items that are short or made mostly of placeholders say too little as templates. Of
these the words themselves are looked for.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.words import PUNCTUATED, Words, mix, word_slices

WINDOW, COVERAGE = 8, 0.5
#: Offsets that differ by less than SHIFT, as after an inserted word, count together.
SHIFT = 4
#: Shorter items occur in any text by chance and are found only as a whole document.
LEAST_PHRASE = 4
FILTER_BITS = 24
#: Units that count as such right after a number.
UNITS = ("mm cm m km in inch inches ft foot feet yd yard yards mile miles mg g kg t lb lbs oz ounce ounces ml cl l "
         "litre litres liter liters s sec second seconds min minute minutes h hr hour hours day days week weeks "
         "month months year years k w kw mw v a hz khz mhz ghz b kb mb gb tb j kj n pa c f eur usd gbp dollar "
         "dollars euro euros cent cents percent kmh mph")
_NUMBER, _UNIT, _NAME = (np.uint64(x) for x in (11, 12, 13))


def _word_hashes(words: str) -> np.ndarray:
    return next(word_slices(pa.array([words]), kinds=PUNCTUATED)).hashes


@dataclass
class Template:
    """Template words of a slice of texts; ``values`` are what placeholders stand for, else 0.
    ``plain`` are the words that the templates were made of."""

    first: int
    words: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    plain: np.ndarray
    plain_bounds: np.ndarray


def templates(texts: pa.Array) -> Iterator[Template]:
    units = _word_hashes(UNITS)
    for part in word_slices(texts, kinds=PUNCTUATED):
        yield _template(part, units)


def _template(part: Words, units: np.ndarray) -> Template:
    data = np.append(part.data, np.zeros(3, np.uint8))
    start, second = data[part.starts], data[part.starts + 1]
    mark = PUNCTUATED[start] == 2
    accented = (start == 0xC3) & (second >= 0x80) & (second < 0x9F)
    after = np.where(accented, data[part.starts + 2], second)
    capital = (((start >= 65) & (start < 91)) | accented) & ((after >= 97) & (after < 123) | (after >= 0x80)) & (
        part.starts + 1 + accented < part.ends)
    number = (start >= 48) & (start < 58)

    texts = np.repeat(np.arange(len(part.bounds) - 1), np.diff(part.bounds))[~mark]
    hashes, number, name = part.hashes[~mark], number[~mark], capital[~mark]
    same = np.zeros(len(texts), bool)
    same[1:] = texts[1:] == texts[:-1]
    unit = np.zeros(len(texts), bool)
    unit[1:] = number[:-1] & same[1:] & np.isin(hashes[1:], units)
    kind = np.select([number, unit, name], [_NUMBER, _UNIT, _NAME], np.uint64(0))
    runs_on = np.zeros(len(texts), bool)
    # Marks part names but not the groups of digits in a number.
    beside = np.diff(np.flatnonzero(~mark)) == 1
    runs_on[1:] = (kind[1:] == kind[:-1]) & (kind[1:] > 0) & same[1:] & (beside | (kind[1:] == _NUMBER))
    begins = np.flatnonzero(~runs_on)
    values = np.where(kind > 0, mix(hashes), np.uint64(0))
    values = np.add.reduceat(values, begins) if len(begins) else values
    words = np.where(kind > 0, kind, hashes)[begins]
    every = np.arange(len(part.bounds))
    return Template(part.first, words, values, np.searchsorted(texts[begins], every), hashes, np.searchsorted(texts, every))


def _runs(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of ``size`` words, of a shorter text one run: the text and place
    of each, and its hash."""
    counts = np.diff(bounds)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), runs)
    place = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs)
    at, stop = bounds[text] + place, bounds[text + 1]
    padded, hashes = np.concatenate([words, np.zeros(size, np.uint64)]), np.zeros(len(at), np.uint64)
    for k in range(size):
        word = np.where(at + k < stop, padded[at + k], np.uint64(0))
        hashes = hashes * np.uint64(0x9FB21C651E98DF25) + mix(word + np.uint64(1))
    return text, place, mix(hashes)


def _windows(texts: DataFrame, present: np.ndarray | None, phrases: list[int]) -> DataFrame:
    """Rows of all windows of WINDOW template words (a shorter text is one
    window) with at least half of them plain. Without ``present`` the texts are items; it
    tells which windows can occur in one.

    Windows of as many words themselves as ``phrases`` lists have that number as ``phrase``; of items
    they are those of the short ones and those with too few template windows."""

    def rows(ids: pa.Array, t: Template, text: np.ndarray, place: np.ndarray, hashes: np.ndarray, total: np.ndarray,
             slots: np.ndarray, phrase: int) -> pa.RecordBatch:
        bounds = pa.array(np.arange(len(text) + 1, dtype=np.int32) * slots.shape[1])
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(text + t.first)), pa.array(hashes.view(np.int64)), pa.array(place), pa.array(total[text]),
             pa.ListArray.from_arrays(bounds, pa.array(slots.ravel().view(np.int64))), pa.array(np.full(len(text), phrase, np.int32))],
            ["id", "template", "place", "windows", "slots", "phrase"])

    def can_occur(hashes: np.ndarray) -> np.ndarray:
        if present is None:
            return np.ones(len(hashes), bool)
        spot = hashes >> np.uint64(64 - FILTER_BITS)
        return (present[spot >> np.uint64(3)] >> (spot & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in templates(batch.column(1)):
                text, place, hashes = _runs(t.words, t.bounds, WINDOW)
                at, stop = t.bounds[text] + place, t.bounds[text + 1]
                plain = np.concatenate([[0], np.cumsum(t.words > 100)])
                size = np.minimum(WINDOW, stop - at)
                usable = 2 * (plain[at + size] - plain[at]) >= size
                count = len(t.bounds) - 1
                total, all_windows = np.bincount(text[usable], minlength=count), np.bincount(text, minlength=count)
                sparse = 2 * total < all_windows
                wanted = np.flatnonzero(usable & can_occur(hashes) & ((present is not None) | ~sparse[text]))
                values = np.concatenate([t.values, np.zeros(WINDOW, np.uint64)])
                slots = np.where(at[wanted, None] + np.arange(WINDOW) < stop[wanted, None],
                                 values[at[wanted, None] + np.arange(WINDOW)], np.uint64(0))
                if present is None:
                    # In a document, what stands beside an item can run on into its first and last placeholder.
                    slots[place[wanted] == 0, 0] = 0
                    last = np.flatnonzero((at + size == stop)[wanted])
                    slots[last, size[wanted][last] - 1] = 0
                yield rows(batch.column(0), t, text[wanted], place[wanted], hashes[wanted], total, slots, 0)
                words = np.diff(t.plain_bounds)
                for phrase in phrases:
                    text, place, hashes = _runs(t.plain, t.plain_bounds, phrase)
                    hashes = mix(hashes + np.uint64(phrase))
                    if present is None:
                        short = (np.diff(t.bounds) < WINDOW) | sparse
                        wanted = (short & (np.minimum(words, WINDOW) == phrase))[text]
                    else:
                        wanted = can_occur(hashes) & (words >= phrase)[text]
                    wanted = np.flatnonzero(wanted)
                    yield rows(batch.column(0), t, text[wanted], place[wanted], hashes[wanted],
                               np.maximum(words - phrase + 1, 0), np.zeros((len(wanted), 0), np.uint64), phrase)

    return texts.mapInArrow(cut, "id bigint, template bigint, place bigint, windows bigint, slots array<bigint>, phrase int")


def _present(windows: DataFrame) -> np.ndarray:
    """A bit per leading FILTER_BITS bits of a template hash: a table of fixed
    size, whatever the number of items, that spares most document windows
    the join. Windows that pass by chance are dropped by the join."""
    spot = F.shiftrightunsigned("template", 64 - FILTER_BITS)
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for index, value in (windows.groupBy(F.shiftright(spot, 3)).agg(F.expr(
            f"bit_or(shiftleft(1, cast(shiftrightunsigned(template, {64 - FILTER_BITS}) & 7 as int)))")).toLocalIterator()):
        bits[index] = value
    return bits


def contaminated(documents: DataFrame, items: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row per document and benchmark item it holds: ``doc_id``,
    ``item_id``, ``matched`` (windows of the item found), ``windows`` (all it
    has), ``place`` (the template word at which the item begins) and
    ``verbatim`` (no placeholder has another value).

    An item of fewer than WINDOW template words is found with other values only as a whole
    document, and its own words anywhere, if they are LEAST_PHRASE or more. ``matched``, ``windows`` and
    ``place`` then count words instead of template words. Null and blank texts hold nothing and are held by
    nothing; rows without an id are ignored. A repeated passage in a document is reported
    once, where most of it matches."""
    wanted = items.where("item_id is not null").select("item_id", "text").dropDuplicates()
    wanted = _windows(wanted, None, list(range(LEAST_PHRASE, WINDOW + 1)))
    phrases = sorted(r.phrase for r in wanted.where("phrase > 0").select("phrase").distinct().collect())
    found = _windows(documents.where("doc_id is not null").select("doc_id", "text"), _present(wanted), phrases)
    pairs = found.select(F.col("id").alias("doc_id"), "template", "phrase", F.col("place").alias("doc_place"),
                         F.col("slots").alias("doc_slots")).join(
        wanted.withColumnRenamed("id", "item_id"), ["template", "phrase"])
    offset = F.col("doc_place") - F.col("place")
    # Two overlapping rows of bins, so that any two offsets less than SHIFT apart share one.
    bins = F.explode(F.array(*(F.struct(F.lit(row).alias("row"), F.floor((offset + row * SHIFT) / (2 * SHIFT)).alias("bin"))
                               for row in (0, 1))))
    pairs = pairs.select("doc_id", "item_id", "windows", "phrase", offset.alias("offset"), "place",
                         F.arrays_zip("slots", "doc_slots").alias("slots"), bins.alias("near"))
    counted = pairs.groupBy("doc_id", "item_id", "windows", "phrase", "near").agg(
        F.count_distinct("place").alias("matched"), F.min("offset").alias("offset"),
        F.array_distinct(F.flatten(F.collect_set(F.filter("slots", lambda s: s["slots"] != 0)))).alias("slots"))
    counted = counted.where(F.col("matched") >= F.ceil(F.col("windows") * coverage))
    consistent = (F.size("slots") == F.size(F.array_distinct("slots.slots")))
    best = F.max(F.struct((F.col("matched") / F.col("windows")).alias("share"), "matched", "windows", (-F.col("offset")).alias("back"),
                          F.forall("slots", lambda s: s["slots"] == s["doc_slots"]).alias("verbatim")))
    return (counted.where(consistent).groupBy("doc_id", "item_id").agg(best.alias("best"))
            .select("doc_id", "item_id", "best.matched", "best.windows", (-F.col("best.back")).alias("place"), "best.verbatim"))
