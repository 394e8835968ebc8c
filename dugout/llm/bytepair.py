"""Byte-level BPE with an index of where each pair occurs.

Texts are cut into words as the tokenizer file says. All words that a task has
not met before are encoded together: an index maps every pair of neighbouring
symbols that has a merge to its positions in all these words. Merges are applied
in ascending rank, each at all its positions at once, and only the index entries of
the neighbours change. So a merge costs as much as the places it changes, in
short words as in a word of a million letters. The ids of words are kept for
the texts that follow.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Blocks of characters whose kinds are the same in every version of Unicode.
#: In texts with others, the tokenizer's own tables cut the words.
SETTLED = [range(0x0530), range(0x2000, 0x2070)]


def _word_pattern() -> re.Pattern:
    """How byte-level files cut a text of settled characters into words: endings
    after an apostrophe, letters, digits and marks, each with one space before them,
    and white space."""
    settled = [chr(c) for block in SETTLED for c in block]
    letters, digits = ("".join(re.escape(c) for c in settled if unicodedata.category(c)[0] == kind) for kind in "LN")
    space = "".join(re.escape(c) for c in settled if c.isspace() and c not in "\x1c\x1d\x1e\x1f")
    return re.compile(f"'(?:[stmd]|re|ve|ll)| ?[{letters}]+| ?[{digits}]+| ?[^{space}{letters}{digits}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


WORD = _word_pattern()
_UNSETTLED = re.compile("[^" + "".join(f"{chr(b[0])}-{chr(b[-1])}" for b in SETTLED) + "]")
#: Words kept with their ids before all are learned anew.
KEPT_WORDS, KEPT_IDS = 1 << 18, 1 << 22
#: Bytes of new words that share one index, and words or ids handled at once.
LEARNED_BYTES, RUN = 1 << 20, 1 << 18


class _Numbered(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


class BytePairs:
    """Encodes and decodes with one byte-level BPE file of the ``tokenizers``
    library, in the same way as the library."""

    def __init__(self, path: str):
        from tokenizers import pre_tokenizers

        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model, marks = config["model"], config["added_tokens"]
        _check_layout(config)
        self.splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        letters = {letter: byte for byte, letter in _byte_letters().items()}
        vocabulary = model["vocab"]
        self.specials = {mark["content"]: mark["id"] for mark in marks}
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")")

        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        halves = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in halves]
        #: Stands past the end of every word; no pair with it has a merge.
        self.border = 1 + max([*vocabulary.values(), *self.specials.values()])
        pairs = np.array([a * (self.border + 1) + b for a, b, _ in self.merges] + [np.iinfo(np.int64).max])
        self.pair_ranks = np.argsort(pairs)
        self.pairs = pairs[self.pair_ranks]

        spelled = [b""] * self.border
        for token, number in vocabulary.items():
            spelled[number] = bytes(map(letters.__getitem__, token))
        for content, number in self.specials.items():
            spelled[number] = content.encode()
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled = np.concatenate([[0], np.cumsum([len(s) for s in spelled])])
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbered()
        self.ids, self.ends = array("I"), array("q", [0])
        for content, number in self.specials.items():
            self.numbers[(content,)]
            self.ids.append(number)
            self.ends.append(len(self.ids))

    def words(self, text: str) -> list:
        """The text's words; a special token stands as a tuple of its own."""
        found: list = []
        for k, piece in enumerate(self.special.split(text) if self.specials else [text]):
            if k % 2:
                found.append((piece,))
            elif _UNSETTLED.search(piece):
                found += [piece[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(piece)]
            else:
                found += WORD.findall(piece)
        return found

    def encode(self, texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of texts in order: their ids and each text's bounds in them."""
        if len(self.numbers) > KEPT_WORDS or len(self.ids) > KEPT_IDS:
            self._forget()
        known, held = len(self.numbers), []
        for text in texts:
            words = self.words(text or "")
            held.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        new, size = [], 0
        for word in islice(self.numbers, known, None):
            new.append(word.encode())
            size += len(new[-1])
            if size >= LEARNED_BYTES:
                self._learn(new)
                new, size = [], 0
        if new:
            self._learn(new)
        ends, ids = np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids, np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(numbers) for numbers in held], dtype=np.int64)])
        for first, to in _runs(bounds):
            numbers = np.concatenate(held[first:to])
            yield _gather(ids, ends[numbers], ends[numbers + 1], bounds[first:to + 1] - bounds[first])

    def _learn(self, words: list[bytes]) -> None:
        """Appends the ids of ``words``."""
        data = np.frombuffer(b"".join(words), np.uint8)
        stops = np.cumsum([len(w) for w in words])
        symbols = self._merge(data, stops)
        there = symbols >= 0
        self.ids.frombytes(symbols[there].astype(np.uint32).tobytes())
        self.ends.frombytes((np.cumsum(there)[stops - 1] + self.ends[-1]).tobytes())

    def _merge(self, data: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """The symbol that starts at each byte of the words that end at ``stops``, -1
        within a symbol."""
        size = len(data)
        after, before = np.arange(1, size + 2), np.arange(-1, size)
        after[stops - 1] = size
        before[np.append(0, stops)] = size
        symbols = np.append(self.byte_ids[data], self.border)
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Adds the pairs that start at these positions to the index."""
            ranks = self._ranks(symbols[at], symbols[after[at]])
            there = np.flatnonzero(ranks < len(self.merges))
            there = there[np.argsort(ranks[there], kind="stable")]
            ranks, at = ranks[there], at[there]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, a, b in zip(ranks[cuts].tolist(), cuts, [*cuts[1:], len(ranks)]):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(waiting, rank)
                places[rank].append(at[a:b])

        enter(np.arange(size))
        while waiting:
            rank = heapq.heappop(waiting)
            first, second, merged = self.merges[rank]
            at = np.unique(np.concatenate(places.pop(rank)))
            beside = after[at]
            at = at[(symbols[at] == first) & (symbols[beside] == second)]
            if first == second:
                at = _every_other(at, after)
            beside = after[at]
            follower = after[beside]
            symbols[at], symbols[beside] = merged, -1
            after[at], before[follower] = follower, at
            ahead = before[at]
            enter(np.concatenate([at, ahead[ahead < size]]))
        return symbols[:-1]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; past all ranks if it has none."""
        pairs = left * (self.border + 1) + right
        spots = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[spots] == pairs, self.pair_ranks[spots], len(self.merges))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> Iterator[str]:
        """The texts that the ids between ``bounds`` spell. Ids outside the
        vocabulary add nothing; bytes that are no UTF-8 become U+FFFD."""
        ends = np.append(self.spelled, self.spelled[-1])
        for first, to in _runs(bounds):
            own = ids[bounds[first]:bounds[to]]
            own = np.where((own >= 0) & (own < self.border), own, self.border)
            data, cuts = _gather(self.spelling, ends[own], ends[own + 1], bounds[first:to + 1] - bounds[first])
            raw = data.tobytes()
            yield from (raw[a:b].decode("utf-8", "replace") for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()))


def _runs(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts that have about RUN parts in all, given the bounds of each; a
    text with more is a run of its own."""
    first = 0
    while first < len(bounds) - 1:
        to = max(first + 1, int(np.searchsorted(bounds, bounds[first] + RUN, "right")) - 1)
        yield first, to
        first = to


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of pairs that overlap in a row, the first, the third and so on."""
    starts = np.flatnonzero(np.append(True, after[at[:-1]] != at[1:]))[:len(at)]
    place = np.arange(len(at)) - np.repeat(starts, np.diff(np.append(starts, len(at))))
    return at[place % 2 == 0]


def _gather(source: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans ``starts:ends`` of ``source`` in a row, and where the groups of
    spans ``bounds`` end up."""
    sizes = ends - starts
    before = np.concatenate([[0], np.cumsum(sizes)])
    return source[np.arange(before[-1]) + np.repeat(starts - before[:-1], sizes)], before[bounds]


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def _check_layout(config: dict) -> None:
    splitter, model = config["pre_tokenizer"] or {}, config["model"]
    plain = (config["normalizer"] is None and splitter.get("type") == "ByteLevel" and splitter["use_regex"]
             and not splitter["add_prefix_space"] and model["type"] == "BPE"
             and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
             and not any(mark[k] for mark in config["added_tokens"] for k in ("single_word", "lstrip", "rstrip", "normalized")))
    if not plain:
        raise ValueError("not a plain byte-level BPE file")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairs:
    """One codec per worker process and tokenizer file."""
    return BytePairs(path)


def encode(documents: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (an array of integers) of every row's whole ``text``.

    Strings of special tokens become those tokens; none are added. A null or empty
    text has no ids. Null and repeated ids of documents stay as they are; other
    columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = codec(path)
        for batch in batches:
            first = 0
            for ids, bounds in pairs.encode(text.as_py() for text in batch.column(1)):
                count = len(bounds) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, count), _lists(ids.astype(np.int32), bounds)], ["doc_id", "ids"])
                first += count

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` they spell, special tokens included;
    empty for null or no ids. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = codec(path)
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            texts = pairs.decode(lists.flatten().fill_null(-1).to_numpy(zero_copy_only=False),
                                 np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))
