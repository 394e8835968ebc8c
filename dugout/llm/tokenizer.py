"""Token ids of whole texts from a tokenizer file of the ``tokenizers`` library.

Training texts repeat their words, so each worker keeps the ids of the words it
has met, up to MEMO words, in arrays that a whole slice of texts looks up at
once. That holds for tokenizers that lower-case, drop white space and part
letters from marks before the model sees them; others encode text by text.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from dugout.llm.words import letters_apart, text_slices, word_slices

MEMO_BITS = 22
MEMO = 1 << (MEMO_BITS - 1)
_MASK = np.uint64((1 << MEMO_BITS) - 1)


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + k) for k, b in enumerate(rest)}


class Encoder:
    """Encodes with one tokenizer file; special tokens are not added."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        config = json.loads(self.tokenizer.to_str())
        self.marks = [t["content"].encode() for t in config["added_tokens"]]
        self.by_word = _parts_words(config)
        self.letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(1 << MEMO_BITS, np.uint64)
        self.entry = np.zeros(1 << MEMO_BITS, np.int32)
        self.starts, self.sizes, self.ids = array("q"), array("q"), array("I")

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For slices of ``texts``: the index of the first, all their ids, and each
        text's bounds in them. Each text ends with ``end_id`` if one is given."""
        end = [] if end_id is None else [end_id]
        if not self.by_word:
            yield from ((first, *self._by_text(data, offsets, end)) for first, data, offsets in text_slices(texts))
            return
        for part in word_slices(texts, kinds=letters_apart):
            raw = part.data.tobytes()
            if any(mark in raw for mark in self.marks):
                own = texts.slice(part.first, len(part.bounds) - 1)
                yield from ((part.first + first, *self._by_text(data, offsets, end))
                            for first, data, offsets in text_slices(own))
                continue
            entries = self._entries(part.hashes, part.starts, part.ends, raw)
            starts, sizes = np.frombuffer(self.starts, np.int64)[entries], np.frombuffer(self.sizes, np.int64)[entries]
            before = np.concatenate([[0], np.cumsum(sizes)])
            ids = np.frombuffer(self.ids, np.uint32)[np.arange(before[-1]) + np.repeat(starts - before[:-1], sizes)]
            bounds = before[part.bounds]
            if end:
                ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            yield part.first, ids, bounds

    def _by_text(self, data: np.ndarray, offsets: np.ndarray, end: list[int]) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        found = [self.tokenizer.encode(raw[a:b].decode(), add_special_tokens=False).ids + end
                 for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return (np.concatenate([np.array(f, np.uint32) for f in found]),
                np.concatenate([[0], np.cumsum([len(f) for f in found])]))

    def _entries(self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, raw: bytes) -> np.ndarray:
        """The number of each word's entry; words not met before get one."""
        spots, known = self._find(hashes)
        if not known.all():
            new, at = np.unique(hashes[~known], return_index=True)
            at = np.flatnonzero(~known)[at]
            if len(self.starts) + len(new) > MEMO:
                self._forget()
                if len(new) < len(hashes) <= MEMO:
                    return self._entries(hashes, starts, ends, raw)
            first = len(self.starts)
            found = [self._word(raw[a:b]) for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.starts.frombytes((np.cumsum(sizes) - sizes + len(self.ids)).tobytes())
            self.sizes.frombytes(sizes.tobytes())
            self.ids.extend(chain.from_iterable(found))
            self._keep(new, first)
            spots, _ = self._find(hashes)
        return self.entry[spots]

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The spot of each hash in the open-addressed table, and whether it is there."""
        spots = (hashes & _MASK).astype(np.intp)
        there = self.keys[spots]
        known = there == hashes
        rest = np.flatnonzero(~known & (there != 0))
        while len(rest):
            spots[rest] = (spots[rest] + 1) & int(_MASK)
            there = self.keys[spots[rest]]
            known[rest] = there == hashes[rest]
            rest = rest[~known[rest] & (there != 0)]
        return spots, known

    def _keep(self, hashes: np.ndarray, first: int) -> None:
        numbers = np.arange(first, first + len(hashes), dtype=np.int32)
        while len(hashes):
            spots, _ = self._find(hashes)
            self.keys[spots] = hashes
            won = self.keys[spots] == hashes
            self.entry[spots[won]] = numbers[won]
            hashes, numbers = hashes[~won], numbers[~won]

    def _word(self, word: bytes) -> list[int]:
        """Latin letters are one entry of the tokenizer's model; anything else
        takes its whole path."""
        if word.isalpha():
            return [t.id for t in self.model.tokenize(word.lower().decode())]
        text = word.decode()
        if text.isalpha() and max(text) <= "\xff":
            return [t.id for t in self.model.tokenize(text.lower().encode().decode("latin-1").translate(self.letters))]
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _parts_words(config: dict) -> bool:
    """Whether the file is of the layout for which words are kept."""
    steps = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    changes = (config.get("normalizer") or {}).get("normalizers", [])
    return ([s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["behavior"] == "Removed"
            and steps[0]["invert"] and not steps[1]["add_prefix_space"] and not steps[1]["use_regex"]
            and steps[0]["pattern"].get("Regex", "").endswith("|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+")
            and [s["type"] for s in changes] == ["NFC", "Replace", "Lowercase"])


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and tokenizer file."""
    return Encoder(path)
