"""Hashes of the words of many texts at once, from Arrow's UTF-8 buffers.

A prefix sum of ``byte value * BASE ** position`` gives the hash of any span
of bytes as one subtraction, so all words of a slice of texts are hashed by a
few NumPy passes, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


def _table(lower: bool) -> np.ndarray:
    """A 64-bit value per byte; A-Z share those of a-z when ``lower``."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _U(0xD6E8FEB86659FD93))
    if lower:
        values[65:91] = values[97:123]
    return values


_EXACT, _LOWER = _table(False), _table(True)

#: White space is 0, every other byte 1.
SOLID = np.ones(256, np.int8)
SOLID[[9, 10, 11, 12, 13, 32]] = 0
#: As SOLID, but ASCII punctuation is 2, so that it makes words of its own.
PUNCTUATED = SOLID.copy()
PUNCTUATED[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 2


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(size, _BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@dataclass
class Words:
    """Words of texts ``first`` to ``first + len(bounds) - 1`` of a batch.
    Text ``i`` of the slice has words ``bounds[i]:bounds[i + 1]``; ``starts``
    and ``ends`` are byte positions in ``data``."""

    first: int
    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The index of the first text, the bytes and the text offsets of slices
    of about SLICE_BYTES; a longer text is a slice of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if pa.types.is_null(texts.type) or not len(texts):
        texts = pa.array([""] * len(texts), pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
        at = to


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray) -> np.ndarray:
    """Hash of each byte span, the same wherever the span stands."""
    size = 1 << max(20, int(len(data) + 1).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], dtype=np.uint64, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


STICKY = 3


def letters_apart(data: np.ndarray) -> np.ndarray:
    """Kinds that part ASCII and Latin-1 letters and digits from ASCII marks.
    Apostrophes, control characters and all other characters are sticky."""
    kind = _LETTERS[data]
    lead = np.flatnonzero(data == 0xC3)
    tail = data[np.minimum(lead + 1, len(data) - 1)]
    lead = lead[(tail != 0x97) & (tail != 0xB7) & (lead + 1 < len(data))]
    kind[lead] = kind[lead + 1] = 1
    return kind


_LETTERS = PUNCTUATED.copy()
_LETTERS[128:] = _LETTERS[39] = _LETTERS[127] = STICKY
_LETTERS[[*range(9), *range(14, 32)]] = STICKY


def word_slices(texts: pa.Array, lower: bool = True, kinds: np.ndarray | Callable = SOLID) -> Iterator[Words]:
    """Words are runs of bytes of one kind other than 0; sticky bytes join
    whatever stands beside them. ``kinds`` is a table by byte or a function of
    the bytes. A-Z count as a-z when ``lower``. A null text has no words."""
    for first, data, offsets in text_slices(texts):
        kind = np.zeros(len(data) + 2, np.int8)
        kind[1:-1] = kinds(data) if callable(kinds) else kinds[data]
        solid = kind > 0
        inner = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
        edge = kind[1:] != kind[:-1]
        if callable(kinds):
            sticky = kind == STICKY
            edge &= ~((sticky[1:] & solid[:-1]) | (sticky[:-1] & solid[1:]))
        starts, ends = edge & solid[1:], edge & solid[:-1]
        joined = inner[solid[inner] & solid[inner + 1]]
        starts[joined] = ends[joined] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        hashes = span_hashes(data, starts, ends, _LOWER if lower else _EXACT)
        yield Words(first, data, hashes, starts, ends, np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and the bounds of
    each text's runs. A shorter text with words is one run as a whole."""
    counts = np.diff(bounds)
    runs = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    run_bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(run_bounds[-1]) + np.repeat(bounds[:-1] - run_bounds[:-1], runs)
    stop = np.repeat(bounds[1:], runs)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        total = total * _U(0x9FB21C651E98DF25) + np.where(at + k < stop, padded[at + k], _U(0))
    return mix(total), run_bounds


def distinct_sets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes of each text and their bounds."""
    parts, sizes = [], [0]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        part = np.sort(hashes[a:b])
        if b - a > 1:
            part = part[np.concatenate([[True], part[1:] != part[:-1]])]
        parts.append(part)
        sizes.append(len(part))
    return np.concatenate(parts) if parts else hashes[:0], np.cumsum(sizes)
