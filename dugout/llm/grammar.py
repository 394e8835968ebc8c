"""Re-Pair compression of token ids.

The most frequent pairs of neighbouring symbols become new symbols, again and
again, until no pair is frequent. Each pass replaces many pairs at once, the
leftmost first where they overlap. A rule's expansion length tells where any
range of ids lies without decoding what comes before it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

RULES_PER_PASS, HASH_BITS = 4000, 16
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Grammar:
    """``symbols`` spells the ids; symbol ``first + r`` stands for the pair
    ``rules[r]`` and ``lengths[r]`` ids."""

    first: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray, first: int, least: int = 16) -> Grammar:
    """``first`` is greater than any id. A pair needs ``least`` occurrences."""
    symbols = ids.astype(np.uint32)
    rules = [np.zeros((0, 2), np.uint32)]
    free = first
    while len(symbols) > 1:
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        spots = _spots(pairs)
        # A pair can only be frequent where its slot is: few are left to be sorted.
        at = np.flatnonzero((np.bincount(spots, minlength=1 << HASH_BITS) >= least)[spots])
        spots, pairs = spots[at], pairs[at]
        values, sizes = np.unique(pairs, return_counts=True)
        order = np.argsort(sizes, kind="stable")
        values, sizes = (x[order][sizes[order] >= least] for x in (values, sizes))
        if not len(values):
            break
        # Each slot belongs to its most frequent pair, which is written last.
        owner, most = np.zeros(1 << HASH_BITS, np.uint64), np.zeros(1 << HASH_BITS, np.int64)
        owner[_spots(values)], most[_spots(values)] = values, sizes
        top = np.flatnonzero(most)
        top = top[np.argsort(-most[top], kind="stable")[:RULES_PER_PASS]]
        name = np.zeros(1 << HASH_BITS, np.uint32)
        name[top] = np.arange(free, free + len(top), dtype=np.uint32)
        new = np.where(owner[spots] == pairs, name[spots], np.uint32(0))
        at, new = at[new > 0], new[new > 0]
        run = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        first_of_two = (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0
        at = at[first_of_two]
        symbols[at] = new[first_of_two]
        stay = np.ones(len(symbols), bool)
        stay[at + 1] = False
        symbols = symbols[stay]
        rules.append(np.stack([owner[top] >> np.uint64(32), owner[top] & np.uint64(0xFFFFFFFF)], 1).astype(np.uint32))
        free += len(top)
    grammar = Grammar(first, np.concatenate(rules), np.zeros(0, np.uint32), symbols)
    grammar.lengths = _expansions(grammar)[1]
    return grammar


def _spots(pairs: np.ndarray) -> np.ndarray:
    return (pairs * _SPREAD >> np.uint64(64 - HASH_BITS)).astype(np.intp)


def _expansions(grammar: Grammar) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all rules, one after the other, and how many each has."""
    count = len(grammar.rules)
    symbols, owner = np.arange(grammar.first, grammar.first + count), np.arange(count)
    while (open_ := symbols >= grammar.first).any():
        size = 1 + open_
        left = (np.cumsum(size) - size)[open_]
        pair = grammar.rules[symbols[open_] - grammar.first]
        symbols, owner = np.repeat(symbols, size), np.repeat(owner, size)
        symbols[left], symbols[left + 1] = pair[:, 0], pair[:, 1]
    return symbols.astype(np.uint32), np.bincount(owner, minlength=count).astype(np.uint32)


def expand(grammar: Grammar, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop``; only symbols that cover them are decoded."""
    flat, rule_lengths = _expansions(grammar)
    bounds = np.concatenate([[0], np.cumsum(rule_lengths, dtype=np.int64)])
    symbols = grammar.symbols.astype(np.int64)
    rule = symbols >= grammar.first
    sizes = np.ones(len(symbols), np.int64)
    sizes[rule] = grammar.lengths[symbols[rule] - grammar.first]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    stop = total if stop is None else min(stop, total)
    if start >= stop:
        return np.zeros(0, np.uint32)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    symbols, rule, sizes, before = symbols[a:b], rule[a:b], sizes[a:b], int(ends[a] - sizes[a])
    source = np.concatenate([flat, symbols[~rule].astype(np.uint32)])
    begin = np.empty(len(symbols), np.int64)
    begin[rule] = bounds[symbols[rule] - grammar.first]
    begin[~rule] = len(flat) + np.arange((~rule).sum())
    ids = source[np.arange(sizes.sum()) + np.repeat(begin - (np.cumsum(sizes) - sizes), sizes)]
    return ids[start - before:stop - before]
