"""Signatures of multisets: two agree in a register with a chance of their weighted Jaccard similarity."""

from __future__ import annotations

import numpy as np

from salesflow.llm.suffixes import Spans

SIZE = 120
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(raw: bytes, width: int = 5) -> np.ndarray:
    """Hashes of all runs of ``width`` words, repeats included; a shorter text is one run."""
    words = raw.split()
    if not words:
        return np.empty(0, np.uint64)
    text = np.frombuffer(b" ".join(words).ljust(8), np.uint8)
    if len(words) < width:
        return Spans(text).of(np.zeros(1, np.int64), len(text))[0]
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[: len(words) - width] + 1])
    return Spans(text).of(starts, ends[width - 1:] - starts)[0]


def numbered(items: np.ndarray) -> np.ndarray:
    """A set for a multiset: the k-th of equal items becomes an item of its own, in order."""
    items = np.sort(items)
    place = np.arange(len(items))
    first = np.ones(len(items), bool)
    first[1:] = items[1:] != items[:-1]
    again = place - np.maximum.accumulate(np.where(first, place, 0))
    return np.sort(items + again.astype(np.uint64) * _STEP)


def signatures(bags: list[np.ndarray], size: int = SIZE) -> np.ndarray:
    """One row of ``size`` registers for each non-empty bag of 64-bit items.

    Counts are discretised into the levels 0-1, 1-2, 2-4, 4-8 and so on.  Each
    level of an item is a Poisson process whose rate is the level's width; its
    points go to random registers, and a register keeps its first.  A level that
    a count fills only partly drops the points beyond the count, so bags share
    exactly the points below the smaller of their counts.  Points are drawn in
    rising time and only up to the time by which all registers are filled.
    """
    parts = [np.unique(bag, return_counts=True) for bag in bags]
    item = np.concatenate([p[0] for p in parts])
    count = np.concatenate([p[1] for p in parts])
    bag = np.repeat(np.arange(len(bags)), [len(p[0]) for p in parts])
    levels = np.where(count > 1, np.ceil(np.log2(np.maximum(count, 1))), 0).astype(np.int64) + 1
    index = np.repeat(np.arange(len(item)), levels)
    level = np.arange(len(index)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0, 1 << np.maximum(level - 1, 0))
    width, filled = (1 << level) - low, count[index] - low
    state, bag, at = mix(item[index] + level.astype(np.uint64) * _STEP), bag[index], np.zeros(len(index))

    times, marks = np.full(len(bags) * size, np.inf), np.zeros(len(bags) * size, np.uint64)
    horizon = size * (np.log(size) + 2) / np.array([max(len(b), 1) for b in bags])
    state = mix(state + _STEP)
    at = -np.log1p((state >> np.uint64(11)) * -(2.0**-53)) / width
    while len(state):
        parked = []
        while len(state):
            late = at > horizon[bag]
            parked.append([x[late] for x in (state, bag, at, width, filled)])
            state, bag, at, width, filled = (x[~late] for x in (state, bag, at, width, filled))
            point = mix(state ^ _STEP)
            inside = np.flatnonzero((point >> np.uint64(40)) % width.astype(np.uint64) < filled.astype(np.uint64))
            slot = bag[inside] * size + (((point[inside] & np.uint64(0xFFFFFFFF)) * np.uint64(size)) >> np.uint64(32)).astype(np.int64)
            sooner = at[inside] < times[slot]
            inside, slot = inside[sooner], slot[sooner]
            order = np.argsort(-at[inside])  # of several points for a register the first is written last
            times[slot[order]], marks[slot[order]] = at[inside][order], point[inside][order]
            state = mix(state + _STEP)
            at = at - np.log1p((state >> np.uint64(11)) * -(2.0**-53)) / width
        unfilled = ~np.isfinite(times.reshape(-1, size)).all(1)
        horizon = np.where(unfilled, horizon * 2, 0)
        state, bag, at, width, filled = (np.concatenate(x) for x in zip(*parked))
        go = unfilled[bag]
        state, bag, at, width, filled = (x[go] for x in (state, bag, at, width, filled))
    return marks.reshape(-1, size)
