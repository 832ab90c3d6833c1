"""Suffix arrays with common prefixes, and span hashes, in numpy."""

from __future__ import annotations

import numpy as np

BITS = 21
#: Longest text of one suffix array: two ranks and a position share 64 bits.
LONGEST = (1 << BITS) - 2
_MASK = np.uint64((1 << BITS) - 1)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a byte array in order, by Larsson-Sadakane refinement.

    Suffixes are grouped by their first five bytes.  Each round sorts the
    members of the groups that are still open by the group of the suffix as far
    on as their known prefix is long, which doubles that prefix.
    """
    n = len(text)
    if n > LONGEST:
        raise ValueError(f"{n} bytes; a suffix array takes {LONGEST} at most")
    padded = np.zeros(n + 5, np.uint64)
    padded[:n] = text
    padded[:n] += np.uint64(1)
    key = padded[:n].copy()
    for k in range(1, 5):
        key *= np.uint64(257)
        key += padded[k:n + k]
    place = np.arange(n, dtype=np.uint64)
    key = np.sort((key << np.uint64(BITS)) | place)
    order = (key & _MASK).astype(np.int64)
    key >>= np.uint64(BITS)
    starts = np.ones(n + 1, bool)
    starts[1:n] = key[1:] != key[:-1]
    rank = np.zeros(n, np.uint64)
    rank[order] = np.maximum.accumulate(np.where(starts[:n], place, np.uint64(0)))
    open_ = order[~(starts[:-1] & starts[1:])]
    depth = 5
    while len(open_):
        ahead = open_ + depth
        second = np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + np.uint64(1), np.uint64(0))
        key = np.sort((rank[open_] << np.uint64(2 * BITS)) | (second << np.uint64(BITS)) | open_.astype(np.uint64))
        members = (key & _MASK).astype(np.int64)
        key >>= np.uint64(BITS)
        group = key >> np.uint64(BITS)
        m = len(key)
        starts = np.ones(m + 1, bool)
        starts[1:m] = key[1:] != key[:-1]
        heads = np.ones(m, bool)
        heads[1:] = group[1:] != group[:-1]
        i = np.arange(m, dtype=np.uint64)
        slot = group + i - np.maximum.accumulate(np.where(heads, i, np.uint64(0)))
        order[slot.astype(np.int64)] = members
        rank[members] = np.maximum.accumulate(np.where(starts[:m], slot, np.uint64(0)))
        open_ = members[~(starts[:-1] & starts[1:])]
        depth *= 2
    return order


def _words(text: np.ndarray, pad: int) -> np.ndarray:
    """The eight bytes from every position on, as one number each."""
    padded = np.zeros(len(text) + pad + 8, np.uint8)
    padded[: len(text)] = text
    return np.ndarray(len(text) + pad, "<u8", padded, strides=(1,))


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the prefix that each suffix shares with the one before it in ``order``.

    Kasai's rule: the shared length drops by one at most from a position to the
    next.  It drops by exactly one where the preceding bytes are equal, so only
    the other positions are compared.
    """
    n = len(text)
    if n < 2:
        return np.zeros(n, np.int64)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    own = np.arange(n)
    fresh = np.ones(n, bool)
    fresh[1:] = (before[1:] <= 0) | (text[:-1] != text[np.maximum(before[1:], 1) - 1])
    shared = np.zeros(n, np.int64)
    words = _words(text, 8)
    at = np.flatnonzero(fresh & (before >= 0))
    other, done = before[at], 0
    while len(at):
        differ = words[np.minimum(at + done, n)] ^ words[np.minimum(other + done, n)]
        low = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.log2(np.maximum(low, 1).astype(np.float64)).astype(np.int64) // 8)
        shared[at] += equal
        go = (equal == 8) & (np.maximum(at, other) + done + 8 < n)
        at, other, done = at[go], other[go], done + 8
    shared = np.maximum.accumulate(np.where(fresh, shared + own, 0)) - own
    shared = np.minimum(shared, n - np.maximum(own, before))
    shared[before < 0] = 0
    return shared[order]


class Spans:
    """Hashes of any spans of a text (eight bytes or more), equal for equal bytes.

    Two polynomials over mixed eight-byte words give 128 bits.
    """

    _BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
    _powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]
    _inverses = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

    @classmethod
    def _grow(cls, n: int) -> None:
        if len(cls._powers[0]) < n:
            size = 1 << (n - 1).bit_length()
            for i, base in enumerate(cls._BASES):
                for table, step in ((cls._powers, base), (cls._inverses, pow(base, -1, 1 << 64))):
                    factors = np.full(size, step, np.uint64)
                    factors[0] = 1
                    table[i] = np.multiply.accumulate(factors)

    @classmethod
    def release(cls) -> None:
        """Forget the tables of powers, which grow with the longest text; the next text makes them anew."""
        cls._powers, cls._inverses = ([np.ones(1, np.uint64), np.ones(1, np.uint64)] for _ in range(2))

    def __init__(self, text: np.ndarray) -> None:
        n = max(len(text) - 7, 0)
        self._grow(n + 1)
        mixed = _words(text, 0)[:n] * np.uint64(0xFF51AFD7ED558CCD)
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xC4CEB9FE1A85EC53)
        self.sums = []
        for powers in self._powers:
            total = np.zeros(n + 1, np.uint64)
            np.cumsum(mixed * powers[:n], out=total[1:])
            self.sums.append(total)

    def hashes(self, start, end, which: int = 0) -> np.ndarray:
        """Hashes of the spans from ``start`` to before ``end``: two slices or two arrays."""
        found = (self.sums[which][end] - self.sums[which][start]) * self._inverses[which][start]
        found ^= found >> np.uint64(31)
        found *= np.uint64(0xBF58476D1CE4E5B9)
        found ^= found >> np.uint64(30)
        return found

    def of(self, start: np.ndarray, length) -> tuple[np.ndarray, np.ndarray]:
        """Both 64-bit halves for arrays of starts and lengths."""
        end = start + length - 7
        return self.hashes(start, end, 0), self.hashes(start, end, 1)

    def every(self, length: int) -> np.ndarray:
        """The first half for the spans of one length from every position on."""
        n = len(self.sums[0]) + 7 - length
        return self.hashes(slice(0, n), slice(length - 7, length - 7 + n))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[: len(values) - (width - done)], values[width - done:]) if width > done else values
