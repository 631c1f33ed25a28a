"""Sorted integers and an n-gram trie in Elias-Fano form.

All parts are flat arrays that are read in place, a few thousand values at a time.
"""

from __future__ import annotations

import numpy as np

AT_ONCE = 4096


class Monotone:
    """A sorted sequence of unsigned 64-bit integers.

    The low bytes of each value are stored as they are. The high part is a row of
    bits: one set bit per value, and a zero whenever the high part grows by one.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.size = len(values)
        last = int(values[-1]) if self.size else 0
        self.low_bytes = -(-max(0, (last // max(1, self.size)).bit_length()) // 8)
        as_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
        self.low = np.ascontiguousarray(as_bytes[:, : self.low_bytes])
        places = self._high(values) + np.arange(self.size, dtype=np.uint64)
        bits = np.zeros(int(places[-1]) + 1 if self.size else 0, bool)
        bits[places.astype(np.int64)] = True
        self.bits = np.packbits(bits)
        # Where each part starts: its first value and that value's bit.
        self.firsts, self.starts = values[::AT_ONCE], places[::AT_ONCE].astype(np.int64)

    def _high(self, values: np.ndarray) -> np.ndarray:
        return values >> np.uint64(8 * self.low_bytes) if self.low_bytes < 8 else np.zeros(len(values), np.uint64)

    def part(self, number: int) -> np.ndarray:
        """The values from ``number * AT_ONCE`` on."""
        at = number * AT_ONCE
        count = min(AT_ONCE, self.size - at)
        begin = int(self.starts[number])
        end = int(self.starts[number + 1]) if number + 1 < len(self.starts) else len(self.bits) * 8
        bits = np.unpackbits(self.bits[begin // 8 : end // 8 + 1])[begin % 8 :]
        places = np.flatnonzero(bits)[:count].astype(np.uint64) + np.uint64(begin)
        value = np.zeros((count, 8), np.uint8)
        value[:, : self.low_bytes] = self.low[at : at + count]
        low = value.view("<u8")[:, 0]
        high = places - np.arange(at, at + count, dtype=np.uint64)
        return low | (high << np.uint64(8 * self.low_bytes)) if self.low_bytes < 8 else low

    def values(self) -> np.ndarray:
        return np.concatenate([self.part(i) for i in range(len(self.starts))]) if self.size else np.zeros(0, np.uint64)

    def successors(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each of ``wanted`` the index of the first value that is no smaller, and whether it is equal."""
        order = np.argsort(wanted)
        ascending = wanted[order]
        index, equal = np.full(len(wanted), self.size), np.zeros(len(wanted), bool)
        part = np.maximum(np.searchsorted(self.firsts, ascending, side="right") - 1, 0)
        edges = np.flatnonzero(np.diff(part, prepend=-1))
        for begin, end in zip(edges, np.append(edges[1:], len(part))) if self.size else ():
            values, asked = self.part(part[begin]), ascending[begin:end]
            found = np.searchsorted(values, asked)
            index[order[begin:end]] = found + part[begin] * AT_ONCE
            equal[order[begin:end]] = values[np.minimum(found, len(values) - 1)] == asked
        return index, equal


class Trie:
    """Contexts, and below each the words that follow it with a stored value.

    Words are 32-bit numbers that only need to differ within their context: a word is
    searched among the followers of its context, whose place is added in front.
    """

    def __init__(self, contexts: np.ndarray, words: np.ndarray, values: np.ndarray) -> None:
        """``contexts`` and ``words``, sorted together, without repeats."""
        new = np.flatnonzero(np.diff(contexts, prepend=~contexts[:1]))
        self.contexts = Monotone(contexts[new])
        place = np.repeat(np.arange(len(new), dtype=np.uint64), np.diff(np.append(new, len(contexts))))
        self.followers = Monotone(place << np.uint64(32) | words.astype(np.uint64))
        self.stored = values

    def find(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The value of each word behind its context, 0 where the trie lacks it."""
        place, known = self.contexts.successors(contexts)
        index, equal = self.followers.successors(place.astype(np.uint64) << np.uint64(32) | words.astype(np.uint64))
        found = np.zeros(len(words), self.stored.dtype)
        hit = known & equal
        found[hit] = self.stored[index[hit]]
        return found
