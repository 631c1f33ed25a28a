"""Which pieces of a merging vocabulary may stand side by side.

Such a vocabulary encodes a text by joining neighbours, beginning with single
characters; of all joins that give a piece, the one with the best ranked piece
comes first, and among equals the leftmost. Two pieces can be neighbours in the
result only if each grew to its full length before the parts at their border
could be joined. (In a learned vocabulary a piece is always ranked after its
parts.) A sequence whose pieces all suit their neighbours is the
encoding itself, and every text has exactly one.
"""

from __future__ import annotations

import numpy as np

NEVER = np.iinfo(np.int64).max
# Answers kept; a later pair with the same place replaces an earlier one.
PLACES = 1 << 20


class MergeRules:
    """Compiled from the pieces' texts (``None`` for a piece that takes no part in joins) and scores (higher is joined first)."""

    def __init__(self, texts: list[str | None], scores: np.ndarray) -> None:
        self._count = len(texts)
        order = np.empty(self._count, dtype=np.int64)
        order[np.argsort(-scores, kind="stable")] = np.arange(self._count)
        long = np.array([t is not None and len(t) > 1 for t in texts])
        # When a piece comes to be; characters are there from the start.
        self._made = np.where(long, order, -1)
        self._parts = np.zeros((2, self._count), dtype=np.int64)
        self.whole = ~long
        """Pieces that the rules make of their own text."""
        known = {t: i for i, t in enumerate(texts) if t is not None}
        splits = np.array(
            [(known[t[:n]], known[t[n:]], i, len(t)) for t, i in known.items() for n in range(1, len(t)) if t[:n] in known and t[n:] in known],
            dtype=np.int64,
        ).reshape(-1, 4)
        pairs = splits[:, 0] * self._count + splits[:, 1]
        by_pair = np.argsort(pairs)
        self._pairs = np.append(pairs[by_pair], NEVER)
        self._joined = np.append(self._made[splits[by_pair, 2]], NEVER)
        for length in np.unique(splits[:, 3]):
            left, right, piece, _ = splits[splits[:, 3] == length].T
            last = self.whole[left] & self.whole[right] & (np.maximum(self._made[left], self._made[right]) < self._made[piece])
            left, right, piece = left[last], right[last], piece[last]
            last = self._apart(left, right, self._made[piece])
            self._parts[:, piece[last]] = left[last], right[last]
            self.whole[piece[last]] = True
        self._asked = np.full(PLACES, -1, dtype=np.int64)
        self._answer = np.zeros(PLACES, dtype=bool)

    def _apart(self, left: np.ndarray, right: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Whether no join across the border of ``left`` and ``right`` comes before ``until``.

        Goes back in time: the younger of the two parts at the border is taken
        apart again and again, down to single characters.
        """
        apart = np.ones(len(left), dtype=bool)
        at = np.arange(len(left))
        while len(at):
            pair = left * self._count + right
            place = np.searchsorted(self._pairs, pair)
            joined = np.where(self._pairs[place] == pair, self._joined[place], NEVER) < until
            apart[at[joined]] = False
            made_left, made_right = self._made[left], self._made[right]
            on = ~joined & (np.maximum(made_left, made_right) >= 0)
            at, left, right, made_left, made_right = at[on], left[on], right[on], made_left[on], made_right[on]
            # Of equal joins the leftmost comes first: the left piece's own, then one across the border, then the right piece's.
            later = made_right >= made_left
            until = np.where(later, made_right + 1, made_left)
            left, right = np.where(later, left, self._parts[1, left]), np.where(later, self._parts[0, right], right)
        return apart

    def neighbours(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether each piece of ``right`` may follow the one of ``left``; all must be whole."""
        pair = left.astype(np.int64) * self._count + right
        place = (pair * 0x9E3779B1 >> 12) & (PLACES - 1)
        new = np.flatnonzero(self._asked[place] != pair)
        answer = self._answer[place]
        if len(new):
            answer[new] = self._apart(left[new].astype(np.int64), right[new].astype(np.int64), np.full(len(new), NEVER))
            # Pairs with one place: the answers are stored for the last of them alone.
            self._asked[place[new]] = pair[new]
            stored = self._asked[place[new]] == pair[new]
            self._answer[place[new][stored]] = answer[new][stored]
        return answer
