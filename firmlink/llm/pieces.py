"""A SentencePiece vocabulary as a weighted finite-state transducer.

The compiled transducer reads UTF-8 bytes and writes piece ids. Its parts:

* the normaliser puts a space before a text and reads the vocabulary's space
  mark as a space,
* the pieces share their beginnings in one trie of states,
* byte fallback accepts every byte at a high cost, so each input has a path,
* the vocabulary's merging rules say which piece may follow which.

Composing it with an input gives a lattice whose arcs are the pieces found at
each position. All positions of many texts are composed at once. No piece
crosses the lattice's bottlenecks, so the stretches between them are solved side
by side, whatever the text's length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import sentencepiece

from firmlink.llm.merges import MergeRules

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# More than any piece costs, so bytes are a last resort.
BYTE_COST = 40.0
RANK_SHIFT = 250
# On top of that where pieces follow the merging rules: more than the pieces of any stretch together.
LAST_RESORT = 1e6


@dataclass(frozen=True)
class Lattice:
    """Arcs ``at`` -> ``to`` labelled ``piece``, ordered by distance from their
    bottleneck; ``steps`` bounds the arcs of equal distance. ``starts`` and
    ``stops`` are the stretches between bottlenecks."""

    size: int
    at: np.ndarray
    to: np.ndarray
    piece: np.ndarray
    steps: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def forward(self) -> Iterator[slice]:
        for a, b in zip(self.steps[:-1], self.steps[1:]):
            yield slice(a, b)


def _piece_bytes(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each piece stands for; nothing for control pieces."""

    def written(piece: int) -> bytes:
        if model.is_byte(piece):
            return bytes([int(model.id_to_piece(piece)[3:5], 16)])
        if model.is_control(piece) or model.is_unknown(piece) or model.is_unused(piece):
            return b""
        return model.id_to_piece(piece).replace(SPACE_MARK, " ").encode()

    return list(map(written, range(model.get_piece_size())))


class PieceTransducer:
    """Compiled from a model file; see the module's text."""

    def __init__(self, model_file: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        count = model.get_piece_size()
        self.cost = np.full(count, BYTE_COST)
        self.bytes = _piece_bytes(model)
        children: list[dict[int, int]] = [{}]
        final = [-1]
        fallback = []
        for piece in range(count):
            if model.is_byte(piece):
                fallback.append(piece)
                continue
            if not self.bytes[piece]:
                continue
            # The file scores pieces by minus their rank. By the Zipf-Mandelbrot law
            # frequencies fall with the shifted rank, and costs are their negative logs.
            self.cost[piece] = np.log(RANK_SHIFT + min(-model.get_score(piece), count))
            self._enter(children, final, piece)
        for piece in fallback:
            if self.bytes[piece][0] not in children[0] or final[children[0][self.bytes[piece][0]]] < 0:
                self._enter(children, final, piece)
        self.length = np.array([len(b) for b in self.bytes])
        self._price = self.cost.copy()
        self._price[fallback] += LAST_RESORT
        joined = [None if model.is_byte(p) or not self.bytes[p] else model.id_to_piece(p) for p in range(count)]
        self._rules = MergeRules(joined, np.array([model.get_score(p) for p in range(count)]))
        # States that go on come first, so that only they need a row of moves.
        inner = [s for s, c in enumerate(children) if c]
        name = np.empty(len(children), dtype=np.int32)
        name[inner + [s for s, c in enumerate(children) if not c]] = np.arange(len(children))
        self._inner = len(inner)
        self._moves = np.full((len(inner), 256), -1, dtype=np.int32)
        for state in inner:
            self._moves[name[state], list(children[state])] = name[list(children[state].values())]
        self._final = np.empty(len(children), dtype=np.int32)
        self._final[name] = final

    def _enter(self, children: list[dict[int, int]], final: list[int], piece: int) -> None:
        state = 0
        for byte in self.bytes[piece]:
            if byte not in children[state]:
                children[state][byte] = len(children)
                children.append({})
                final.append(-1)
            state = children[state][byte]
        final[state] = piece

    def compose(self, units: list[bytes]) -> tuple[Lattice, np.ndarray]:
        """The lattice of all units and each unit's first position in it."""
        data = np.frombuffer(b"\0".join(units) + b"\0", dtype=np.uint8)
        ends = np.cumsum([len(u) + 1 for u in units]) - 1
        open_ = np.ones(len(data), dtype=bool)
        open_[ends] = False
        first = np.flatnonzero(open_)
        state, depth, found = np.zeros(len(first), dtype=np.int32), 0, []
        while len(first):
            state = self._moves[state, data[first + depth]]
            depth += 1
            piece = np.where(state >= 0, self._final[state], -1)
            found.append((first[piece >= 0], depth, piece[piece >= 0]))
            on = (state >= 0) & (state < self._inner)
            on &= open_[np.minimum(first + depth, len(data) - 1)]
            first, state = first[on], state[on]
        at = np.concatenate([f for f, _, _ in found]) if found else np.empty(0, np.int64)
        to = np.concatenate([f + d for f, d, _ in found]) if found else at
        piece = np.concatenate([p for _, _, p in found]) if found else at
        crossed = np.cumsum(np.bincount(at + 1, minlength=len(data) + 2)[: len(data)] - np.bincount(to, minlength=len(data) + 2)[: len(data)])
        starts = np.flatnonzero(open_ & (crossed == 0))
        edges = np.flatnonzero(crossed == 0)
        stops = edges[np.searchsorted(edges, starts, side="right")] if len(starts) else starts
        offset = at - starts[np.searchsorted(starts, at, side="right") - 1] if len(at) else at
        order = np.argsort(offset, kind="stable")
        steps = np.concatenate([[0], np.flatnonzero(np.diff(offset[order])) + 1, [len(order)]]) if len(order) else np.zeros(1, np.int64)
        return Lattice(len(data), at[order], to[order], piece[order], steps, starts, stops), np.concatenate([[0], ends[:-1] + 1])

    def shortest_paths(self, units: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of each unit's cheapest path, one after another, and where each unit's end.

        Costs add, and the least total wins. Only paths that follow the merging rules count. At every position they agree on
        the piece before it, so one piece is all that a state has to remember.
        """
        if not units:
            return np.empty(0, np.int32), np.empty(0, np.int64)
        lattice, begins = self.compose(units)
        total, last = np.full(lattice.size, np.inf), np.zeros(lattice.size, dtype=np.int32)
        for step, arcs in enumerate(lattice.forward()):
            at, to, piece = lattice.at[arcs], lattice.to[arcs], lattice.piece[arcs]
            open_ = self._rules.whole[piece]
            if step:
                open_ &= np.isfinite(total[at])
                open_[open_] = self._rules.neighbours(last[at[open_]], piece[open_])
            at, to, piece = at[open_], to[open_], piece[open_]
            cost = self._price[piece] + (total[at] if step else 0.0)
            better = cost < total[to]
            total[to[better]], last[to[better]] = cost[better], piece[better]
        chosen = np.full(lattice.size, -1, dtype=np.int32)
        place, start = lattice.stops, lattice.starts
        while len(place):
            piece = last[place]
            place = place - self.length[piece]
            chosen[place] = piece
            place, start = place[place > start], start[place > start]
        where = np.flatnonzero(chosen >= 0)
        return chosen[where], np.append(np.searchsorted(where, begins[1:]), len(where))


def _model_file(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def load_pieces(folder: str | None = None) -> PieceTransducer:
    """The vocabulary in ``folder``, by default the one TOKENIZER_DIR names on this machine."""
    return PieceTransducer(_model_file(folder))


def load_piece_bytes(folder: str | None = None) -> list[bytes]:
    """What each piece of that vocabulary stands for: all that decoding needs."""
    return _piece_bytes(sentencepiece.SentencePieceProcessor(model_file=_model_file(folder)))
