"""Hierarchical multi-length packing of documents into training sequences.

Every document is tokenised and closed with an end token. Its full windows
become sequences of the longest tier; what is left goes to the shortest tier
(context size) that holds it. Tiers are packed from the longest down: a piece
opens a sequence of its tier, the gap behind it is filled with the longest
pieces of shorter tiers that fit, and where none fits, one is cut to close the
sequence. Sequences are therefore full, and few documents are cut. The
sequences of a tier are then dealt into step groups of the same number of
tokens, heavy and light ones in turn, so that training steps take equal time.

Partitions are packed on their own, a bounded number of tokens at a time, so
the work needs no shuffle. The end of a partition is cut into shorter and
shorter sequences instead of being padded.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's makers split text into words before merging bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_TOKEN = 0
# The vocabulary's only special token; its id follows those of the ranked tokens.
MARKER = "<|endoftext|>"


@dataclass(frozen=True)
class PackingPlan:
    """tiers: context sizes, powers of two, longest first. step_tokens: tokens
    of one training step. buffer_tokens: tokens packed together by one task.
    read_markers: whether the vocabulary's special token, written in a text, is read
    as that token or as plain text."""

    tiers: tuple[int, ...] = (1024, 512, 256, 128)
    step_tokens: int = 16 * 1024
    buffer_tokens: int = 1 << 20
    read_markers: bool = True


@dataclass(frozen=True)
class Piece:
    row: int  # which document
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return Piece(self.row, self.start, self.ids[:length]), Piece(self.row, self.start + length, self.ids[length:])


def load_encoding(folder: str) -> tiktoken.Encoding:
    """The vocabulary in ``folder``, ready to encode."""
    with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={MARKER: len(ranks)})


def token_ids(text: str | None, encoding: tiktoken.Encoding, read_markers: bool = True) -> np.ndarray:
    """The ids of a text and the end token."""
    ids = encoding.encode_to_numpy(text or "", allowed_special="all" if read_markers else set(), disallowed_special=())
    return np.append(ids, END_TOKEN).astype("<u4")


class Pool:
    """Pieces waiting to fill gaps, ordered by length."""

    def __init__(self, pieces: list[Piece]) -> None:
        self._items = sorted(((len(p.ids), p.row, p.start, p) for p in pieces), key=lambda item: item[:3])

    def __len__(self) -> int:
        return len(self._items)

    def add(self, piece: Piece) -> None:
        insort(self._items, (len(piece.ids), piece.row, piece.start, piece), key=lambda item: item[:3])

    def longest(self) -> Piece:
        return self._items.pop()[3]

    def for_gap(self, gap: int) -> Piece:
        """The longest piece that fits, else the head of the shortest piece."""
        at = bisect_right(self._items, gap, key=lambda item: item[0])
        if at:
            return self._items.pop(at - 1)[3]
        head, rest = self._items.pop(0)[3].cut(gap)
        self.add(rest)
        return head


def pack_pieces(pieces: list[Piece], tiers: tuple[int, ...], last: bool) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full sequences (tier, pieces) and the pieces left for the next call.

    With ``last`` nothing is left: the remainder is cut into sequences whose
    lengths are falling powers of two.
    """
    window, done, short = tiers[0], [], []
    for piece in pieces:
        while len(piece.ids) >= window:
            head, piece = piece.cut(window)
            done.append((window, [head]))
        if len(piece.ids):
            short.append(piece)
    pool = Pool(short)
    while len(pool):
        sequence = [pool.longest()]
        filled = len(sequence[0].ids)
        tier = min(t for t in tiers if t >= filled)
        while filled < tier and len(pool):
            sequence.append(pool.for_gap(tier - filled))
            filled += len(sequence[-1].ids)
        if filled == tier:
            done.append((tier, sequence))
        elif not last:
            return done, sequence
        else:
            rest = Pool(sequence)
            while filled:
                size, parts = 1 << (filled.bit_length() - 1), []
                while (gap := size - sum(len(p.ids) for p in parts)) > 0:
                    parts.append(rest.for_gap(gap))
                done.append((size, parts))
                filled -= size
    return done, []


def step_groups(sequences: list[tuple[int, list[Piece]]], step_tokens: int) -> list[int]:
    """A step group per sequence: one tier each, equal in tokens, balanced in attention work."""
    by_tier = defaultdict(list)
    for i, (tier, pieces) in enumerate(sequences):
        by_tier[tier].append((-sum(len(p.ids) ** 2 for p in pieces), i))
    groups, first = [0] * len(sequences), 0
    for tier, members in by_tier.items():
        count = -(-len(members) * tier // step_tokens)
        for place, (_, i) in enumerate(sorted(members)):
            turn, at = divmod(place, count)
            groups[i] = first + (at if turn % 2 == 0 else count - 1 - at)
        first += count
    return groups


def _pack_partition(plan: PackingPlan, folder: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_encoding(folder or os.environ["TOKENIZER_DIR"])
        next_sequence = next_group = TaskContext.get().partitionId() << 40
        names: list[pa.Scalar] = []
        sizes: list[int] = []
        waiting: list[Piece] = []

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal next_sequence, next_group, names, sizes, waiting
            done, left = pack_pieces(waiting, plan.tiers, last)
            groups = step_groups(done, plan.step_tokens)
            columns: dict[str, list] = {n: [] for n in ("id", "start", "length", "doc_tokens", "sequence_id", "offset", "context", "step_group", "ids")}
            for number, ((tier, pieces), group) in enumerate(zip(done, groups)):
                offset = 0
                for p in pieces:
                    row = (names[p.row], p.start, len(p.ids), sizes[p.row], next_sequence + number, offset, tier, next_group + group, p.ids.tobytes())
                    for column, value in zip(columns.values(), row):
                        column.append(value)
                    offset += len(p.ids)
            next_sequence += len(done)
            next_group += max(groups, default=-1) + 1
            rows = sorted({p.row for p in left})
            waiting = [Piece(rows.index(p.row), p.start, p.ids.copy()) for p in left]
            names, sizes = [names[r] for r in rows], [sizes[r] for r in rows]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(columns.values(), [id_type, *[pa.int64()] * 5, pa.int32(), pa.int64(), pa.binary()])],
                names=list(columns),
            )

        id_type, held = pa.int64(), 0
        for batch in batches:
            id_type = batch.schema.field("id").type
            for name, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = token_ids(text.as_py(), tokenizer, plan.read_markers)
                waiting.append(Piece(len(names), 0, ids))
                names.append(name)
                sizes.append(len(ids))
                held += len(ids)
                if held >= plan.buffer_tokens:
                    yield flush(last=False)
                    held = sum(len(p.ids) for p in waiting)
        if waiting:
            yield flush(last=True)

    return run


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    plan: PackingPlan = PackingPlan(),
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: the document's id, ``start`` (its tokens before the piece),
    ``length``, ``doc_tokens`` (end token included), ``sequence_id``, ``offset``
    (place in the sequence), ``context`` (the sequence's tier), ``step_group``
    and ``ids`` (little-endian unsigned 32-bit). A null or empty text is a
    single end token. Rows with the same id are packed as separate documents;
    other columns are ignored. ``tokenizer_folder`` defaults to TOKENIZER_DIR on
    each machine.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = (
        f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, doc_tokens long, "
        "sequence_id long, offset long, context int, step_group long, ids binary"
    )
    return rows.mapInArrow(_pack_partition(plan, tokenizer_folder), schema).withColumnRenamed("id", id_column)
