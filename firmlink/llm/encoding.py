"""SentencePiece encoding and decoding by shortest paths.

A text is normalised, cut before each run of spaces (no piece holds a space
behind another character, so no path is lost) and encoded stretch by stretch
with the transducer of ``pieces``. Paths of stretches seen before are kept.
Decoding joins the bytes of the pieces; every text comes back unchanged.

The ids are those of the vocabulary's own library, but for the space mark
itself (U+2581): the library reads it as a space, here it is kept as bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmlink.llm.pieces import PieceTransducer, load_piece_bytes, load_pieces

STRETCH = re.compile(rb" *[^ ]+| +")
PATHS_KEPT = 300_000
BYTES_AT_ONCE = 1 << 18


def encode_texts(texts: Iterable[str | None], pieces: PieceTransducer) -> Iterator[np.ndarray]:
    """The piece ids of each text; none for a null or empty one."""
    known: dict[bytes, bytes] = {}

    def flush(held: list[list[bytes]]) -> Iterator[np.ndarray]:
        new = list({s for stretches in held for s in stretches}.difference(known))
        ids, ends = pieces.shortest_paths(new)
        found, ends = ids.tobytes(), [0, *(ends * ids.itemsize).tolist()]
        known.update((s, found[a:b]) for s, a, b in zip(new, ends, ends[1:]))
        for stretches in held:
            yield np.frombuffer(b"".join(map(known.__getitem__, stretches)), dtype=np.int32)
        if len(known) > PATHS_KEPT:
            known.clear()

    held, size = [], 0
    for text in texts:
        held.append(STRETCH.findall(b" " + text.encode()) if text else [])
        size += len(text or "")
        if size > BYTES_AT_ONCE:
            yield from flush(held)
            held, size = [], 0
    yield from flush(held)


def decode_ids(ids: Iterable[int], piece_bytes: list[bytes]) -> str:
    """The text that ``ids`` encode."""
    return b"".join(map(piece_bytes.__getitem__, ids))[1:].decode()


def encode_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", tokenizer_folder: str | None = None) -> DataFrame:
    """(id, ids array<int>) per document; a null or empty text has no ids. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(tokenizer_folder)
        for batch in batches:
            for part in _parts(batch, "text"):
                found = list(encode_texts((t.as_py() for t in part.column("text")), pieces))
                ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
                values = pa.array(np.concatenate(found) if found else np.empty(0, np.int32), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(ends, values)], names=["id", "ids"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, id_column: str = "doc_id", ids_column: str = "ids", tokenizer_folder: str | None = None) -> DataFrame:
    """(id, text) per row of ids; null ids give a null text. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_bytes = load_piece_bytes(tokenizer_folder)
        for batch in batches:
            for part in _parts(batch, "ids"):
                texts = [None if (ids := row.values) is None else decode_ids(ids.to_numpy().tolist(), piece_bytes) for row in part.column("ids")]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(texts, pa.string())], names=["id", "text"])

    rows = encoded.select(F.col(id_column).alias("id"), F.col(ids_column).alias("ids"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, text string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def _parts(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold a few megabytes of ``column``."""
    rows = max(1, len(batch) * (8 << 20) // max(1, batch.column(column).nbytes))
    for start in range(0, len(batch), rows):
        yield batch.slice(start, rows)
