"""Cut whole columns of texts into words at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\t\n\x0b\x0c\r "


def split_words(
    texts: pa.Array, spaces: bytes = SPACES, breaks: bytes = b"", replace: dict[int, int] | None = None
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts`` in order, and for each its text and the number of ``breaks`` before it.

    Words are what stands between ``spaces``, ``breaks`` and the ends of texts; A-Z is
    lower-cased, and bytes are exchanged as ``replace`` says. Null counts as empty.
    """
    table = bytearray(range(256))
    table[ord("A") : ord("Z") + 1] = range(ord("a"), ord("z") + 1)
    for byte, other in (replace or {}).items():
        table[byte] = other
    for characters, mark in ((spaces, 32), (breaks, 10)):
        for byte in characters:
            table[byte] = mark
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    edges = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = data.slice(edges[0], edges[-1] - edges[0]).to_pybytes() if data is not None and len(texts) else b""
    raw, edges = np.frombuffer(raw.translate(bytes(table)), np.uint8), edges - edges[0]
    broken = raw == 10
    inside = ~(broken | (raw == 32))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = edges[:-1][edges[:-1] < len(raw)]
    begins[firsts] = inside[firsts]
    lasts = inside.copy()
    lasts[:-1] &= begins[1:] | ~inside[1:]
    at = np.flatnonzero(begins)
    letters = raw[inside]
    starts = np.zeros(len(at) + 1, np.int64)
    np.cumsum(np.flatnonzero(lasts) + 1 - at, out=starts[1:])
    words = pa.Array.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(starts), pa.py_buffer(letters)])
    return words, np.searchsorted(edges, at, side="right") - 1, np.searchsorted(np.flatnonzero(broken), at)
