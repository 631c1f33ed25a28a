"""SimHash near-duplicate search with pivot distance tables.

A text's fingerprint has 64 bits; each is the majority of that bit over the
hashes of the text's word shingles. Two texts are near-duplicates when their
fingerprints differ in few bits.

The search works on distinct fingerprints, so exact copies cost one row. Two
fingerprints that differ in at most k of 64 bits agree on at least a of k + a
bit blocks, so every choice of a blocks is a search bucket and no link is missed.
More blocks mean longer keys and smaller buckets, but more of them; their number
follows the number of fingerprints, so that buckets do not grow with the table.
Within a bucket, the distances of all fingerprints to fixed reference
fingerprints (pivots) are laid out as a table. By the triangle inequality a
pair whose distances to any pivot differ by more than k cannot be linked; rows
sorted by the first pivot's distance are only compared inside that window, the
other pivots discard most of the rest, and the survivors are verified by their
true Hamming distance. A task returns the links that join its groups, not all
pairs, so a large family of near copies costs no more rows than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.llm.cells import deal_into_cells, join_roots, whole_runs
from firmlink.operators.clusters import component_labels
from firmlink.session import run_folder

BITS = 64
SEED = 42
PIVOTS = np.array([xxhash.xxh64_intdigest(b"pivot", seed) for seed in range(12)], dtype=np.uint64)
BUCKET_ROWS = 32
# With four agreeing blocks and 4 bits, keys have 32 bits and every fingerprint 70 of them.
MOST_AGREEING = 4
# Bytes of text whose shingles are hashed at once.
BLOCK_BYTES = 1 << 20


def _word_blocks(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """The words of ``text`` in blocks; each block starts with the last ``overlap`` words before it."""
    start, kept = 0, []
    while start < len(text):
        end = start + BLOCK_BYTES
        while end < len(text) and text[end : end + 1].strip():
            end += 1
        words = kept + text[start:end].split()
        yield words
        kept, start = words[len(words) - overlap :] if overlap and len(words) > overlap else (words if overlap else []), end


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text; 0 when it has no word.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle.
    """
    ones, total = np.zeros(BITS, dtype=np.int64), 0
    last: list[bytes] = []
    for words in _word_blocks((text or b"").lower(), shingle_words - 1):
        last = words
        if len(words) < shingle_words:
            continue
        line = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words]) - 1
        starts = np.concatenate([[0], ends[:-1] + 1])
        spans = zip(starts[: len(words) - shingle_words + 1].tolist(), ends[shingle_words - 1 :].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], dtype="<u8")
        for part in np.array_split(hashes, len(hashes) // 65536 + 1):
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return xxhash.xxh64_intdigest(b" ".join(last), SEED) if last else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint long) per document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints.view(np.int64))], names=["id", "fingerprint"])

    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _bucket_masks(max_bits: int, blocks: int) -> list[int]:
    """Masks of the bits that every ``blocks - max_bits`` of the blocks cover."""
    edges = np.linspace(0, BITS, blocks + 1).astype(int)
    masks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - max_bits)]


def block_count(fingerprints: int, max_bits: int) -> int:
    """The fewest blocks whose buckets hold about ``BUCKET_ROWS`` unrelated fingerprints or fewer."""
    for agreeing in range(2, MOST_AGREEING):
        key_bits = BITS * agreeing // (max_bits + agreeing)
        if fingerprints <= BUCKET_ROWS << key_bits:
            return max_bits + agreeing
    return max_bits + MOST_AGREEING


def _signed(value: int) -> Column:
    return F.lit(value - (1 << BITS) if value >> (BITS - 1) else value).cast("long")


def _links_in_cells(max_bits: int):
    """Per cell, the links that join its near-duplicate groups."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_runs(batches, "cell"):
            cell, side = rows["cell"].to_numpy(), rows["side"].to_numpy()
            prints = rows["fingerprint"].to_numpy().view(np.uint64)
            table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
            root, left, step = np.arange(len(rows)), np.arange(len(rows) - 1), 0
            while len(left):
                step += 1
                left = left[left + step < len(rows)]
                right = left + step
                near = (cell[left] == cell[right]) & (table[right, 0] - table[left, 0] <= max_bits)
                left, right = left[near], right[near]
                open_ = (root[left] != root[right]) & ((side[left] < 0) | (side[left] != side[right]))
                a, b = left[open_], right[open_]
                close = np.abs(table[a] - table[b]).max(axis=1, initial=0) <= max_bits
                a, b = a[close], b[close]
                linked = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
                root = join_roots(root, a[linked], b[linked])
            moved = np.flatnonzero(root != np.arange(len(rows)))
            yield pd.DataFrame({"src": prints[moved].view(np.int64), "dst": prints[root[moved]].view(np.int64)})

    return run


def fingerprint_links(prints: DataFrame, max_bits: int, cell_rows: int = 1024, blocks: int | None = None) -> DataFrame:
    """Links (src, dst) that connect the distinct fingerprints differing in ``max_bits`` bits or fewer.

    Fingerprints are connected through the returned links exactly when they
    are connected through all such pairs. ``blocks`` is the number of bit blocks,
    by default ``block_count`` of the number of fingerprints; links do not depend on it.
    """
    blocks = blocks or block_count(prints.count(), max_bits)
    buckets = F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(_signed(mask)).alias("bits"))
        for i, mask in enumerate(_bucket_masks(max_bits, blocks))
    ])
    rows = prints.select("fingerprint", F.explode(buckets).alias("b")).select("fingerprint", "b.part", "b.bits")
    cells = deal_into_cells(rows, ["part", "bits"], "fingerprint", cell_rows)
    first = F.bit_count(F.col("fingerprint").bitwiseXOR(_signed(int(PIVOTS[0]))))
    cells = cells.select("cell", "side", "fingerprint").repartition("cell").sortWithinPartitions("cell", first)
    return cells.mapInPandas(_links_in_cells(max_bits), "src long, dst long")


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """(id, fingerprint, component_id) per document.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; component_id is the smallest id reachable by links.
    Texts that are null, empty or blank have fingerprint 0 and are linked like
    any other. Other columns are ignored, and repeated ids keep their rows.
    """
    folder = run_folder(docs.sparkSession, "simhash")
    fingerprints(docs, id_column, text_column, shingle_words).write.parquet(f"{folder}/documents")
    rows = docs.sparkSession.read.parquet(f"{folder}/documents")
    rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")).write.parquet(f"{folder}/distinct")
    distinct = docs.sparkSession.read.parquet(f"{folder}/distinct")
    links = fingerprint_links(distinct.select("fingerprint"), max_bits)
    groups = component_labels(links).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(groups, "fingerprint", "left").withColumn("cluster", F.coalesce("cluster", "fingerprint"))
    smallest = labelled.groupBy("cluster").agg(F.min("first_id").alias("component_id"))
    # Written, so that the join shuffles both sides and can split a very common fingerprint.
    labelled.join(smallest, "cluster").select("fingerprint", "component_id").write.parquet(f"{folder}/components")
    of_print = docs.sparkSession.read.parquet(f"{folder}/components")
    return rows.join(of_print, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")
