"""Language model scoring with an n-gram trie that grows with the corpus.

The trie holds every word sequence of the training texts up to a given length. It is
dealt to shards, so no task and no machine ever holds it whole. Texts are read in
blocks. A block sends each of its different sequences to the sequence's shard, once,
with its count in training texts. The shard adds up the counts, builds its part of the
trie and answers every block, and the block puts its texts' scores together.

Each node stores how likely its sequence is, in 8 bits. A word's probability is the
quotient of two nodes, smoothed towards that of the shorter context:
(c(context word) + m p(word | shorter context)) / (c(context) + m).
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.llm.elias_fano import Trie
from firmlink.llm.tokens import split_words

BLOCK_BYTES = 8 << 20
SHARD_BYTES = 16 << 20
# A context's words are dealt to so many shards, as one context may precede most words.
SPREAD = 4
END, START = xxhash.xxh3_64_intdigest(b"\n"), xxhash.xxh3_64_intdigest(b"\t")
# Code 0 stands for unseen; codes 1 to 16 for counts of 1 to 16; every later one is 9% higher.
LEVELS = np.concatenate([[0.0], np.arange(1.0, 17.0), 16 * 1.09 ** np.arange(1.0, 240.0)])
ROWS = "block long, shard int, length int, contexts binary, runs binary, followers binary, counts binary"
# A context's or word's number takes 32 bits, so that a sequence is told apart by 64.
HALF = np.uint64(32)


def _level(counts: np.ndarray) -> np.ndarray:
    return np.searchsorted(LEVELS, counts, side="right") - 1


def _mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ (keys >> np.uint64(29))


def _to_shards(contexts: np.ndarray, followers: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that puts sequences of one shard together, and where each shard begins."""
    shard = _mixed(contexts + (followers % SPREAD).astype(np.uint64)) % np.uint64(shards)
    shard = shard.astype(np.uint16 if shards < 1 << 16 else np.int64)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def _packed(kept: dict[str, np.ndarray]) -> bytes:
    """Whole numbers as compressed bytes, equal places of all numbers together."""
    planes = {name: a.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes() for name, a in kept.items()}
    return zstandard.compress(pickle.dumps(planes))


def _unpacked(packed: bytes) -> dict[str, np.ndarray]:
    planes = pickle.loads(zstandard.decompress(packed))
    return {name: np.ascontiguousarray(np.frombuffer(b, np.uint8).reshape(4, -1).T).view("<i4")[:, 0] for name, b in planes.items()}


def _block(texts: pa.Array, learn: np.ndarray, order: int, shards: int) -> tuple[dict[str, np.ndarray], list[tuple]]:
    """What a block keeps to put scores together, and its questions for each length of sequence.

    Sequences are numbered in the order in which the shards answer. ``context`` and
    ``shorter`` are a sequence without its last and without its first word, by their numbers
    among the sequences one shorter. ``grams`` are each text's longest sequences in any order.
    """
    found, text_of, _ = split_words(texts)
    coded = found.dictionary_encode()
    lengths = np.bincount(text_of, minlength=len(texts)) + 1
    gram = np.full(len(coded) + len(texts), len(coded.dictionary))
    gram[np.arange(len(coded)) + text_of] = coded.indices.to_numpy(zero_copy_only=False)
    weight = np.repeat(learn, lengths)
    first = np.cumsum(lengths) - lengths
    keys = np.array([xxhash.xxh3_64_intdigest(w) for w in coded.dictionary.to_pylist()] + [END], np.uint64)
    # The upper half of a word's key serves as its context, so that words differ by all 64 bits.
    contexts, followers, kept, asked = keys >> HALF, keys.astype(np.uint32), {"lengths": lengths}, []
    for length in range(1, max(order, 1) + 1):
        if length > 1:
            # Texts begin behind a start mark, which is as frequent as their ends.
            before = np.empty_like(gram)
            before[1:] = gram[:-1]
            before[first] = len(keys)
            code, sample, longer = np.unique(before * len(words) + word, return_index=True, return_inverse=True)
            context, last = np.divmod(code, len(words))
            contexts = _mixed(np.append(keys, np.uint64(START)) + np.uint64(length))[context]
            followers, keys, shorter, gram = words[last].astype(np.uint32), _mixed(contexts ^ words[last]), gram[sample], longer
        rows, edges = _to_shards(contexts, followers, shards)
        place = np.empty_like(rows)
        place[rows] = np.arange(len(rows))
        gram, keys = place[gram], keys[rows]
        asked.append((contexts[rows].astype(np.uint32), followers[rows], np.bincount(gram[weight], minlength=len(keys)), edges))
        if length == 1:
            word, words, kept["end"] = gram, keys, place[-1:]
        else:
            kept |= {f"context{length}": context[rows], f"shorter{length}": shorter[rows]}
    text = np.repeat(np.arange(len(texts)), lengths)
    kept["grams"] = np.diff(np.sort(text * len(keys) + gram) - text * len(keys), prepend=0)
    return kept, asked


def _short(numbers: np.ndarray) -> bytes:
    """Whole numbers, most of them small, in few bytes."""
    return zstandard.compress(numbers.astype(np.min_scalar_type(int(numbers.max(initial=0)))).tobytes())


def _numbers(short: bytes, count: int) -> np.ndarray:
    data = zstandard.decompress(short)
    return np.frombuffer(data, f"<u{len(data) // count}").astype(np.int64)


def _questions(block: int, length: int, contexts, followers, counts, edges) -> Iterator[tuple]:
    for shard in np.flatnonzero(np.diff(edges)):
        part = slice(edges[shard], edges[shard + 1])
        own = contexts[part]
        new = np.flatnonzero(np.diff(own, prepend=~own[:1]))
        runs = np.diff(np.append(new, len(own)))
        yield (block, int(shard), length, own[new].tobytes(), _short(runs), followers[part].tobytes(), _short(counts[part]))


def _used(contexts, followers, counts, edges) -> tuple:
    """The questions about sequences that training texts contain."""
    used = counts > 0
    return contexts[used], followers[used], counts[used], np.append(0, np.cumsum(used))[edges]


def _read_blocks(docs: DataFrame, order: int, shards: int) -> DataFrame:
    """Questions to the shards, and one row per block (length 0) with what it keeps.

    With order 0 only words of training texts are sent.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << 32
        names = [c.split()[0] for c in ROWS.split(", ")]
        types = [pa.int64(), pa.int32(), pa.int32(), *[pa.binary()] * 4]
        for batch in batches:
            step = max(1, len(batch) * BLOCK_BYTES // max(1, batch.column("text").nbytes))
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                kept, asked = _block(part.column("text"), part.column("learn").to_numpy(zero_copy_only=False), order, shards)
                if not order:
                    asked = [_used(*asked[0])]
                rows = [q for length, a in enumerate(asked, 1) for q in _questions(number, length, *a)]
                if order:
                    ids = pa.RecordBatch.from_arrays([part.column("id"), part.column("learn")], names=["id", "learn"])
                    rows.append((number, number % shards, 0, _packed(kept), pickle.dumps(ids), None, None))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                number += 1

    return docs.mapInArrow(run, ROWS)


def _learned(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
    """All questions of a shard in order, and the different sequences in training texts with their counts."""
    sizes = [len(f) // 4 for f in rows["followers"]]
    runs = [_numbers(r, len(c) // 4) for r, c in zip(rows["runs"], rows["contexts"])]
    contexts = np.repeat(np.frombuffer(b"".join(rows["contexts"]), np.uint32), np.concatenate(runs))
    asked = contexts.astype(np.uint64) << HALF | np.frombuffer(b"".join(rows["followers"]), np.uint32)
    counts = np.concatenate([_numbers(c, n) for c, n in zip(rows["counts"], sizes)])
    seen = np.flatnonzero(counts)
    seen = seen[np.argsort(asked[seen])]
    new = np.flatnonzero(np.diff(asked[seen], prepend=~asked[seen][:1]))
    summed = np.add.reduceat(counts[seen], new) if len(new) else np.zeros(0, np.int64)
    return asked, asked[seen][new], summed, np.cumsum(sizes)


def _word_totals(rows: pd.DataFrame) -> pd.DataFrame:
    _, _, counts, _ = _learned(rows)
    return pd.DataFrame({"uses": [counts.sum()], "words": [len(counts)]})


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    """Build one shard's part of the trie from all blocks' counts, and answer the blocks.

    Rows of length 0, which blocks keep for themselves, pass unchanged.
    """
    out = rows[["block", "shard", "length"]].copy()
    length = int(rows["length"].iloc[0])
    if length == 0:
        return out.assign(found=rows["contexts"], asked=0, ids=rows["runs"])
    asked, known, counts, ends = _learned(rows)
    trie = Trie((known >> HALF), known.astype(np.uint32), counts if length == 1 else _level(counts).astype(np.uint8))
    values = trie.find(asked >> HALF, asked.astype(np.uint32))
    return out.assign(found=[_short(v) for v in np.split(values, ends[:-1])], asked=np.diff(ends, prepend=0), ids=None)


def _scores(kept: dict[str, np.ndarray], answers: dict[int, np.ndarray], total: int, distinct: int, prior: float) -> dict[str, np.ndarray]:
    """Token counts and scores of a block's texts."""
    words = answers[1]
    alone = np.log10((words + 0.5) / (total + 0.5 * (distinct + 1)))
    counts, likely = LEVELS[_level(words)], 10**alone
    last, marks = np.arange(len(words)), counts[kept["end"]]
    for length in range(2, max(answers) + 1):
        own = LEVELS[answers[length]]
        shorter = kept[f"shorter{length}"]
        above = np.append(counts, marks)[kept[f"context{length}"]]
        likely = (own + prior * likely[shorter]) / (above + prior)
        counts, last = own, last[shorter]
    gram = np.cumsum(kept["grams"])
    word, first = last[gram], np.cumsum(kept["lengths"]) - kept["lengths"]
    return {
        "n_tokens": kept["lengths"].astype(np.int64), "n_known": np.add.reduceat((words[word] > 0).astype(np.int64), first),
        "base_score": np.add.reduceat(alone[word], first), "score": np.add.reduceat(np.log10(likely)[gram], first),
    }


def score_documents(docs: DataFrame, learn: Column, order: int = 2, prior: float = 4.0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the texts where ``learn`` is true.

    A-Z is lower-cased; a text's tokens are its words and one end. Columns: the id,
    learned, n_tokens, n_known (tokens that occur in training texts), train_tokens, base_score
    (words on their own, with half a count added) and score (with ``order`` - 1 words of
    context; ``prior`` is m in the module's formula). A null text counts as empty, a null ``learn``
    as false. Repeated rows are learned and scored as often as they occur; other columns are ignored.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    shards = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES
    by_shard = _read_blocks(texts, 0, shards).repartition(shards, "shard").groupBy("shard").applyInPandas(_word_totals, "uses long, words long")
    total, distinct = by_shard.agg(F.coalesce(F.sum("uses"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()

    def combine(rows: pd.DataFrame) -> pd.DataFrame:
        own, rest = rows[rows["length"] == 0].iloc[0], rows[rows["length"] > 0].sort_values("shard")
        found = {length: np.concatenate(list(map(_numbers, r["found"], r["asked"]))) for length, r in rest.groupby("length")}
        ids = pickle.loads(own["ids"]).to_pandas()
        scores = _scores(_unpacked(own["found"]), found, total, distinct, prior)
        return pd.DataFrame({"id": ids["id"], "learned": ids["learn"], "train_tokens": total, **scores})

    # Given numbers of tasks grow with the texts, so that each handles a bounded part.
    asked = _read_blocks(texts, order, shards).repartition(order * shards, "shard", "length")
    answers = asked.groupBy("shard", "length").applyInPandas(_answer, "block long, shard int, length int, found binary, asked long, ids binary")
    schema = f"id {texts.schema['id'].dataType.simpleString()}, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return answers.repartition(2 * shards, "block").groupBy("block").applyInPandas(combine, schema).withColumnRenamed("id", id_column)
