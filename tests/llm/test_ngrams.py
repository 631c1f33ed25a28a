"""The n-gram trie and its scores, against plain counting over small rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from firmlink.llm import ngrams
from firmlink.llm.elias_fano import Monotone, Trie


@pytest.mark.parametrize("size, limit", [(1, 5), (10, 2**63), (9000, 2**64 - 1), (9000, 20000), (9000, 2**40)])
def test_sorted_numbers_are_kept_and_found(size, limit):
    rng = np.random.default_rng(size)
    values = np.unique(rng.integers(0, limit, size, dtype=np.uint64))
    sequence = Monotone(values)
    assert (sequence.values() == values).all()
    wanted = np.concatenate([values[::3], rng.integers(0, limit, 500, dtype=np.uint64)])
    index, equal = sequence.successors(wanted)
    assert (index == np.searchsorted(values, wanted)).all() and (equal == np.isin(wanted, values)).all()


def test_trie_finds_words_behind_their_context_only():
    contexts, words = np.array([2, 2, 9, 9], np.uint64), np.array([5, 7, 5, 2**32 - 1], np.uint32)
    trie = Trie(contexts, words, np.array([1, 2, 3, 4]))
    asked = [(9, 5), (2, 7), (9, 7), (3, 5), (9, 2**32 - 1), (10, 1)]
    found = trie.find(np.array([a for a, _ in asked], np.uint64), np.array([b for _, b in asked], np.uint32))
    assert found.tolist() == [3, 2, 0, 0, 4, 0]
    assert Trie(contexts[:0], words[:0], np.zeros(0, np.int64)).find(contexts, words).tolist() == [0] * 4


def _expected(rows, order, prior):
    def stored(count):
        return float(ngrams.LEVELS[np.searchsorted(ngrams.LEVELS, count, side="right") - 1])

    texts = [(["^"] * (order - 1) + re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["\n"], learn) for t, learn in rows]
    counts = Counter(tuple(t[j - k : j + 1]) for t, learn in texts if learn for j in range(order - 1, len(t)) for k in range(order))
    for k in range(1, order):
        counts[("^",) * k] = sum(learn for _, learn in texts)
    total = sum(n for g, n in counts.items() if len(g) == 1 and g != ("^",))
    distinct = sum(len(g) == 1 and g != ("^",) for g in counts)
    out = []
    for text, _ in texts:
        base = score = known = 0
        for j in range(order - 1, len(text)):
            p = (counts[(text[j],)] + 0.5) / (total + 0.5 * (distinct + 1))
            base, known = base + math.log10(p), known + (counts[(text[j],)] > 0)
            for k in range(1, order):
                gram = tuple(text[j - k : j + 1])
                p = (stored(counts[gram]) + prior * p) / (stored(counts[gram[:-1]]) + prior)
            score += math.log10(p)
        out.append((len(text) - order + 1, known, total, base, score))
    return out


@pytest.mark.parametrize("order, block, shard", [(2, 1 << 20, 1 << 20), (2, 300, 500), (3, 300, 500)])
def test_scores_match_plain_counting(spark, monkeypatch, order, block, shard):
    monkeypatch.setattr(ngrams, "BLOCK_BYTES", block)
    monkeypatch.setattr(ngrams, "SHARD_BYTES", shard)
    rnd = random.Random(4)
    texts = [None, "", " \n", "A a\x0ba", "é É", "hot " * 400, "hot x" * 50]
    texts += [" ".join(rnd.choice(["the", "The", "hot", "b", "ç."]) for _ in range(rnd.randint(1, 40))) for _ in range(60)] + ["same text"] * 20
    rows = [(t, i % 3 != 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, learn, "x", 1) for i, (t, learn) in enumerate(rows)], "doc_id long, text string, learn boolean, id string, length int")
    got = {r.doc_id: r for r in ngrams.score_documents(df, F.col("learn"), order).collect()}
    assert len(got) == len(rows)
    for i, (tokens, known, total, base, score) in enumerate(_expected(rows, order, 4.0)):
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.learned) == (tokens, known, total, rows[i][1])
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(score)


def test_nothing_learned_and_no_texts(spark):
    df = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in ngrams.score_documents(df, F.lit(None).cast("boolean")).collect()}
    assert (got[1].n_tokens, got[1].n_known, got[1].train_tokens, got[1].base_score) == (3, 0, 0, 0.0)
    assert got[None].n_tokens == 1
    assert ngrams.score_documents(df.where("doc_id > 5"), F.lit(True)).count() == 0
