"""Near-duplicate embeddings against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from firmlink.llm.vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, bucket string, cell int, copies string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", 1, "y") for i, v in vectors], SCHEMA)


def _brute_force(vectors, min_cosine):
    unit = np.array([v for _, v in vectors], dtype=np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= min_cosine
    label = np.arange(len(unit))
    while not np.array_equal(nxt := np.where(near, label, len(unit)).min(axis=1), label):
        label = nxt
    ids = np.array([i for i, _ in vectors])
    return {int(i): (int(n) - 1, int(ids[c])) for i, n, c in zip(ids, near.sum(axis=1), label)}


@pytest.mark.parametrize("cell_rows", [16, 1024])
def test_links_and_components_match_brute_force(spark, cell_rows):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 24))
    family = base[0] + 0.12 * rng.normal(size=(90, 24))
    close = base[1:40] + 0.2 * rng.normal(size=(39, 24))
    rows = np.concatenate([base, family, close, np.repeat(base[5:6], 40, axis=0), base[7:9] * 3])
    vectors = list(enumerate(rows.astype(np.float32).tolist()))
    expected = _brute_force(vectors, 0.95)
    got = {r.vec_id: r for r in near_duplicate_vectors(_table(spark, vectors), cell_rows=cell_rows).collect()}
    assert set(got) == set(expected)
    found = sum(r.n_links for r in got.values())
    true = sum(n for n, _ in expected.values())
    assert 0.99 * true <= found <= true
    assert all(got[i].n_links <= expected[i][0] for i in got)
    assert sum(got[i].component_id == expected[i][1] for i in got) >= 0.99 * len(got)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_unusable_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    good = [1.0, 2.0, 3.0]
    vectors = [(1, good), (2, good), (3, None), (4, []), (5, [0.0] * 3), (6, [1.0, None, 3.0]), (7, [nan, 2.0, 3.0]), (8, [inf, 2.0, 3.0]), (9, [*good, 0.0])]
    got = {r.vec_id: tuple(r)[1:] for r in near_duplicate_vectors(_table(spark, vectors)).collect()}
    assert got == {1: (1, 1, True), 2: (1, 1, False)} | {i: (0, i, True) for i in range(3, 10)}


def test_no_vectors(spark):
    assert near_duplicate_vectors(_table(spark, [])).count() == 0


def test_vectors_that_repeat_an_id_count_as_their_own(spark):
    one, other, far = np.random.default_rng(5).normal(size=(3, 24))
    # Near-equal vectors under one id, and unrelated ones under another.
    vectors = [(i, v.tolist()) for i, v in [(5, one), (5, one + 0.001), (7, other), (7, far), (8, other + 0.001), (3, far - 0.001)]]
    got = sorted(tuple(r) for r in near_duplicate_vectors(_table(spark, vectors)).collect())
    assert got == [(3, 1, 3, True), (5, 1, 5, True), (5, 1, 5, True), (7, 1, 3, False), (7, 1, 7, True), (8, 1, 7, False)]
