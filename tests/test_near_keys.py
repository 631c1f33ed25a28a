"""Near identifiers, score choice and label-free weights, against plain Python."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from firmlink.operators import weights
from firmlink.operators.near_keys import near_identifier_matches, near_key_pairs

STANDARD = "string, raison_sociale string, sigle string, rc_and_ct string, ice string"
LABELS = "numero_personne_host string, bilid string"


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_keys_equal_brute_force(spark):
    rnd = random.Random(8)
    left = ["".join(rnd.choice("012") for _ in range(rnd.randint(0, 6))) for _ in range(80)] + [None, "1111", "1111"]
    right = ["".join(rnd.choice("012") for _ in range(rnd.randint(0, 6))) for _ in range(80)] + [None]
    a, b = (spark.createDataFrame([(k,) for k in keys], "key string") for keys in (left, right))
    expected = {(x, y, _edits(x, y)) for x in left for y in right if x is not None and y is not None and _edits(x, y) <= 1}
    got = [tuple(r) for r in near_key_pairs(a, b).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_identifiers_with_one_wrong_digit_are_linked(spark):
    clients = [("1", "atlas", None, None, "000012345678901"), ("1", "atlas", None, None, "000012345678901"), ("2", None, None, None, "1234567 8901"),
               ("3", "rif", None, None, "000000123456789"), ("4", "souss", None, None, "12345678901x"), ("5", "nord", None, None, "000000000000000")]
    companies = [("a", "atlas", None, None, "12345678901"), ("b", "zz", None, None, "12345678911"), ("c", "rif", None, None, "123456789"), ("d", "q", None, None, "12345687901")]
    got = near_identifier_matches(
        spark.createDataFrame(clients, f"numero_personne_host {STANDARD}"), spark.createDataFrame(companies, f"bilid {STANDARD}"),
        spark.createDataFrame([("1", "a"), ("1", "a"), ("1", None)], LABELS),
    )
    key = "12345678901"
    assert {tuple(r) for r in got.collect()} == {
        ("1", "a", key, key, 0, 0.0, True), ("1", "b", key, "12345678911", 1, 1.0, False),
        ("2", "a", key, key, 0, None, None), ("2", "b", key, "12345678911", 1, None, None),
    } and got.count() == 4


def test_weights_never_become_less_likely_and_find_planted_ones():
    truth = weights.MatchWeights(0.3, (0.95, 0.9, 0.7, 0.85), (0.3, 0.02, 0.2, 0.01))
    patterns = {}
    for p in itertools.product([True, False], repeat=4):
        match = math.prod(m if a else 1 - m for a, m in zip(p, truth.in_matches))
        other = math.prod(u if a else 1 - u for a, u in zip(p, truth.in_others))
        patterns[p] = round(1e6 * (truth.matches * match + (1 - truth.matches) * other))
    patterns[(True, None, None, None)] = 0

    def likelihood(w):
        total = 0.0
        for p, n in patterns.items():
            known = [(a, m, u) for a, m, u in zip(p, w.in_matches, w.in_others) if a is not None]
            match, other = (math.prod(v if a else 1 - v for a, v in ((k[0], k[i]) for k in known)) for i in (1, 2))
            total += n * math.log(w.matches * match + (1 - w.matches) * other)
        return total

    steps = [weights.MatchWeights()]
    for _ in range(20):
        steps.append(weights.estimate_weights(patterns, steps[-1], tolerance=1.0))
    assert all(likelihood(b) >= likelihood(a) - 1e-6 for a, b in zip(steps, steps[1:]))
    assert weights.estimate_weights(patterns).farthest(truth) < 0.01
    assert weights.estimate_weights({}) == weights.MatchWeights()


def test_probabilities_follow_the_agreements(spark, tmp_path):
    columns = "numero_personne_host string, bilid string, rs_client string, rs_registry string, rc_and_ct_client string, rc_and_ct_registry string, " \
              "sigle_client string, sigle_registry string, ice_client string, ice_registry string, jaccardDist double"
    rows = [("1", "a", "x", "x", "123", "123", "ab", " ", "777", "777", 0.1), ("2", "b", "x", "y", "123", "999", None, "q", "777", "123", 0.4)] * 30
    got = weights.match_probabilities(spark.createDataFrame(rows, columns), str(tmp_path / "weights")).distinct().collect()
    by_client = {r.numero_personne_host: r for r in got}
    assert len(got) == 2 and tuple(by_client["1"])[2:6] == (True, True, None, True) and tuple(by_client["2"])[2:6] == (False, False, None, False)
    assert by_client["1"].probability > 0.9 > 0.1 > by_client["2"].probability
    assert spark.read.parquet(str(tmp_path / "weights")).where(F.col("field") == "all").first().in_matches == pytest.approx(0.5, abs=0.01)
