"""Laws of the exact stages, the fuzzy stage and the cascade on real tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from firmlink.functions.text import is_usable_key, normalize_key
from firmlink.operators import matching
from firmlink.plans import queries as Q

AS_OF = "2025-01-15 00:00:00"


@pytest.fixture(scope="module")
def sides(spark, tiny):
    return Q._std(spark, tiny)


@pytest.fixture(scope="module")
def cascade(spark, tiny):
    run = Q.run_cascade(spark, tiny)
    return run, run.matches.collect()


def test_exact_ice_keys_are_usable_and_equal(sides):
    clients, registry = sides
    m = matching.exact_match(clients, registry, "ice", AS_OF)
    bad = m.where(
        ~is_usable_key(normalize_key("ice_client"))
        | ~is_usable_key(normalize_key("ice_registry"))
        | (normalize_key("ice_client") != normalize_key("ice_registry"))
    )
    assert bad.count() == 0
    assert m.where((F.col("score") != 1.0) | (F.col("jaccardDist") != 0.0)).count() == 0


def test_exact_ice_equals_pair_join(spark, sides):
    clients, registry = sides
    c = [(r.numero_personne_host, r.ice) for r in clients.collect()]
    g = [(r.bilid, r.ice) for r in registry.collect()]

    def key(v):
        return None if v is None else "".join(v.split()).lower()

    def usable(k):
        return k is not None and k not in ("", "null") and set(k) != {"0"}

    expected = sorted(
        (a, b) for a, x in c for b, y in g if usable(key(x)) and key(x) == key(y)
    )
    got = sorted((r.numero_personne_host, r.bilid) for r in matching.exact_match(clients, registry, "ice", AS_OF).collect())
    assert got == expected


def test_stages_share_no_id(cascade):
    _, rows = cascade
    by_stage: dict[str, tuple[set, set]] = {}
    for r in rows:
        cs, bs = by_stage.setdefault(r.stage, (set(), set()))
        cs.add(r.numero_personne_host)
        bs.add(r.bilid)
    stages = list(by_stage)
    for i, a in enumerate(stages):
        for b in stages[i + 1:]:
            assert not by_stage[a][0] & by_stage[b][0]
            assert not by_stage[a][1] & by_stage[b][1]


def test_fuzzy_stage_is_one_to_one(cascade):
    _, rows = cascade
    fuzzy = [r for r in rows if r.stage == "fuzzy"]
    assert len({r.numero_personne_host for r in fuzzy}) == len(fuzzy)
    assert len({r.bilid for r in fuzzy}) == len(fuzzy)
    assert all(0.0 <= r.score <= 1.0 and r.jaccardDist < 0.5 for r in fuzzy)


def test_exact_stages_score_one(cascade):
    _, rows = cascade
    assert all(r.score == 1.0 and r.jaccardDist == 0.0 for r in rows if r.stage in ("ice", "rc"))


def test_weighted_score_formula(spark):
    row = spark.createDataFrame(
        [("c", "b", "acme", "acme sa", "12a", "12a", "x", "y", "001", "001", 0.2)],
        "numero_personne_host string, bilid string, rs_client string, rs_registry string, "
        "rc_and_ct_client string, rc_and_ct_registry string, sigle_client string, sigle_registry string, "
        "ice_client string, ice_registry string, jaccardDist double",
    )
    got = matching.weighted_score(row).first().score
    # name 0.45 * 0.8, register 0.20 and ICE 0.30 pass the gate, acronym 0 does not
    assert got == pytest.approx(0.45 * 0.8 + 0.20 + 0.30)


def test_result_does_not_depend_on_partitioning(spark, tiny):
    clients, registry = Q._std(spark, tiny)
    a = matching.match_cascade(clients, registry, AS_OF).matches
    b = matching.match_cascade(clients.repartition(7), registry.repartition(3), AS_OF).matches
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
