"""Name candidate search against a brute-force pair loop."""

from __future__ import annotations

import random

import numpy as np

from firmlink.params import MatchParams
from firmlink.operators import blocking, set_search


def _bigrams(name: str) -> set[str]:
    import re
    import unicodedata

    folded = unicodedata.normalize("NFKD", name.strip().lower())
    folded = "".join(ch for ch in folded if not unicodedata.combining(ch))
    core = re.sub("[^a-z0-9]", "", folded)
    return {core[i:i + 2] for i in range(len(core) - 1)}


def _names(seed: int, n: int) -> list[str]:
    rnd = random.Random(seed)
    stems = ["atlas", "maroc", "sahara", "nord", "casa", "rif", "souss", "agadir", "oasis", "medina"]
    out = []
    for _ in range(n):
        words = rnd.sample(stems, rnd.randint(1, 3))
        name = " ".join(words)
        if rnd.random() < 0.3:
            name = name.replace(rnd.choice("aeiou"), rnd.choice("xyz"))
        out.append(name)
    # Odd rows: one-letter names, a single bigram, repeats, blanks and accents.
    return out + ["a", "ab", "ab", "  ", "Société", "societe", "ZZ"]


def _frames(spark, seed=1):
    c = _names(seed, 120)
    r = _names(seed + 1, 150)
    clients = spark.createDataFrame([(f"c{i}", n) for i, n in enumerate(c)], "numero_personne_host string, raison_sociale string")
    registry = spark.createDataFrame([(f"r{i}", n) for i, n in enumerate(r)], "bilid string, raison_sociale string")
    return c, r, clients, registry


def _brute(c, r, max_distance=0.5):
    out = set()
    for i, a in enumerate(c):
        ga = _bigrams(a)
        for j, b in enumerate(r):
            gb = _bigrams(b)
            if not ga or not gb:
                continue
            d = 1 - len(ga & gb) / len(ga | gb)
            if d < max_distance:
                out.add((f"c{i}", f"r{j}", round(d, 9)))
    return out


def test_exact_candidates_equal_brute_force(spark):
    c, r, clients, registry = _frames(spark)
    got = {
        (x.numero_personne_host, x.bilid, round(x.jaccardDist, 9))
        for x in blocking.name_candidates(clients, registry).collect()
    }
    assert got == _brute(c, r)


def test_exact_candidates_other_threshold(spark):
    c, r, clients, registry = _frames(spark, seed=5)
    got = {
        (x.numero_personne_host, x.bilid, round(x.jaccardDist, 9))
        for x in blocking.name_candidates(clients, registry, MatchParams(max_distance=0.7)).collect()
    }
    assert got == _brute(c, r, 0.7)


def test_lsh_candidates_are_true_pairs_with_high_recall(spark):
    c, r, clients, registry = _frames(spark, seed=3)
    truth = _brute(c, r)
    got = {
        (x.numero_personne_host, x.bilid, round(x.jaccardDist, 9))
        for x in blocking.name_candidates(clients, registry, MatchParams(search="minhash", seed=11)).collect()
    }
    assert got <= truth
    assert len(got) >= 0.85 * len(truth)


def test_top_k_keeps_nearest(spark):
    rows = [("c1", f"r{i}", "x", f"n{i}", i / 100) for i in range(15)]
    df = spark.createDataFrame(rows, "numero_personne_host string, bilid string, rs_client string, rs_registry string, jaccardDist double")
    kept = sorted(x.bilid for x in blocking.top_k_candidates(df, 10).collect())
    assert kept == sorted(f"r{i}" for i in range(10))


def test_nearest_equal_the_cut_of_all_candidates(spark, monkeypatch):
    # Companies dealt to several groups, of which each finds its own nearest.
    monkeypatch.setattr(set_search, "TASK_SETS", 40)
    _, _, clients, registry = _frames(spark, seed=9)
    every = blocking.top_k_candidates(blocking.name_candidates(clients, registry), 3)
    near = blocking.name_candidates(clients, registry, nearest=3)
    assert sorted(near.collect()) == sorted(every.collect())


def test_companies_with_one_name_take_part_up_to_the_number_wanted(spark, monkeypatch):
    clients = spark.createDataFrame([(f"c{i}", "atlas nord") for i in range(4)], "numero_personne_host string, raison_sociale string")
    registry = spark.createDataFrame([(f"r{i:02}", "atlas nord") for i in range(50)] + [("r99", "atlas norda")], "bilid string, raison_sociale string")
    taking_part = []

    def watched(sets_c, rows_r, *args):
        taking_part.append(rows_r.count())
        return set_search.nearest_rows(sets_c, rows_r, *args)

    monkeypatch.setattr(blocking, "nearest_rows", watched)
    near = blocking.name_candidates(clients, registry, nearest=3).collect()
    assert taking_part == [4]
    assert sorted((r.numero_personne_host, r.bilid) for r in near) == [(f"c{i}", f"r{j:02}") for i in range(4) for j in range(3)]


def test_search_lists_only_near_pairs(spark):
    # Every name shares bigrams with every other, but is near to itself alone.
    names = [f"societe {a}{b}{c}{d}{a}{c}{b}{d}" for a, b, c, d in zip("abcdefgh", "ijklmnop", "qrstuvwx", "yz012345")]
    keys = spark.createDataFrame([(n,) for n in names], "raison_sociale string").selectExpr("raison_sociale as id", "raison_sociale")
    sets = blocking.name_rows(keys, "id").select("skey")
    dealt = set_search._deal(sets, sets.selectExpr("skey", "1 as rows"), [])
    assert dealt.count() == 2 * len(names)
    assert {(r.skey_c, r.skey_r) for r in set_search.near_sets(sets, sets, 0.3).collect()} == {(r.skey, r.skey) for r in sets.collect()}


def test_few_sets_are_compared_one_by_one(monkeypatch):
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)]
    names = sorted({"".join(draw.sample(words, 2)) for _ in range(3000)})
    sets = [{n[i : i + 2] for i in range(len(n) - 1)} for n in names]
    keys = ["".join(sorted(s)) for s in sets]
    compared = []
    members = set_search.SetBlock._near_members

    def watched(self, grams, row, bunch, *args):
        compared.append(8 * len(row))
        return members(self, grams, row, bunch, *args)

    monkeypatch.setattr(set_search.SetBlock, "_near_members", watched)
    monkeypatch.setattr(set_search, "BUNCHES_AT_ONCE", 50)
    block, found = set_search.SetBlock(keys), set()
    grams, sizes = set_search.bigram_numbers(keys[:100])
    starts = sizes.cumsum() - sizes
    for some in set_search.alike(sizes):
        together = [grams[starts[i] : starts[i] + sizes[i]] for i in some]
        found |= {(int(some[r]), int(p), float(d)) for r, p, d in zip(*block.near(np.array(together), 0.5))}
    distances = {(i, j): 1.0 - len(a & b) / len(a | b) for i, a in enumerate(sets[:100]) for j, b in enumerate(sets)}
    assert found == {(i, j, d) for (i, j), d in distances.items() if d < 0.5}
    assert sum(compared) < 100 * len(sets) / 4


def test_rows_are_counted_per_client_set(spark):
    clients = spark.createDataFrame([("abbc",), ("xyyz",)], "skey string")
    companies = spark.createDataFrame([("abbc", 3), ("abbccd", 4), ("zz", 5)], "skey string, rows long")
    assert [tuple(r) for r in set_search.count_near_rows(clients, companies, 0.5).collect()] == [("abbc", 7)]


def test_few_copies_of_sets_are_sent():
    # A drawn part of the clients against all companies: no company set is sent twice.
    assert set_search.choose_groups(20_000, 4_000_000, 12) == (12, 1)
    # Found rows count too, and a task holds a bounded number of company sets.
    assert set_search.choose_groups(3_000_000, 4_000_000, 12, found=10) == (2, 6)
    assert set_search.choose_groups(0, 0, 12) == (1, 1)


def test_groups_on_both_sides_find_every_pair(spark, monkeypatch):
    c, r, clients, registry = _frames(spark)
    monkeypatch.setattr(set_search, "LEAST_CLIENTS", 20)
    monkeypatch.setattr(set_search, "LEAST_COMPANIES", 20)
    got = {(x.numero_personne_host, x.bilid, round(x.jaccardDist, 9)) for x in blocking.name_candidates(clients, registry).collect()}
    assert got == _brute(c, r)
