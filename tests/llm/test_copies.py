"""Exact and near copies, against plain Python over small rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from firmlink.llm import exact_dedup, simhash

SCHEMA = "doc_id long, text string, id string, recipe int, fingerprint string"


def _documents(spark, texts):
    # The last three columns clash with names the operators use inside.
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in texts], SCHEMA)


def _expected_copies(texts):
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    out = {}
    for text, members in groups.items():
        for _, i in members:
            out[i] = (min(members)[1], len(members), min(members)[1] == i, hashlib.sha256(text.encode()).hexdigest())
    return out


def test_exact_copies_match_plain_grouping(spark):
    rnd = random.Random(3)
    words = ["alpha", "bêta", "γ.", "delta!", "e", "語。", " "]
    long = " ".join(rnd.choice(words) for _ in range(5000))
    texts = [None, "", " \n\t", "a b", "ab ", "a\x0bb", "a b", "x" * 20000, "x" * 19999 + "\n" + "x", long, long.replace(" ", "\r\n"), long + "."]
    texts += [" ".join(rnd.choice(words[:2]) for _ in range(rnd.randint(0, 3))) for _ in range(60)]
    rows = list(enumerate(texts))
    got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.exact_duplicates(_documents(spark, rows)).collect()}
    assert got == _expected_copies(rows)


def test_one_row_of_equal_texts_stays_when_ids_are_null_or_repeated(spark):
    rows = [(None, "a b"), (5, "a b"), (4, "a b"), (4, "a b"), (None, "c"), (None, "c"), (None, "d"), (7, "e"), (7, "f")]
    got = exact_dedup.exact_duplicates(_documents(spark, rows)).collect()
    sizes = {hashlib.sha256(t.encode()).hexdigest(): (i, n) for t, i, n in [("ab", 4, 4), ("c", None, 2), ("d", None, 1), ("e", 7, 1), ("f", 7, 1)]}
    assert len(got) == len(rows) and all((r.keep_id, r.group_size) == sizes[r.text_sha256] for r in got)
    assert sorted(r.text_sha256 for r in got if r.kept) == sorted(sizes)
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_chunks_rebuild_the_text_and_survive_an_insertion(spark):
    rnd = random.Random(5)
    text = "".join(rnd.choice("abcdefgh.") for _ in range(30000))
    df = spark.createDataFrame([(text,), ("zz" + text,), ("",)], "t string").select(exact_dedup.chunks(F.col("t")).alias("c"))
    first, moved, empty = [r.c for r in df.collect()]
    assert "".join(first) == text and "".join(moved) == "zz" + text and empty == []
    assert max(map(len, first)) <= exact_dedup.MAX_CHUNK
    assert len(set(first) & set(moved)) > len(first) / 2


def test_shared_identifier_of_different_chunks_is_found(spark):
    rows = [(1, [(7, b"a"), (8, b"b")]), (2, [(7, b"c"), (8, b"b")])]
    df = spark.createDataFrame(rows, "doc long, recipe array<struct<id:long,proof:binary>>")
    assert [r.id for r in exact_dedup.ambiguous_identifiers(df).collect()] == [7]


def test_no_documents(spark):
    assert exact_dedup.exact_duplicates(_documents(spark, [])).count() == 0
    assert simhash.near_duplicates(_documents(spark, [])).count() == 0


def _plain_fingerprint(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("block", [1 << 20, 64])
def test_fingerprint_matches_its_definition(monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK_BYTES", block)
    rnd = random.Random(1)
    texts = [None, "", "  \n", "One", "one two three", "É É É É é", "a b c d e a b c d e", "w" * 500]
    texts += [" \t".join(rnd.choice(["Aa", "b", "ç", "dddd"]) for _ in range(rnd.randint(1, 300))) for _ in range(20)]
    for text in texts:
        given = None if text is None else text.encode()
        assert simhash.fingerprint(given, 4) == _plain_fingerprint(text, 4)


def _plain_components(prints, max_bits):
    root = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                a, b = root[i], root[j]
                root = [min(a, b) if r in (a, b) else r for r in root]
    return root


@pytest.mark.parametrize("cell_rows, blocks", [(4, 6), (1024, None), (1024, 7), (16, 8)])
def test_links_connect_what_brute_force_connects(spark, cell_rows, blocks):
    rnd = random.Random(11)
    prints = [rnd.getrandbits(64) for _ in range(30)]
    for _ in range(170):
        p = rnd.choice(prints)
        for b in rnd.sample(range(64), rnd.randint(1, 6)):
            p ^= 1 << b
        prints.append(p)
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = [(r.src, r.dst) for r in simhash.fingerprint_links(df, 4, cell_rows, blocks).collect()]
    at = {p: i for i, p in enumerate(signed)}
    root = list(range(len(prints)))
    for a, b in links:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 64
        x, y = root[at[a]], root[at[b]]
        root = [min(x, y) if r in (x, y) else r for r in root]
    assert root == _plain_components(prints, 4)


def test_blocks_grow_with_the_table():
    assert [simhash.block_count(n, 4) for n in (0, 10**6, 10**9, 10**11)] == [6, 6, 7, 8]


def test_near_duplicates_group_documents(spark):
    rnd = random.Random(2)
    base = [" ".join(rnd.choice("abcdefghij") * rnd.randint(1, 4) for _ in range(400)) for _ in range(5)]
    texts = [None, ""] + base + [b + " tail" for b in base] + [base[0]] * 20
    rows = [(i + 10, t) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in simhash.near_duplicates(_documents(spark, rows)).collect()}
    prints = [_plain_fingerprint(t, 4) for t in texts]
    assert [got[i].fingerprint & (1 << 64) - 1 for i, _ in rows] == prints
    assert [got[i].component_id - 10 for i, _ in rows] == _plain_components(prints, 4)
