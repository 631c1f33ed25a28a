"""Phrase mining against plain counting over small rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from firmlink.llm import phrases


def _expected(rows, least, best):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        found = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in found.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= 80 * count[p[i:j]]}
        ranked = []
        for p in found.keys() - inside:
            score, k = min((2_000_000 * found[p] // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -found[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("rows_per_range", [3, 1_000_000])
def test_phrases_match_plain_counting(spark, monkeypatch, rows_per_range):
    monkeypatch.setattr(phrases, "RANGE_ROWS", rows_per_range)
    monkeypatch.setattr(phrases, "DRAWN_TEXTS", 1.0)
    monkeypatch.setattr(phrases, "DRAWN_EVERY", 1)
    rnd = random.Random(6)
    words = ["New", "york", "city", "a", "b\x00", "b", "b\x01", "é", "x,", "y\n", "ab"]
    rows = [(None, None), ("en", ""), ("en", " . ,"), ("fr", "one two three four five " * 12), (None, "New York City! " * 9)]
    rows += [(rnd.choice(["en", "fr", None]), " ".join(rnd.choice(words) for _ in range(rnd.randint(1, 60)))) for _ in range(120)]
    df = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "lang string, text string, phrase string, n int, range int").repartition(3)
    got = sorted(tuple(r) for r in phrases.mine_phrases(df, least=5, best=40).collect())
    assert got == _expected(rows, 5, 40)


def test_a_block_is_handed_over_in_small_parts(monkeypatch):
    text = pa.array([" ".join(f"w{i}" for i in range(50))])
    whole = [w for texts, _ in phrases._windows(text) for w in texts.to_pylist()]
    monkeypatch.setattr(phrases, "WINDOWS_AT_ONCE", 7)
    parts = [texts.to_pylist() for texts, _ in phrases._windows(text)]
    assert max(map(len, parts)) == 7
    assert [w for part in parts for w in part] == whole and len(whole) == 50


def test_ranges_follow_the_edges_across_parts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "WINDOWS_AT_ONCE", 3)
    docs = spark.createDataFrame([("en", "a. b. c. d. e. f. g. h"), ("fr", "a. z")], "lang string, text string")
    rows = phrases.count_windows(docs, {"en": ["b", "dd", "h", "x"], "fr": ["m"]}).collect()
    assert {(r["lang"], r["phrase"]): r["range"] for r in rows} == {
        **{("en", w): n for w, n in zip("abcdefgh", [0, 1, 1, 1, 2, 2, 2, 3])}, ("fr", "a"): 5, ("fr", "z"): 6,
    }


def test_scores_of_huge_counts_are_exact(spark):
    a, left, right = 4 * 10**17 + 1, 9 * 10**17 + 7, 8 * 10**17 + 3
    counts = spark.createDataFrame([("en", "a\x00b", a), ("en", "a", left), ("en", "b", right), ("en", "", right)], phrases.COUNTS)
    assert [tuple(r) for r in phrases.collocations(counts).collect()] == [("en", "a b", a, left, right, 2_000_000 * a // (left + right))]


def test_no_texts(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0
