"""Trained text models: held-out accuracy on made-up texts, brute force for the chains and lattices."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import sentencepiece

from firmlink.llm import encoding, language, quality, queries, toxicity
from firmlink.llm.merges import MergeRules
from firmlink.llm.pieces import load_pieces
from firmlink.sources.tables import read_table

SCHEMA = "doc_id long, text string, label int, lang string, score string, spans int"
WORDS = {
    "aa": "river stone valley window morning garden letter bridge".split(),
    "bb": "über straße fenster größe wörter schön mädchen gehen".split(),
}


@pytest.fixture(scope="module")
def pieces():
    return load_pieces()


def _table(spark, rows):
    return spark.createDataFrame([(i, t, y, v, "x", 1) for i, t, y, v in rows], SCHEMA)


def _corpus(bad, seed):
    """Sentences of either language; ``bad`` spoils those labelled 1."""
    rnd = random.Random(seed)
    rows = []
    for i in range(400):
        lang = rnd.choice("ab") * 2
        words = [rnd.choice(WORDS[lang]) for _ in range(rnd.randint(8, 60))]
        label = int(rnd.random() < 0.3)
        rows.append((i, ". ".join([" ".join(bad(rnd, words) if label else words), "end"]), label, lang))
    return rows


def _insult(rnd, words):
    # Two invented insults and an invented prefix stand for toxic words.
    at = rnd.randrange(len(words))
    return words[:at] + [rnd.choice(["zorgl", "blarghy", "qqxxy" + rnd.choice(words)])] + words[at:]


def test_toxic_documents_and_spans(spark):
    rows = _corpus(_insult, 1)
    train = _table(spark, rows[:250] + [(5000, None, 1, None), (5001, "x", None, None)])
    tagger = toxicity.train_tagger(train.selectExpr("doc_id id", "text"), train.selectExpr("doc_id id", "label"))
    held = _table(spark, rows[250:] + [(6000, None, 0, None), (6001, "", 0, None), (6002, "ZORGL, you ZORGL!", 1, None)])
    texts = {i: t for i, t, _, _ in rows} | {6002: "ZORGL, you ZORGL!"}
    truth = {r.doc_id: r.label for r in held.collect()}
    found = {r.doc_id: r for r in toxicity.tag_documents(held, tagger).collect()}
    assert set(found) == set(truth)
    assert sum((found[i].score >= 0.5) == (truth[i] == 1) for i in truth) >= 0.97 * len(truth)
    assert found[6000].spans == [] and found[6000].score == found[6001].score < 0.5
    assert [texts[6002][s.start : s.end] for s in found[6002].spans] == ["ZORGL", "ZORGL"]
    kept = {r.doc_id for r in toxicity.keep_clean(held, tagger).collect()}
    assert kept == {i for i in found if found[i].score < 0.5}


def test_copies_of_a_toxic_text_hide_no_other_toxic_word(spark):
    # The insults are made up for the test.
    rows = [(i, f"{WORDS['aa'][i % 8]} zorgl {WORDS['aa'][i % 7]}" if i < 4 else f"blarghy {WORDS['aa'][i % 8]} {i}", 1, None) for i in range(20)]
    rows += [(100 + i, " ".join(WORDS["aa"][i % 8 :]) + f" {i}", 0, None) for i in range(200)]
    rows += [(1000 + i, "blarghy bridge", 1, None) for i in range(1000)]
    train = _table(spark, rows)
    tagger = toxicity.train_tagger(train.selectExpr("doc_id id", "text"), train.selectExpr("doc_id id", "label"))
    assert {"zorgl$", "blarghy$"} <= set(tagger.weights)


def test_every_word_reaches_the_training_passages():
    # The insults are made up for the test.
    text = "Zorgl " + "river " * 50 + "blarghy. " + "stone " * 50 + "zorgl!"
    table = pd.DataFrame({"text": [text, "river " * 85], "label": [1, 0]})
    (found,) = toxicity._passages({"zorgl$": 0, "zorg": 1, "blarghy$": 2}, 40)([table])
    words = Counter()
    for passage, label, uses in found.itertuples(index=False):
        assert len(passage.split(" ")) <= 40
        words.update({(w, label): n * uses for w, n in Counter(passage.split(" ")).items()})
    assert words == {("0,1", 1): 2, ("2", 1): 1, ("-", 1): 100, ("-", 0): 85}


def test_nothing_to_learn_from(spark):
    empty = _table(spark, [])
    ids = empty.selectExpr("doc_id id", "label")
    assert toxicity.train_tagger(empty.selectExpr("doc_id id", "text"), ids) is None
    assert quality.train_ranker(empty.selectExpr("doc_id id", "text"), ids) is None
    one = _table(spark, [(1, "a b", 1, None)])
    assert [r.score for r in toxicity.tag_documents(one, None).collect()] == [0.0]
    assert [r.score for r in quality.score_documents(one, None).collect()] == [0.5]
    assert [tuple(r) for r in language.identify_documents(one, language.learn_languages(empty.select("text", "lang"))).collect()] == [(1, "und", 0.0)]


def test_chain_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    lengths = np.array([1, 4, 3])
    evidence, moves = rng.normal(size=8), rng.normal(size=(2, 2))
    got, at = toxicity.marginals(evidence, lengths, moves), 0
    for n in lengths:
        total, ones = 0.0, np.zeros(n)
        for labels in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(evidence[at : at + n] @ labels + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
            total, ones = total + weight, ones + weight * np.array(labels)
        assert np.allclose(got[at : at + n], ones / total)
        at += n


def _shout(rnd, words):
    return [w.upper() + "!!" for w in words] if rnd.random() < 0.5 else [words[0]] * len(words)


def test_quality_learns_from_every_labelled_document(spark):
    rows = [(i, int(i % 5 > 0), [float(1 << i)]) for i in range(20)]
    measured = spark.createDataFrame(rows, "id long, label int, measured array<double>")
    used = set()
    for difference, label in quality.opposed_pairs(measured, {0: 4, 1: 16}, rounds=2).collect():
        good, poor = next((a, b) for a in range(20) for b in range(20) if a != b and abs(difference[0]) == abs((1 << a) - (1 << b)) and a % 5 and b % 5 == 0)
        assert difference[0] == ((1 << good) - (1 << poor)) * (1 if label else -1)
        used |= {good, poor}
    assert used == set(range(20))


def test_quality_ranks_held_out_documents(spark):
    rows = [(i, t, 1 - y, v) for i, t, y, v in _corpus(_shout, 2)]
    train = _table(spark, rows[:250])
    ranker = quality.train_ranker(train.selectExpr("doc_id id", "text"), train.selectExpr("doc_id id", "label"))
    held = _table(spark, rows[250:] + [(7000, None, 0, None), (7001, "", 0, None)])
    found = {r.doc_id: r.score for r in quality.score_documents(held, ranker).collect()}
    assert found[7000] == found[7001] and all(0 <= s <= 1 for s in found.values())
    assert sum((found[i] >= 0.5) == (y == 1) for i, _, y, _ in rows[250:]) >= 0.95 * 150


def test_languages_of_held_out_documents(spark):
    rows = _corpus(_insult, 3)
    known = language.learn_languages(_table(spark, rows[:200] + [(1, None, 0, "aa"), (2, "x", 0, None)]).select("text", "lang"))
    assert known.names == ["aa", "bb"]
    held = _table(spark, rows[200:] + [(8000, None, 0, None), (8001, "12 + 3½", 0, None), (8002, "語", 0, None)])
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_documents(held, known).collect()}
    assert sum(found[i][0] == v for i, _, _, v in rows[200:]) >= 0.99 * 200
    assert found[8000] == found[8001] == ("und", 0.0) and found[8002][0] in ("aa", "bb")


def test_long_runs_of_letters_are_learned_from(spark):
    run = "".join(random.Random(4).choices("語文字学習", k=250))
    docs = _table(spark, [(1, run, 0, "cc"), (2, "river stone", 0, "aa")]).select("text", "lang")
    counted = language.count_words(docs).where("lang = 'cc'").collect()
    assert sorted(r.word for r in counted) == sorted([run[:100], run[100:200], run[200:]])
    assert language.learn_languages(docs).names == ["aa", "cc"]


def test_frequent_words_are_limited_per_language(spark):
    rows = [("aa", f"w{i}", 1 + i // 10) for i in range(100)] + [("bb", "only", 3)]
    got = language.frequent_words(spark.createDataFrame(rows, "lang string, word string, uses long"), 25).collect()
    counts = sorted(r.uses for r in got if r.lang == "aa")
    assert counts[-20:] == [9] * 10 + [10] * 10 and set(counts[:-20]) <= {8} and 20 <= len(counts) < 30
    assert [r.word for r in got if r.lang == "bb"] == ["only"]


def _segmentations(unit, pieces, usable):
    if not unit:
        yield []
    for n in range(1, len(unit) + 1):
        if unit[:n] in usable:
            for rest in _segmentations(unit[n:], pieces, usable):
                yield [usable[unit[:n]], *rest]


def test_lattices_cover_every_segmentation(pieces):
    usable = {b: i for i, b in enumerate(pieces.bytes) if b}
    rng = np.random.default_rng(5)
    chances = np.log(rng.dirichlet(np.ones(len(pieces.cost)), size=2)).T
    words = ["the", "stones", "ab", "éa", "x", "mmmm"]
    got = language.word_chances(words, pieces, chances)
    for word, given in zip(words, got):
        paths = list(_segmentations(b" " + word.encode(), pieces, usable))
        assert np.allclose(given, np.logaddexp.reduce([chances[p].sum(axis=0) for p in paths]))
        assert pieces.shortest_paths([b" " + word.encode()])[0].tolist() in paths


def test_texts_survive_encoding(spark, pieces):
    rnd = random.Random(4)
    texts = [None, "", " ", "▁ <s> \x00", "a" * 3000, "no\r\nlines  \t", "語" * 500, "🙂 é"] + ["".join(rnd.choice("ab ▁é語\n.") for _ in range(rnd.randint(1, 80))) for _ in range(50)]
    encoded = encoding.encode_documents(_table(spark, [(i, t, 0, None) for i, t in enumerate(texts)]))
    back = {r.doc_id: r.text for r in encoding.decode_documents(encoded).collect()}
    assert back == {i: t or "" for i, t in enumerate(texts)}


def test_query_returns_ids_and_what_they_decode_to(spark, tiny):
    found = queries.encode_pieces(spark, tiny)
    texts = read_table(spark, tiny, "documents").selectExpr("doc_id", "sha2(coalesce(text, ''), 256) decoded_sha256")
    assert found.columns == ["doc_id", "ids", "decoded_sha256"] and found.count() == texts.count()
    assert found.select("doc_id", "decoded_sha256").exceptAll(texts).count() == 0


def test_ids_are_those_of_the_vocabulary(spark, tiny, pieces):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rnd = random.Random(8)
    texts = [r.text for r in read_table(spark, tiny, "documents").select("text").collect() if r.text]
    # Invented words: few characters, so that many joins compete.
    texts += ["".join(rnd.choice(letters) for _ in range(rnd.randint(1, 60))) for letters in ("ab", "aelthin  ", "=-. ", "é語\nan ", "0123 ") for _ in range(400)]
    texts += ["a" * 3000, "   x    y  ", " " * 700, "-" * 999]
    assert [ids.tolist() for ids in encoding.encode_texts(texts, pieces)] == library.encode(texts)


def test_neighbours_are_those_that_joining_step_by_step_leaves():
    rnd = random.Random(2)
    for _ in range(20):
        texts = ["a", "b", "c"]

        def join(text):
            parts = list(text)
            while len(parts) > 1:
                best, at = min((texts.index(x + y) if x + y in texts else 99, i) for i, (x, y) in enumerate(zip(parts, parts[1:])))
                if best == 99:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            return parts

        while len(texts) < 30:  # as such vocabularies are learned: a new piece joins neighbours of an encoded text
            parts = join(rnd.choices("abc", k=30))
            at = rnd.randrange(len(parts) - 1)
            texts.append(parts[at] + parts[at + 1])

        rules = MergeRules(texts, -np.arange(len(texts)))
        assert rules.whole.tolist() == [join(t) == [t] for t in texts]
        whole = np.flatnonzero(rules.whole)
        left, right = (side.ravel() for side in np.meshgrid(whole, whole))
        expected = [join(texts[x] + texts[y]) == [texts[x], texts[y]] for x, y in zip(left, right)]
        for _ in range(2):  # the second time from kept answers
            assert rules.neighbours(left, right).tolist() == expected
