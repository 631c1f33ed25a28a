"""Column functions for keys and names, on small hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from firmlink.functions import text as tx
from firmlink.functions.minhash import minhash_signature, signature_agreement
from firmlink.operators.prepare import usable_name_filter
from firmlink.session import busy_tasks


def one(spark, expr, *values, schema="v string"):
    rows = spark.createDataFrame([tuple(v) if isinstance(v, tuple) else (v,) for v in values], schema)
    return [r[0] for r in rows.select(expr).collect()]


def test_normalize_key_removes_all_whitespace_and_lowercases(spark):
    got = one(spark, tx.normalize_key("v"), " 0012 34\t", "AB-12", None, "")
    assert got == ["001234", "ab-12", None, ""]


def test_usable_key(spark):
    got = one(spark, tx.is_usable_key(tx.normalize_key("v")), "000000000000000", "null", "NULL", "", None, "0", "0012")
    assert got == [False, False, False, False, False, False, True]


def test_composite_key_trims_spaces_only(spark):
    rows = spark.createDataFrame([(" 123 ", "05"), ("12\t", "3"), (None, "1"), ("AB", None)], "n string, c string")
    got = [r[0] for r in rows.select(tx.composite_key("n", "c")).collect()]
    assert got == ["12305", "12\t3", None, None]


def test_fold_accents_and_clean_name(spark):
    got = one(spark, tx.fold_accents("v"), "  Société Générale ", "ÉTOILE")
    assert got == ["societe generale", "etoile"]
    cleaned = one(spark, tx.clean_name(tx.fold_accents("v")), "The Best of Maroc S.A.", "a an the")
    assert cleaned == ["bestmarocsa", ""]


def test_name_bigrams(spark):
    assert one(spark, tx.name_bigrams("v"), "abab", "a", "") == [["ab", "ba"], [], []]


def test_jaccard_and_edit_similarity(spark):
    rows = spark.createDataFrame([(["ab", "bc"], ["bc", "cd"])], "a array<string>, b array<string>")
    assert rows.select(tx.jaccard_distance("a", "b")).first()[0] == pytest.approx(1 - 1 / 3)
    pairs = spark.createDataFrame([("kitten", "sitting"), ("", "x"), (None, "x"), ("x", ""), (None, None), ("", ""), ("é", "é")], "a string, b string")
    got = [r[0] for r in pairs.select(tx.edit_similarity("a", "b")).collect()]
    assert got[0] == pytest.approx(1 - 3 / 7)
    assert got[1:] == [0.0, 0.0, 0.0, 0.0, 0.0, 1.0]


def test_client_time_forms(spark):
    got = one(spark, tx.parse_client_time("v"), "2020-01-02 03:04:05", "2020-01-02", "02/01/2020 03:04", "junk", None)
    assert [str(g) if g else None for g in got] == [
        "2020-01-02 03:04:05", "2020-01-02 00:00:00", "2020-01-02 03:04:00", None, None,
    ]


def test_minhash_agreement_estimates_jaccard(spark):
    a = [f"g{i}" for i in range(60)]
    b = a[:40] + [f"h{i}" for i in range(20)]  # Jaccard 40 / 80 = 0.5
    rows = spark.createDataFrame([(a, b)], "a array<string>, b array<string>")
    sig = rows.select(
        minhash_signature(F.col("a"), 256, 3).alias("sa"), minhash_signature(F.col("b"), 256, 3).alias("sb")
    )
    est = sig.select(signature_agreement("sa", "sb")).first()[0]
    assert abs(est - 0.5) < 0.1
    same = rows.select(minhash_signature(F.col("a"), 16, 3), minhash_signature(F.reverse(F.col("a")), 16, 3)).first()
    assert same[0] == same[1]


def test_name_ratio_counts_common_blocks():
    from firmlink.operators.enrich import name_ratio
    # Twice the characters in common blocks over both lengths.
    assert name_ratio("Atlas SARL", "atlas sarl") == 1.0
    assert name_ratio("abc", "xyz") == 0.0
    assert name_ratio("abcd", "bcde") == pytest.approx(2 * 3 / 8)
    assert name_ratio("Maroc Bois", "maroc") == pytest.approx(2 * 5 / 15)


def test_an_expression_read_often_is_computed_once(spark):
    pair = spark.range(20).select(tx.computed_once(F.rand(), lambda x: F.array(x, x)).alias("p")).collect()
    assert all(r.p[0] == r.p[1] for r in pair)


def test_names_are_cleaned_once_for_all_their_hashes(spark):
    names = spark.createDataFrame([("Atlas Nord",)], "name string")
    signed = names.select(minhash_signature(tx.name_features("name"), 48).alias("s"))
    plan = signed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("translate(") == 1


def test_name_filter_is_dealt_to_all_tasks(spark):
    rows = spark.createDataFrame([(str(i), "atlas") for i in range(50)], "id string, raison_sociale string").coalesce(1)
    assert usable_name_filter(rows, "id").rdd.getNumPartitions() == busy_tasks(spark)
