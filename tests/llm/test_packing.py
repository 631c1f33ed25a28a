"""Packing keeps every token once, fills its sequences and balances its steps."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from firmlink.llm.packing import PackingPlan, load_encoding, pack_documents, step_groups, token_ids
from firmlink.llm.queries import pack_sequences

SMALL = PackingPlan(tiers=(64, 32, 16), step_tokens=256, buffer_tokens=700)
SCHEMA = "doc_id long, text string, id string, ids int, start string"


def _texts():
    rnd = random.Random(8)
    odd = [None, "", " ", "\n\n  a", "<|endoftext|> b", "é" * 300, "x" * 5000, "don't  stop\t\tnow 12345 ,,,"]
    return odd + [" ".join(rnd.choice(["the", "Über", "42", "naïve,", "語"]) for _ in range(rnd.randint(1, 90))) for _ in range(120)]


def test_ids_equal_the_tokenizer_file():
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encoding = load_encoding(folder)
    for as_text in (False, True):
        tokenizer.encode_special_tokens = as_text
        for text in [*_texts(), "a<|endoftext|>b", "<|endoftext|><|endoftext|> "]:
            assert token_ids(text, encoding, not as_text).tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_every_token_is_packed_once_into_full_sequences(spark):
    texts = _texts()
    rows = [(i, t, "x", 1, "y") for i, t in enumerate(texts)] + [(None, "no id", "x", 1, "y")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3, "id", "ids").coalesce(1)
    pieces = pack_documents(df, plan=SMALL).collect()
    encoding = load_encoding(os.environ["TOKENIZER_DIR"])
    documents, sequences, steps = defaultdict(list), defaultdict(list), defaultdict(set)
    for p in pieces:
        assert p.length * 4 == len(p.ids) and p.length > 0
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
        steps[p.step_group].add((p.sequence_id, p.context))
    assert set(documents) == {*range(len(texts)), None}
    for i, parts in documents.items():
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in sorted(parts, key=lambda p: p.start)), "<u4")
        text = "no id" if i is None else texts[i]
        assert np.array_equal(ids, token_ids(text, encoding))
        assert {p.doc_tokens for p in parts} == {len(ids)}
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at == parts[0].context and at & (at - 1) == 0 and at <= 64
    short = [s for s in sequences.values() if s[0].context < 16]
    assert len(short) <= 4
    for members in steps.values():
        assert len({tier for _, tier in members}) == 1
        assert sum(tier for _, tier in members) <= 256


def test_step_groups_share_the_attention_work():
    from firmlink.llm.packing import Piece

    rnd = random.Random(1)
    sequences = []
    for _ in range(64):
        cut = rnd.randint(1, 63)
        sequences.append((64, [Piece(0, 0, np.zeros(cut)), Piece(1, 0, np.zeros(64 - cut))]))
    work = defaultdict(int)
    for (_, pieces), group in zip(sequences, step_groups(sequences, 64 * 8)):
        work[group] += sum(len(p.ids) ** 2 for p in pieces)
    assert len(work) == 8 and max(work.values()) < 1.1 * min(work.values())


def test_no_documents(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), plan=SMALL).count() == 0


def test_documents_of_one_row_group_are_packed_by_all_tasks(spark, tmp_path):
    spark.range(200).selectExpr("id as doc_id", "'a text' as text").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    packed = pack_sequences(spark, str(tmp_path)).withColumn("task", F.spark_partition_id())
    assert packed.select("task").distinct().count() > 1
    assert packed.select("doc_id").distinct().count() == 200
