"""Shards by extendible hashing: full coverage, the byte limit, and no needless split."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

from pyspark.sql import functions as F

from firmlink.llm import queries
from firmlink.llm.sharding import assign_shards, build_directory, write_shards
from firmlink.session import run_folder, scratch_root
from firmlink.sources.tables import read_table

SCHEMA = "doc_id long, text string, hash string, bytes string, shard int"


def _rows(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts], SCHEMA)


def test_shards_fit_the_limit_and_split_only_when_needed(spark):
    rnd = random.Random(6)
    texts = [(i, "é" * rnd.randint(0, 60)) for i in range(500)] + [(1000, None), (1001, ""), (1002, "x" * 5000), (None, "a"), (None, "b" * 50)]
    texts += [(2000, "same " * 100)] * 5  # equal rows cannot be told apart
    got = assign_shards(_rows(spark, texts), 1000, ["doc_id"]).collect()
    assert len(got) == len(texts)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r)
        assert len(r.shard) == r.depth
    size = {s: sum(r.bytes for r in members) for s, members in shards.items()}
    assert sum(size.values()) == sum(len((t or "").encode()) for _, t in texts)
    for s, members in shards.items():
        assert members[0].shard_bytes == size[s]
        assert size[s] <= 1000 or len({(r.doc_id, r.bytes) for r in members}) == 1
        assert not any(other != s and other.startswith(s) for other in shards)
        if s:  # the bucket it was split from was too large
            assert sum(n for other, n in size.items() if other.startswith(s[:-1])) > 1000


def test_one_shard_and_no_rows(spark):
    assert {(r.shard, r.depth) for r in assign_shards(_rows(spark, [(1, "a"), (2, None)]), 1000, ["doc_id"]).collect()} == {("", 0)}
    assert assign_shards(_rows(spark, []), 1000, ["doc_id"]).count() == 0


def test_written_shards_hold_every_row(spark, tmp_path):
    rows = _rows(spark, [(i, "word " * (i % 40)) for i in range(300)] + [(None, "no id")])
    write_shards(rows, str(tmp_path / "out"), 2000, ["doc_id"])
    back = spark.read.parquet(str(tmp_path / "out"))
    assert back.select("row.*").exceptAll(rows).count() == 0 and back.count() == 301
    assert back.groupBy("shard").agg(F.sum(F.octet_length("row.text")).alias("n")).where("n > 2000").count() == 0


def test_documents_are_written_to_their_shards(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    found = queries.shard_documents(spark, tiny)
    (folder,) = Path(scratch_root(spark), "sharded").iterdir()
    back = spark.read.parquet(str(folder)).select("row.*")
    assert back.count() == docs.count() and back.exceptAll(docs).count() == 0
    assert found.exceptAll(assign_shards(docs, 64 << 20, ["doc_id"])).count() == 0 and found.count() == docs.count()


def test_a_text_over_the_limit_splits_only_its_own_bucket(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("hash"), F.when(F.col("id") == 77, 200_000).otherwise(50).cast("long").alias("bytes"))
    directory, _ = build_directory(rows, 100_000, run_folder(spark, "shards"))
    found = directory.select("entry", F.explode("buckets").alias("b")).select("entry", "b.*").collect()
    assert sum({r.shard: r.shard_bytes for r in found}.values()) == 200_000 + 19_999 * 50
    assert [r.shard_bytes for r in found if r.shard_bytes > 100_000] == [200_000]
    assert len(found) < 60
