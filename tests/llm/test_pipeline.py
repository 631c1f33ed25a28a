"""The corpus pipeline on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from firmlink.sources.tables import read_table


def test_stages_keep_documents_and_pack_them(spark, tiny):
    docs = read_table(spark, tiny, "documents")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, kept, tiny)
        assert out.columns == docs.columns
        assert out.join(kept, "doc_id", "left_anti").count() == 0
        kept = out
    pieces = corpus_pipeline.run(spark, tiny)
    packed = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert packed == {r.doc_id for r in kept.select("doc_id").collect()}
    assert 0.5 * docs.count() < len(packed) < docs.count()
    assert pieces.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_copies_are_dropped_by_row(spark, tiny, stage):
    one, two, three, four = (" ".join(f"{w}{i}" for i in range(50)) for w in ("river", "stone", "valley", "window"))
    rows = [(1, one), (2, one), (2, two), (3, three), (3, three), (None, four), (None, four), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in stage(spark, docs, tiny).collect()]
    assert sorted(kept, key=lambda r: r[1]) == sorted([(1, one), (2, two), (3, three), (None, four)], key=lambda r: r[1])
