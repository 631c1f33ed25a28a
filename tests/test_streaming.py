"""Streams fed in several files and restarts end equal to the batch queries."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from firmlink.operators import enrich, matching, prepare
from firmlink.plans import queries as Q
from firmlink.session import run_folder
from firmlink.streaming import upserts

AS_OF = "2025-01-15 00:00:00"


def _bag(df):
    return Counter(repr(tuple(r)) for r in df.collect())


def _split(src: str, dest: str, parts: int) -> list[str]:
    """Write the rows of one Parquet file as ``parts`` files, in order."""
    table = pq.read_table(src)
    os.makedirs(dest, exist_ok=True)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


@pytest.fixture()
def work(spark):
    return run_folder(spark, "stream-tests")


def test_latest_versions_stream_with_restart(spark, tiny, work):
    src = os.path.join(tiny, "personne_host.parquet")
    inbox = f"{work}/inbox"
    os.makedirs(inbox)
    staged = _split(src, f"{work}/parts", 5)
    schema = spark.read.parquet(src).schema
    for name in staged[:2]:
        os.link(name, os.path.join(inbox, os.path.basename(name)))
    upserts.latest_client_versions_stream(upserts.table_stream(spark, inbox, schema, 1), f"{work}/state", f"{work}/cp")
    for name in staged[2:]:
        os.link(name, os.path.join(inbox, os.path.basename(name)))
    table = upserts.latest_client_versions_stream(upserts.table_stream(spark, inbox, schema, 1), f"{work}/state", f"{work}/cp")
    assert _bag(table) == _bag(prepare.latest_client_versions(spark.read.parquet(src)))


def test_client_ice_stream_in_batches(spark, tiny, work):
    src = os.path.join(tiny, "identifiant_personne.parquet")
    _split(src, f"{work}/ids", 4)
    schema = spark.read.parquet(src).schema
    table = upserts.client_ice_stream(upserts.table_stream(spark, f"{work}/ids", schema, 1), f"{work}/state", f"{work}/cp")
    assert _bag(table) == _bag(prepare.one_ice_per_client(spark.read.parquet(src)))


def test_cards_stream_in_batches(spark, tiny, work):
    src = os.path.join(tiny, "directory_pages.parquet")
    _split(src, f"{work}/pages", 3)
    schema = spark.read.parquet(src).schema
    out = upserts.cards_stream(upserts.table_stream(spark, f"{work}/pages", schema, 1), f"{work}/cards", f"{work}/cp")
    assert _bag(spark.read.parquet(out)) == _bag(enrich.extract_cards(spark.read.parquet(src)))


def test_stream_matches_equal_exact_stages(spark, tiny, work):
    src = os.path.join(tiny, "personne_host.parquet")
    _split(src, f"{work}/clients", 3)
    ids = spark.read.parquet(f"{tiny}/identifiant_personne.parquet")
    clients, registry = Q._std(spark, tiny)
    job = upserts.StreamMatches(spark, f"{work}/m", ids, registry, AS_OF)
    job.run(upserts.table_stream(spark, f"{work}/clients", spark.read.parquet(src).schema, 1), f"{work}/cp")
    ice = matching.exact_match(clients, registry, "ice", AS_OF)
    c, r = matching.residue(clients, registry, ice)
    rc = matching.exact_match(c, r, "rc_and_ct", AS_OF)
    expected = matching.with_stage(ice, "ice").unionByName(matching.with_stage(rc, "rc"))
    assert _bag(job.matches()) == _bag(expected)


def test_stopped_batch_is_written_anew(spark, work):
    log = upserts.BatchLog(spark, f"{work}/log", spark.range(0).schema)
    log.write(spark.range(5), 0)
    # A stop in the middle of batch 1 leaves part of its rows.
    log.write(spark.range(5, 7), 1)
    log.write(spark.range(5, 10), 1)
    assert sorted(r.id for r in log.rows().collect()) == list(range(10))


@pytest.mark.parametrize("query", ["stream_latest_client_versions", "stream_client_ice", "stream_extract_cards"])
def test_streams_read_one_file_and_a_folder_of_files(spark, tiny, work, query):
    batch = {"stream_latest_client_versions": Q.latest_client_versions, "stream_client_ice": Q.one_ice_per_client, "stream_extract_cards": Q.extract_cards}
    expected = _bag(batch[query](spark, tiny))
    for name in ("personne_host", "identifiant_personne", "directory_pages"):
        _split(os.path.join(tiny, f"{name}.parquet"), f"{work}/{name}.parquet", 3)
    assert _bag(getattr(Q, query)(spark, tiny)) == expected
    assert _bag(getattr(Q, query)(spark, work)) == expected
