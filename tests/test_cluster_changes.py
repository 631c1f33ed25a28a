"""Clusters kept up to date batch by batch against a full search after each."""

from __future__ import annotations

import datetime as dt
import random

from firmlink.operators import clusters
from firmlink.session import run_folder


def _full_search(edges: set[tuple[str, str]]) -> dict[str, str]:
    label = {n: n for e in edges for n in e}
    while True:
        before = dict(label)
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_changes_after_every_batch(spark):
    rng = random.Random(11)
    batches = [[(f"c:{rng.randint(0, 30)}", f"r:{rng.randint(0, 30)}") for _ in range(n)] for n in (12, 1, 9, 15)]
    batches.insert(2, batches[0] + [(None, "r:1"), ("c:1", None)])  # repeated links and missing ends change nothing
    named = [(str(i), spark.createDataFrame(b, "src string, dst string")) for i, b in enumerate(batches)]
    changes = clusters.follow_clusters(named, run_folder(spark, "changes")).collect()
    links, label = set(), {}
    for i, batch in enumerate(batches):
        links |= {e for e in batch if None not in e}
        now = _full_search(links)
        expected = {(n, c, label.get(n)) for n, c in now.items() if label.get(n) != c}
        rows = [(r.node, r.cluster, r.old_cluster) for r in changes if r.batch == str(i)]
        assert len(rows) == len(set(rows)) and set(rows) == expected
        label = now


def test_months_are_batches_in_order(spark):
    schema = "numero_personne_host string, bilid string, match_time timestamp"
    utc = dt.timezone.utc
    old = spark.createDataFrame([("2", "a", dt.datetime(2024, 2, 1, tzinfo=utc)), ("1", "a", dt.datetime(2024, 1, 31, 23, 59, tzinfo=utc)), ("9", "z", None)], schema)
    new = spark.createDataFrame([("3", "b", None)], schema)
    batches = [(name, sorted(map(tuple, edges.collect()))) for name, edges in clusters.links_by_month(old, new)]
    assert batches == [("2024-01", [("c:1", "r:a")]), ("2024-02", [("c:2", "r:a")]), ("new", [("c:3", "r:b"), ("c:9", "r:z")])]
