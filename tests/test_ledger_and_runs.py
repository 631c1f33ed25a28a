"""Ledger upsert rules, history maintenance and restart safety of a run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from firmlink.plans import queries as Q
from firmlink.plans.jobs import Sources, backfill_runs, incremental_run
from firmlink.session import run_folder

AS_OF = "2025-01-15 00:00:00"
LEDGER_SCHEMA = "numero_personne_host bigint, bilid bigint, attempts_count int, similarity_score double, last_attempt_date timestamp"


def _state(spark, t):
    def rows(name):
        return sorted(repr(tuple(r)) for r in spark.table(name).collect())
    return rows(t.history), rows(t.ledger)


def test_restarted_run_equals_one_run(spark, tiny):
    src = Sources.load(spark, tiny)
    once = Q._run_tables(spark, tiny)
    incremental_run(spark, src, once, AS_OF, run_folder(spark, "once"))
    expected = _state(spark, once)

    for stop in ("staged", "history"):
        t = Q._run_tables(spark, tiny)
        work = run_folder(spark, "restart")
        incremental_run(spark, src, t, AS_OF, work, stop_after=stop)
        incremental_run(spark, src, t, AS_OF, work)
        assert _state(spark, t) == expected
        incremental_run(spark, src, t, AS_OF, work)  # after completion: no change
        assert _state(spark, t) == expected


def test_run_never_rematches_settled_records(spark, tiny):
    t = Q._run_tables(spark, tiny)
    old = spark.table(t.history).select("numero_personne_host", "bilid").collect()
    new = incremental_run(spark, Sources.load(spark, tiny), t, AS_OF, run_folder(spark, "settled")).collect()
    settled_c = {r.numero_personne_host for r in old}
    settled_b = {r.bilid for r in old}
    assert not any(r.numero_personne_host in settled_c or r.bilid in settled_b for r in new)
    hist = spark.table(t.history).count()
    assert hist == len(old) + len(new)


def test_missed_runs_use_the_data_of_their_time(spark, tiny):
    src = Sources.load(spark, tiny)
    later = src.clients.withColumns({"time": F.lit("2024-12-01 00:00:00"), "raisoc1_nom": F.lit("written later")})
    undated = src.clients.withColumns({"time": F.lit("soon"), "raisoc1_nom": F.lit("written later")})
    src.clients = src.clients.unionByName(later).unionByName(undated)
    tables = Q._run_tables(spark, tiny, "2024-10-01 00:00:00+00:00")
    before = spark.table(tables.history).select("numero_personne_host", "bilid").collect()
    new = backfill_runs(spark, src, tables, ("2024-11", "2024-10"), run_folder(spark, "backfill")).collect()
    ends = [dt.datetime(2024, 10, 31, 23, 59, 59, tzinfo=dt.timezone.utc), dt.datetime(2024, 11, 30, 23, 59, 59, tzinfo=dt.timezone.utc)]
    assert new and {r.match_time.timestamp() for r in new} <= {e.timestamp() for e in ends}
    assert not [r for r in new if "written later" in (r.rs_client or "")]
    for column in ("numero_personne_host", "bilid"):
        groups = [{r[column] for r in before}, *[{r[column] for r in new if r.match_time.timestamp() == e.timestamp()} for e in ends]]
        assert sum(map(len, groups)) == len(set().union(*groups))
    assert spark.table(tables.history).count() == len(before) + len(new)
