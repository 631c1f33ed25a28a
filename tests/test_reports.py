"""Laws of the reports, estimates and fuzzy rounds on the smallest tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from firmlink.functions.text import clean_name, fold_accents
from firmlink.plans import queries as Q


def test_enrichment_coverage_is_monotone(spark, tiny):
    rows = Q.enrichment_coverage(spark, tiny).collect()
    clients = Q.standardize_clients(spark, tiny).count()
    assert sum(r.clients for r in rows) == clients
    for r in rows:
        assert r.by_name <= r.with_card <= r.with_page <= r.clients
        if r.search_type is None:
            assert r.with_page == r.with_card == r.by_name == 0


def test_fuzzy_rounds_laws(spark, tiny):
    rounds = Q.iterative_fuzzy_rounds(spark, tiny).collect()
    assert len({r.numero_personne_host for r in rounds}) == len(rounds)
    assert len({r.bilid for r in rounds}) == len(rounds)
    first = {(r.numero_personne_host, r.bilid) for r in rounds if r.round == 1}
    cascade = Q.match_datasets(spark, tiny).where(F.col("stage") == "fuzzy")
    assert first == {(r.numero_personne_host, r.bilid) for r in cascade.collect()}


def test_match_rate_counts(spark, tiny):
    run = Q.run_cascade(spark, tiny)
    rates = {r.stage: r for r in Q.reports.match_rate_by_stage(run.matches, run.clients, run.registry).collect()}
    m = run.matches.collect()
    for stage in ("ice", "rc", "fuzzy"):
        rows = [x for x in m if x.stage == stage]
        assert rates[stage].rows == len(rows)
        assert rates[stage].clients == len({x.numero_personne_host for x in rows})
    matched = {x.numero_personne_host for x in m}
    prepared = {x.numero_personne_host for x in run.clients.collect()} - {None}
    assert rates["none"].clients == len(prepared - matched)
