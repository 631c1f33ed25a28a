"""Hand-made rows with expected values for filters, selections, reports and sinks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from firmlink.operators import blocking, enrich, matching, prepare, reports
from firmlink.plans import jobs
from firmlink.plans import queries as Q
from firmlink.plans.jobs import Sources
from firmlink.session import run_database
from firmlink.sources import tables
from firmlink.sources.tables import MATCH_COLUMNS

AS_OF = "2025-01-15 00:00:00"
STANDARD = "string, raison_sociale string, sigle string, rc_and_ct string, ice string"
CLIENT = f"numero_personne_host {STANDARD}"
COMPANY = f"bilid {STANDARD}"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _matches(spark, rows):
    """(client, bilid, stage) and optional column values."""
    given = spark.createDataFrame([(c, b, s) for c, b, s, *_ in rows], "numero_personne_host string, bilid string, stage string")
    extra = {k for *_, values in (r for r in rows if len(r) > 3) for k in values}
    for name in extra:
        pairs = {(r[0], r[1]): r[3].get(name) for r in rows if len(r) > 3}
        value = F.lit(None).cast("string")
        for (c, b), v in pairs.items():
            value = F.when((F.col("numero_personne_host") == c) & (F.col("bilid") == b), F.lit(v)).otherwise(value)
        given = given.withColumn(name, value)
    return given


def test_filters_keep_only_usable_rows(spark):
    clients = spark.createDataFrame(
        [("1", "atlas", None, None, None), ("2", None, None, None, None), ("3", "the", None, None, None), ("4", "é!", None, None, None), ("5", "client a reprendre", None, None, None)],
        CLIENT,
    )
    assert _rows(prepare.usable_name_filter(clients, "numero_personne_host")) == [("1", "atlas"), ("5", "client a reprendre")]
    assert {r[0] for r in prepare.placeholder_name_filter(clients, ("a reprendre",)).collect()} == {"1", "3", "4"}


def test_inputs_are_validated(spark):
    clients = spark.createDataFrame([("1", "a", "", "", ""), ("1", "b", "", "", ""), (None, "c", "", "", "")], CLIENT)
    companies = spark.createDataFrame([("9", "a", "", "", "")], COMPANY)
    assert _rows(prepare.validate_inputs(clients, companies)) == [("client", 3, 1, 1), ("registry", 1, 0, 0)]
    with pytest.raises(ValueError, match="ice"):
        prepare.validate_inputs(clients.drop("ice"), companies)


def test_one_row_per_key_takes_the_first_of_tied_rows(spark):
    rows = spark.createDataFrame([("1", 5, None), ("1", 5, "b"), ("1", 5, "a"), ("1", 4, "0"), ("2", 1, None)], "k string, t int, v string")
    assert _rows(prepare.latest_per_key(rows, "k", "t", ["k", "v"], one_row=True)) == [("1", "a"), ("2", None)]
    assert prepare.latest_per_key(rows, "k", "t", ["k", "v"]).count() == 4


def test_unambiguous_keys_and_names(spark):
    raw = spark.createDataFrame([("1", "Atlas ", None, None, "12", "34", "2020-01-01", "3"), ("2", "", " ", None, "123", "", "2020-01-01", "3"), ("3", "A", "B", None, "123", "4", "2020-01-01", "3")], tables.CLIENTS_SCHEMA)
    got = prepare.standardize_clients(raw, spark.createDataFrame([], tables.IDENTIFIERS_SCHEMA), unique=True)
    assert _rows(got.select("numero_personne_host", "raison_sociale", "rc_and_ct")) == [("1", "atlas", "12/34"), ("2", None, None), ("3", "a b", "123/4")]


def test_best_candidate_per_client_and_company(spark):
    names = [c for c in MATCH_COLUMNS if c != "match_time"]

    def scored(client, bilid, score, distance, name="x"):
        values = dict.fromkeys(names, "") | {"numero_personne_host": client, "bilid": bilid, "score": score, "jaccardDist": distance, "rs_registry": name}
        return tuple(values[n] for n in names)

    schema = ", ".join(f"{n} {'double' if n in ('score', 'jaccardDist') else 'string'}" for n in names)
    rows = [
        scored("1", "30", 0.5, 0.1), scored("1", "20", 0.7, 0.4), scored("1", "10", 0.7, 0.3, "b"), scored("1", "10", 0.7, 0.3, "a"), scored("1", "11", 0.7, 0.3),
        scored("2", "10", 0.9, 0.2), scored("3", "40", 0.2, 0.2), scored("0", "40", 0.2, 0.3),
    ]
    best = matching.best_per_client(spark.createDataFrame(rows, schema))
    assert _rows(best.select("numero_personne_host", "bilid", "rs_registry")) == [("0", "40", "x"), ("1", "10", "a"), ("2", "10", "x"), ("3", "40", "x")]
    chosen = matching.one_to_one(best, AS_OF)
    assert _rows(chosen.select("numero_personne_host", "bilid")) == [("0", "40"), ("2", "10")]
    lost = reports.fuzzy_rivals_report(best, chosen)
    assert _rows(lost) == [("1", "10", 0.7, "2", 0.9), ("3", "40", 0.2, "0", 0.2)]


def test_nearest_candidates_equal_ranking_all_pairs(spark):
    names = ["atlas bois", "atlas bois", "atlas boi", "atlas", "atlas boiserie", "atlas bos", None]
    clients = spark.createDataFrame([(str(i % 5), n) for i, n in enumerate(names)], "numero_personne_host string, raison_sociale string")
    companies = spark.createDataFrame([(str(90 - i), n) for i, n in enumerate(names * 2)], "bilid string, raison_sociale string")
    everything = blocking.name_candidates(clients, companies)
    for k in (1, 3, 10):
        expected = {}
        for r in everything.collect():
            expected.setdefault(r.numero_personne_host, []).append((r.jaccardDist, r.bilid, r.rs_registry, r.rs_client))
        expected = sorted((c, *row) for c, rows in expected.items() for row in sorted(rows)[:k])
        got = blocking.name_candidates(clients, companies, nearest=k).select("numero_personne_host", "jaccardDist", "bilid", "rs_registry", "rs_client")
        assert sorted(tuple(r) for r in got.collect()) == expected


def test_lookups_prefer_identifier_then_register_then_name(spark):
    clients = spark.createDataFrame([("1", "n", None, "r", "i"), ("2", "n", None, "r", ""), ("3", "n", None, None, None), ("4", "", None, "", None)], CLIENT)
    assert _rows(enrich.lookup_keys(clients)) == [("1", "ice", "i"), ("2", "rc", "r"), ("3", "name", "n"), ("4", None, None)]
    pages = spark.createDataFrame([("ice", "i", "p1"), ("ice", "i", "p2"), ("rc", "other", "p3")], tables.PAGES_SCHEMA)
    assert _rows(enrich.resolve_lookups(enrich.lookup_keys(clients), pages)) == [("ice", "i", "p2"), ("name", "n", None), ("rc", "r", None)]


def test_picked_cards_equal_the_picks_of_all_cards(spark, tiny):
    clients, keys, pages = Q._lookups(spark, tiny)
    columns = ["search_type", "query", "position", "pick"]
    assert _rows(enrich.picked_cards(keys, pages).select(*columns)) == _rows(Q.pick_card(spark, tiny).select(*columns))
    merged = enrich.enrich_clients(clients, pages)
    assert merged.count() == clients.count()
    assert merged._jdf.queryExecution().executedPlan().toString().count("MapInPandas") == 1


def test_reports_on_matches(spark):
    matches = _matches(spark, [
        ("1", "9", "ice"), ("1", "8", "ice"), ("2", "9", "ice"), ("3", "7", "rc", {"ice_client": "001", "ice_registry": "002"}),
        ("4", "6", "rc", {"ice_client": "0 01", "ice_registry": "001"}), ("5", "5", "rc", {"ice_client": "000", "ice_registry": "002"}),
    ])
    assert _rows(reports.many_to_many_exact_matches(matches)) == [("ice", "client", "1", 2), ("ice", "registry", "9", 2)]
    assert _rows(reports.ice_conflicts_in_rc_matches(matches)) == [("3", "7", "001", "002")]
    clients = spark.createDataFrame([(str(i), f"Le Café {i}", None, None, None) for i in range(1, 8)] + [(None, None, None, None, None)], CLIENT)
    candidates = spark.createDataFrame([("6", "2", 0.5), ("6", "1", 0.5), ("6", "3", 0.4), ("1", "3", 0.9)], "numero_personne_host string, bilid string, score double")
    assert _rows(reports.unmatched_clients_report(clients, matches, candidates)) == [("6", 3, "1", 0.5), ("7", 0, None, None)]
    words = reports.name_token_frequency(clients, spark.createDataFrame([("1", "the café", None, None, None)], COMPANY), k=3)
    assert _rows(words) == [(1, "cafe", 8, False), (2, "le", 7, False), (3, "1", 1, False)]
    plain = _matches(spark, [("1", "9", "rc"), ("2", "9", "ice"), ("8", "1", "fuzzy")])
    gain = {tuple(r) for r in reports.enriched_match_gain(matches, plain).collect()}
    assert gain == {("1", "ice", "rc"), ("3", "rc", None), ("4", "rc", None), ("5", "rc", None), ("8", None, "fuzzy")}


def test_catalog_clients_are_companies(spark):
    table = f"{run_database(spark, 'small')}.clients"
    spark.createDataFrame([("1", "3"), ("2", "1"), ("3", None), ("4", " 3")], "id string, categ string").write.saveAsTable(table)
    assert _rows(tables.catalog_scan_companies(spark, table)) == [("1", "3")]


def test_preparation_leaves_out_placeholder_names(spark, tiny):
    src = Sources.load(spark, tiny)
    everyone, _ = jobs.prepared_frames(src, jobs.Preparation(enrich=False))
    kept, _ = jobs.prepared_frames(src, jobs.Preparation(enrich=False, placeholders=("client de passage",)))
    named = everyone.where("raison_sociale is not null and not contains(raison_sociale, 'client de passage')")
    assert 0 < kept.count() == named.count() < everyone.count()
