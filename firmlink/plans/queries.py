"""Query entry points: each takes a session and the folder holding the
source tables and returns a DataFrame.

Jobs that write (prepared tables, matches, CSV, catalog tables) write into a
fresh folder under the session's checkpoint folder and return what they read
back from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.functions import minhash as mh
from firmlink.functions import text as tx
from firmlink.operators import blocking, clusters, enrich, matching, near_keys, prepare, reports, weights
from firmlink.operators.prepare import CLIENT_ID, REGISTRY_ID
from firmlink.plans.jobs import Preparation, RunTables, Sources, backfill_runs, incremental_run, match_job, minhash_match_job, prepare_job
from firmlink.params import MatchParams
from firmlink.session import busy_tasks, run_database, run_folder
from firmlink.sources import tables
from firmlink.sources.tables import MATCH_COLUMNS
from firmlink.streaming import upserts

# Match time written by the query entry points; a fixed run time keeps
# their results reproducible. Its month has no registry data, so the
# freshness gate is stale for it.
AS_OF = "2025-01-15 00:00:00"
SIDE_COLUMNS = ("side", "id", "raison_sociale", "sigle", "rc_and_ct", "ice")


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_table(spark, folder, name)


def _std(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    clients = prepare.standardize_clients(_t(spark, folder, "personne_host"), _t(spark, folder, "identifiant_personne"))
    registry = prepare.standardize_registry(_t(spark, folder, "signalitique_info"), _t(spark, folder, "villes"))
    return clients, registry


def _sides(clients: DataFrame, registry: DataFrame, columns=("raison_sociale", "sigle", "rc_and_ct", "ice")) -> DataFrame:
    c = clients.select(F.lit("client").alias("side"), F.col(CLIENT_ID).alias("id"), *columns)
    r = registry.select(F.lit("registry").alias("side"), F.col(REGISTRY_ID).alias("id"), *columns)
    return c.unionByName(r)


@dataclass
class CascadeRun:
    clients: DataFrame  # prepared (enriched) clients, read back
    registry: DataFrame
    matches: DataFrame  # with stage
    candidates: DataFrame  # scored fuzzy candidates on the residues


def run_cascade(spark: SparkSession, folder: str, enrich_clients: bool = True) -> CascadeRun:
    """Prepare and match, writing both jobs' outputs, and read them back."""
    work = run_folder(spark, "cascade")
    prepared = prepare_job(Sources.load(spark, folder), f"{work}/prepared", Preparation(enrich=enrich_clients))
    clients, registry = prepared.read(spark)
    path = match_job(clients, registry, work, AS_OF, candidates_folder=f"{work}/candidates")
    return CascadeRun(clients, registry, spark.read.parquet(path), spark.read.parquet(f"{work}/candidates"))


# ------------------------------------------------------------ whole jobs


def prepare_datasets(spark: SparkSession, folder: str) -> DataFrame:
    prepared = prepare_job(Sources.load(spark, folder), run_folder(spark, "prepare"))
    clients, registry = prepared.read(spark)
    return _sides(clients, registry).select(*SIDE_COLUMNS)


def match_datasets(spark: SparkSession, folder: str) -> DataFrame:
    return run_cascade(spark, folder).matches


def enrich_clients(spark: SparkSession, folder: str) -> DataFrame:
    clients, _ = _std(spark, folder)
    return enrich.enrich_clients(clients, _t(spark, folder, "directory_pages"))


def fuzzy_match(spark: SparkSession, folder: str) -> DataFrame:
    clients, registry = _std(spark, folder)
    return matching.fuzzy_output(matching.fuzzy_match(clients, registry, AS_OF))


# ---------------------------------------------------- sources and sinks


def scan_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    return tables.scan_sources(spark, folder)


def catalog_scan_companies(spark: SparkSession, folder: str) -> DataFrame:
    _t(spark, folder, "personne_host").createOrReplaceTempView("personne_host")
    return tables.catalog_scan_companies(spark, "personne_host")


# -------------------------------------------------------- preparation


def standardize_registry(spark: SparkSession, folder: str) -> DataFrame:
    return _std(spark, folder)[1]


def standardize_clients(spark: SparkSession, folder: str) -> DataFrame:
    return _std(spark, folder)[0]


def usable_key_filter(spark: SparkSession, folder: str, column: str = "ice") -> DataFrame:
    clients, registry = _std(spark, folder)
    both = _sides(clients, registry, (column,)).withColumnRenamed(column, "value")
    return prepare.usable_key_filter(both, "value").select("side", "id", "value", "key")


def usable_name_filter(spark: SparkSession, folder: str) -> DataFrame:
    clients, registry = _std(spark, folder)
    c = prepare.usable_name_filter(clients, CLIENT_ID).select(F.lit("client").alias("side"), F.col(CLIENT_ID).alias("id"), "raison_sociale")
    r = prepare.usable_name_filter(registry, REGISTRY_ID).select(F.lit("registry").alias("side"), F.col(REGISTRY_ID).alias("id"), "raison_sociale")
    return c.unionByName(r)


def ice_identifier_filter(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.ice_identifiers(_t(spark, folder, "identifiant_personne"))


def placeholder_name_filter(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.placeholder_name_filter(_std(spark, folder)[0])


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.validate_inputs(*_std(spark, folder))


def attach_ice(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.attach_ice(_t(spark, folder, "personne_host"), _t(spark, folder, "identifiant_personne"))


def court_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.court_code_lookup(_t(spark, folder, "signalitique_info"), _t(spark, folder, "villes"))


def latest_client_versions(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.latest_client_versions(_t(spark, folder, "personne_host"))


def latest_registry_versions(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.latest_registry_versions(_t(spark, folder, "signalitique_info"))


def one_ice_per_client(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.one_ice_per_client(_t(spark, folder, "identifiant_personne"))


# ------------------------------------------------------------ matching


def exact_match_ice(spark: SparkSession, folder: str) -> DataFrame:
    return matching.exact_match(*_std(spark, folder), "ice", AS_OF)


def exact_match_rc(spark: SparkSession, folder: str) -> DataFrame:
    return matching.exact_match(*_std(spark, folder), "rc_and_ct", AS_OF)


def unmatched_residue(spark: SparkSession, folder: str) -> DataFrame:
    clients, registry = _std(spark, folder)
    ice = matching.exact_match(clients, registry, "ice", AS_OF)
    c, r = matching.residue(clients, registry, ice)
    return _sides(c, r).select(*SIDE_COLUMNS)


def matched_id_sets(spark: SparkSession, folder: str) -> DataFrame:
    mc, mr = matching.matched_ids(matching.exact_match(*_std(spark, folder), "ice", AS_OF))
    return mc.select(F.lit("client").alias("side"), F.col(CLIENT_ID).alias("id")).unionByName(
        mr.select(F.lit("registry").alias("side"), F.col(REGISTRY_ID).alias("id"))
    )


def _name_inputs(spark: SparkSession, folder: str):
    clients, registry = _std(spark, folder)
    return (
        clients, registry,
        prepare.usable_name_filter(clients, CLIENT_ID),
        prepare.usable_name_filter(registry, REGISTRY_ID),
    )


def name_candidates_exact(spark: SparkSession, folder: str) -> DataFrame:
    return blocking.name_candidates(*_std(spark, folder))


def name_candidates_lsh(spark: SparkSession, folder: str, seed: int = 17) -> DataFrame:
    return blocking.name_candidates(*_std(spark, folder), MatchParams(search="minhash", seed=seed))


def top_k_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return blocking.top_k_candidates(name_candidates_exact(spark, folder), 10)


def attach_evidence(spark: SparkSession, folder: str) -> DataFrame:
    clients, registry = _std(spark, folder)
    top = blocking.name_candidates(clients, registry, nearest=10)
    return matching.attach_evidence(top, clients, registry)


def edit_similarity(spark: SparkSession, folder: str) -> DataFrame:
    return matching.similarities(attach_evidence(spark, folder))


def weighted_score(spark: SparkSession, folder: str) -> DataFrame:
    return matching.weighted_score(attach_evidence(spark, folder))


def best_per_client(spark: SparkSession, folder: str) -> DataFrame:
    return matching.best_per_client(weighted_score(spark, folder))


def one_to_one_selection(spark: SparkSession, folder: str) -> DataFrame:
    return matching.one_to_one(best_per_client(spark, folder), AS_OF)


def union_stages(spark: SparkSession, folder: str) -> DataFrame:
    clients, registry = _std(spark, folder)
    return matching.union_stages(
        matching.exact_match(clients, registry, "ice", AS_OF),
        matching.exact_match(clients, registry, "rc_and_ct", AS_OF),
        matching.fuzzy_match(clients, registry, AS_OF).matches,
    )


# ------------------------------------------------------- text columns


def normalize_key(spark: SparkSession, folder: str) -> DataFrame:
    ids = _t(spark, folder, "identifiant_personne").select(F.col("valeur_identifiant").alias("value"))
    reg = _t(spark, folder, "signalitique_info").select(F.col("ice").alias("value"))
    values = ids.unionByName(reg).where(F.col("value").isNotNull()).distinct()
    return values.select("value", tx.normalize_key("value").alias("key"))


def composite_key(spark: SparkSession, folder: str) -> DataFrame:
    pairs = _t(spark, folder, "personne_host").select("no_rgcom", "centr_imm").distinct()
    return pairs.select("no_rgcom", "centr_imm", tx.composite_key("no_rgcom", "centr_imm").alias("rc_and_ct"))


def _distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    clients, registry = _std(spark, folder)
    return (
        clients.select(F.col("raison_sociale").alias("value"))
        .unionByName(registry.select(F.col("raison_sociale").alias("value")))
        .where(F.col("value").isNotNull())
        .repartition(busy_tasks(spark), "value")
        .distinct()
    )


def fold_accents(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_names(spark, folder).select("value", tx.fold_accents("value").alias("folded"))


def clean_name(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_names(spark, folder).select(
        "value", tx.clean_name(tx.fold_accents("value")).alias("cleaned")
    )


def name_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_names(spark, folder).select("value", tx.name_features("value").alias("bigrams"))


def minhash_signature(spark: SparkSession, folder: str, seed: int = 17, n: int = 48) -> DataFrame:
    grams = name_bigrams(spark, folder).where(F.size("bigrams") > 0)
    return grams.select("value", mh.minhash_signature(F.col("bigrams"), n, seed).alias("signature"))


def clean_text(spark: SparkSession, folder: str) -> DataFrame:
    ph = _t(spark, folder, "personne_host").select(F.col("sigle").alias("value"))
    si = _t(spark, folder, "signalitique_info")
    values = ph.unionByName(si.select(F.col("sigle").alias("value"))).unionByName(
        si.select(F.col("denomination").alias("value"))
    )
    values = values.where(F.col("value").isNotNull()).distinct()
    return values.select("value", tx.clean_text("value").alias("cleaned"))


# ------------------------------------------------------ incremental state


# ---------------------------------------------------------- enrichment


def _lookups(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    clients, _ = _std(spark, folder)
    return clients, enrich.lookup_keys(clients), _t(spark, folder, "directory_pages")


def lookup_keys(spark: SparkSession, folder: str) -> DataFrame:
    return _lookups(spark, folder)[1]


def resolve_lookups(spark: SparkSession, folder: str) -> DataFrame:
    _, keys, pages = _lookups(spark, folder)
    return enrich.resolve_lookups(keys, pages)


def extract_cards(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.extract_cards(_t(spark, folder, "directory_pages"))


def pick_card(spark: SparkSession, folder: str) -> DataFrame:
    _, keys, pages = _lookups(spark, folder)
    resolved = enrich.resolve_lookups(keys, pages).where(F.col("html").isNotNull())
    return enrich.pick_card(enrich.extract_cards(resolved))


def merge_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    clients, keys, pages = _lookups(spark, folder)
    return enrich.merge_enrichment(clients, enrich.picked_cards(keys, pages))


# ------------------------------------------------------ scheduled runs


def _run_tables(spark: SparkSession, folder: str, before: str | None = None) -> RunTables:
    """History and ledger as catalog tables of a fresh database, loaded
    from the given tables, so a run can append to and replace them. With
    ``before`` only what they held at that time."""
    db = run_database(spark, "run")
    t = RunTables(f"{db}.matched_pairs", f"{db}.match_trace")
    old_matches, attempts = _t(spark, folder, "matched_pairs"), _t(spark, folder, "match_trace")
    if before:
        old_matches = old_matches.where(F.col("match_time") < matching.as_of_literal(before))
        attempts = attempts.where(F.col("last_attempt_date") < matching.as_of_literal(before))
    old_matches.write.saveAsTable(t.history)
    attempts.write.saveAsTable(t.ledger)
    return t


def incremental_match_run(spark: SparkSession, folder: str) -> DataFrame:
    t = _run_tables(spark, folder)
    return incremental_run(spark, Sources.load(spark, folder), t, AS_OF, run_folder(spark, "incremental"))


def restart_match_run(spark: SparkSession, folder: str) -> DataFrame:
    """A run that stops right after appending to the history, then is
    started again with the same run time; returns the history after it."""
    t = _run_tables(spark, folder)
    src = Sources.load(spark, folder)
    work = run_folder(spark, "restart")
    incremental_run(spark, src, t, AS_OF, work, stop_after="history")
    incremental_run(spark, src, t, AS_OF, work)
    return spark.table(t.history)


def backfill_match_runs(spark: SparkSession, folder: str, months: tuple[str, ...] = ("2024-10", "2024-11", "2024-12")) -> DataFrame:
    """New matches of the missed ``months``' runs, each on the data of its time."""
    t = _run_tables(spark, folder, f"{min(months)}-01 00:00:00+00:00")
    return backfill_runs(spark, Sources.load(spark, folder), t, months, run_folder(spark, "backfill"))


# ------------------------------------------------------------- reports


def match_rate_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    run = run_cascade(spark, folder)
    return reports.match_rate_by_stage(run.matches, run.clients, run.registry)


def shared_identifier_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.shared_identifier_report(*_std(spark, folder))


def tied_version_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tied_version_report(*_std(spark, folder))


def composite_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.composite_key_collisions(_t(spark, folder, "personne_host"))


def unknown_court_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unknown_court_report(_t(spark, folder, "signalitique_info"), _t(spark, folder, "villes"))


def many_to_many_exact_matches(spark: SparkSession, folder: str) -> DataFrame:
    return reports.many_to_many_exact_matches(run_cascade(spark, folder).matches)


def ice_conflicts_in_rc_matches(spark: SparkSession, folder: str) -> DataFrame:
    return reports.ice_conflicts_in_rc_matches(run_cascade(spark, folder).matches)


def unmatched_clients_report(spark: SparkSession, folder: str) -> DataFrame:
    run = run_cascade(spark, folder)
    return reports.unmatched_clients_report(run.clients, run.matches, run.candidates)


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    _, keys, pages = _lookups(spark, folder)
    return reports.enrichment_coverage(keys, enrich.resolve_lookups(keys, pages), enrich.picked_cards(keys, pages))


def enriched_match_gain(spark: SparkSession, folder: str) -> DataFrame:
    enriched = run_cascade(spark, folder, enrich_clients=True).matches
    plain = run_cascade(spark, folder, enrich_clients=False).matches
    return reports.enriched_match_gain(enriched, plain)


def name_token_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return reports.name_token_frequency(*_std(spark, folder), k=100)


def duplicate_clients_by_ice(spark: SparkSession, folder: str) -> DataFrame:
    return reports.duplicate_clients_by_ice(_std(spark, folder)[0])


def fuzzy_rivals_report(spark: SparkSession, folder: str) -> DataFrame:
    best = best_per_client(spark, folder)
    return reports.fuzzy_rivals_report(best, matching.one_to_one(best, AS_OF))


def enrichment_consistency(spark: SparkSession, folder: str) -> DataFrame:
    _, keys, pages = _lookups(spark, folder)
    resolved = enrich.resolve_lookups(keys, pages).where(F.col("html").isNotNull())
    cards = enrich.extract_cards(resolved)
    return reports.enrichment_consistency(enrich.pick_card(cards), cards)


# ------------------------------------------------- further matching jobs


def lsh_cascade_run(spark: SparkSession, folder: str) -> DataFrame:
    """The matching job with the MinHash name search, and the pairs it loses."""
    work = run_folder(spark, "minhash")
    clients, registry = prepare_job(Sources.load(spark, folder), f"{work}/prepared").read(spark)
    return minhash_match_job(clients, registry, work, AS_OF)


def match_unique_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The matching job on one row per client and company, with unambiguous register keys."""
    work = run_folder(spark, "unique")
    clients = prepare.standardize_clients(_t(spark, folder, "personne_host"), _t(spark, folder, "identifiant_personne"), unique=True)
    registry = prepare.standardize_registry(_t(spark, folder, "signalitique_info"), _t(spark, folder, "villes"), unique=True)
    return spark.read.parquet(match_job(clients, registry, work, AS_OF))


def _fuzzy_stage_input(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Prepared clients and companies that neither identifier nor register key matched."""
    run = run_cascade(spark, folder)
    return matching.residue(run.clients, run.registry, run.matches.where(F.col("stage").isin("ice", "rc")))


def near_identifier_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Links by company identifiers with one wrong, missing or extra digit, among rows the exact stages left."""
    return near_keys.near_identifier_matches(*_fuzzy_stage_input(spark, folder), _t(spark, folder, "labelled_pairs"))


def match_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Match probability of every name candidate, without labels; the weights are written beside."""
    evidence = attach_evidence(spark, folder)
    path = run_folder(spark, "match_weights")
    evidence.write.parquet(f"{path}/evidence")
    return weights.match_probabilities(spark.read.parquet(f"{path}/evidence"), f"{path}/weights")


# ------------------------------------------------------ history tables


# ------------------------------------------------- entities and rounds


def entity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    edges = clusters.match_edges(run_cascade(spark, folder).matches, _t(spark, folder, "matched_pairs"))
    return clusters.connected_components(edges)


def entity_cluster_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every record that joined or changed its entity, month by month and with the new matches."""
    batches = clusters.links_by_month(_t(spark, folder, "matched_pairs"), run_cascade(spark, folder).matches)
    return clusters.follow_clusters(batches, run_folder(spark, "cluster_changes"))


def iterative_fuzzy_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy rounds on the cascade's fuzzy-stage input until a round adds
    nothing; each round's matches are written before the next round."""
    clients, registry = _fuzzy_stage_input(spark, folder)
    return matching.iterative_fuzzy_rounds(clients, registry, AS_OF, run_folder(spark, "fuzzy_rounds"))


# ----------------------------------------------------------- estimates


# ----------------------------------------------------------- streaming


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return upserts.table_stream(spark, f"{folder.rstrip('/')}/{name}.parquet", _t(spark, folder, name).schema)


def stream_latest_client_versions(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_versions")
    return upserts.latest_client_versions_stream(_stream(spark, folder, "personne_host"), f"{root}/state", f"{root}/checkpoint")


def stream_client_ice(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_ice")
    return upserts.client_ice_stream(_stream(spark, folder, "identifiant_personne"), f"{root}/state", f"{root}/checkpoint")


def stream_extract_cards(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_cards")
    return spark.read.parquet(upserts.cards_stream(_stream(spark, folder, "directory_pages"), f"{root}/cards", f"{root}/checkpoint"))


def stream_match_new_clients(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_matches")
    registry = prepare.standardize_registry(_t(spark, folder, "signalitique_info"), _t(spark, folder, "villes"))
    job = upserts.StreamMatches(spark, root, _t(spark, folder, "identifiant_personne"), registry, AS_OF)
    job.run(_stream(spark, folder, "personne_host"), f"{root}/checkpoint")
    return job.matches()


def stream_change_bursts(spark: SparkSession, folder: str) -> DataFrame:
    root = run_folder(spark, "stream_bursts")
    return upserts.change_bursts_stream(_stream(spark, folder, "personne_host"), f"{root}/state", f"{root}/checkpoint")
