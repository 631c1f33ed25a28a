"""Whole jobs: preparation, matching, and the scheduled incremental run.

Jobs take their inputs as DataFrames or table names and their outputs as
folders or table names; they never name a data location themselves.
"""

from __future__ import annotations

import calendar
import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmlink.functions.text import parse_client_time, parse_iso_date
from firmlink.operators.blocking import name_candidates
from firmlink.operators.enrich import enrich_clients
from firmlink.operators.ledger import (
    best_score_per_pair,
    freshness_gate,
    skip_matched_clients,
    skip_matched_registry,
    update_ledger,
)
from firmlink.operators.matching import CascadeResult, as_of_literal, match_cascade
from firmlink.operators.prepare import (
    CLIENT_ID,
    REGISTRY_ID,
    placeholder_name_filter,
    standardize_clients,
    standardize_registry,
    usable_name_filter,
)
from firmlink.params import DEFAULT_PARAMS, MatchParams
from firmlink.sources.sinks import aligned, append_by_name, read_csv, replace_table, save_tables, write_csv
from firmlink.sources.tables import SOURCE_SCHEMAS, catalog_scan_companies, read_csv_table, read_table

log = logging.getLogger(__name__)

SOURCE_NAMES = ("personne_host", "identifiant_personne", "signalitique_info", "villes", "directory_pages")
STANDARD = ("raison_sociale", "sigle", "rc_and_ct", "ice")


@dataclass
class Sources:
    """The raw tables of one preparation run."""

    clients: DataFrame
    identifiers: DataFrame
    registry: DataFrame
    cities: DataFrame
    pages: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Sources":
        """Parquet tables ``<folder>/<table>.parquet``."""
        return cls(*[read_table(spark, folder, n) for n in SOURCE_NAMES])

    @classmethod
    def from_csv(cls, spark: SparkSession, folder: str) -> "Sources":
        """CSV exports ``<folder>/<table>.csv``, each a file or a folder of files."""
        return cls(*[read_csv_table(spark, f"{folder.rstrip('/')}/{n}.csv", SOURCE_SCHEMAS[n]) for n in SOURCE_NAMES])

    @classmethod
    def from_catalog(cls, spark: SparkSession, tables: dict[str, str]) -> "Sources":
        """Catalog tables, named in ``tables`` by source; of the clients only companies take part."""
        clients, *others = SOURCE_NAMES
        return cls(catalog_scan_companies(spark, tables[clients]), *[spark.table(tables[n]) for n in others])


@dataclass(frozen=True)
class Preparation:
    """enrich: look clients up in the stored directory pages. overwrite: let a card's ICE
    and register key replace the client's. placeholders: clients whose name contains one
    of these texts are left out; without any, nobody is."""

    enrich: bool = True
    overwrite: bool = True
    placeholders: tuple[str, ...] = ()


def prepared_frames(src: Sources, how: Preparation = Preparation()) -> tuple[DataFrame, DataFrame]:
    """Prepared clients (five standard columns) and registry, lazily."""
    clients = standardize_clients(src.clients, src.identifiers)
    if how.placeholders:
        clients = placeholder_name_filter(clients, how.placeholders)
    if how.enrich:
        clients = enrich_clients(clients, src.pages, how.overwrite)
    clients = clients.select(CLIENT_ID, *STANDARD)
    registry = standardize_registry(src.registry, src.cities)
    return clients, registry


@dataclass
class Prepared:
    clients_path: str
    registry_path: str

    def read(self, spark: SparkSession) -> tuple[DataFrame, DataFrame]:
        return spark.read.parquet(self.clients_path), spark.read.parquet(self.registry_path)


def prepare_job(src: Sources, out_folder: str, how: Preparation = Preparation()) -> Prepared:
    """Write the prepared client and registry tables as Parquet folders.

    Empty inputs give empty, typed tables: the plans are lazy selects, so
    no special case (and no emptiness job) is needed.
    """
    clients, registry = prepared_frames(src, how)
    out = Prepared(f"{out_folder}/clients", f"{out_folder}/registry")
    clients.write.mode("overwrite").parquet(out.clients_path)
    registry.write.mode("overwrite").parquet(out.registry_path)
    return out


def match_job(
    clients: DataFrame,
    registry: DataFrame,
    out_folder: str,
    as_of,
    params: MatchParams = DEFAULT_PARAMS,
    candidates_folder: str | None = None,
) -> str:
    """Run the cascade on prepared tables and write the match table.

    Residues are cached while the write runs and released afterwards.
    The fuzzy stage's scored candidates are kept in ``candidates_folder``, if given.
    """
    res: CascadeResult = match_cascade(clients, registry, as_of, params, persist=True, candidates_folder=candidates_folder)
    try:
        path = f"{out_folder}/matches"
        res.matches.write.mode("overwrite").parquet(path)
    finally:
        res.release()
    return path


def minhash_match_job(
    clients: DataFrame, registry: DataFrame, out_folder: str, as_of: str, params: MatchParams = DEFAULT_PARAMS, compare: bool = True
) -> DataFrame:
    """The cascade with the MinHash name search, for very large registries.

    Returns the written matches (kind 'match'). With ``compare`` the exact search
    runs too, and each pair that the MinHash search missed follows (kind 'lost').
    """
    spark = clients.sparkSession
    params = replace(params, search="minhash")
    cascade = match_cascade(clients, registry, as_of, params, persist=True)
    try:
        cascade.matches.write.mode("overwrite").parquet(f"{out_folder}/matches")
        rows = spark.read.parquet(f"{out_folder}/matches").withColumn("kind", F.lit("match"))
        if compare:
            names = usable_name_filter(cascade.residue_clients, CLIENT_ID), usable_name_filter(cascade.residue_registry, REGISTRY_ID)
            lost = name_candidates(*names, replace(params, search="exact")).exceptAll(name_candidates(*names, params))
            lost.write.mode("overwrite").parquet(f"{out_folder}/lost")
            lost = spark.read.parquet(f"{out_folder}/lost").withColumns({"kind": F.lit("lost"), "stage": F.lit("fuzzy")})
            rows = rows.unionByName(lost, allowMissingColumns=True)
    finally:
        cascade.release()
    return rows.select("kind", *cascade.matches.columns)


def csv_match_job(src: Sources, out_folder: str, as_of: str, params: MatchParams = DEFAULT_PARAMS) -> DataFrame:
    """Prepare and match with every table written as CSV; returns the matches read back.

    The folders ``clients``, ``registry`` and ``matches`` under ``out_folder`` are
    replaced.
    """
    spark = src.clients.sparkSession
    written = []
    for name, rows in zip(("clients", "registry"), prepared_frames(src)):
        write_csv(rows, f"{out_folder}/{name}")
        written.append(read_csv(spark, f"{out_folder}/{name}", rows.schema))
    matches = match_cascade(*written, as_of, params).matches
    write_csv(matches, f"{out_folder}/matches")
    return read_csv(spark, f"{out_folder}/matches", matches.schema)


# ------------------------------------------------------- incremental run


@dataclass
class RunTables:
    """Catalog tables of the scheduled run."""

    history: str
    ledger: str

    @property
    def journal(self) -> str:
        return f"{self.history}__runs"

    def staged_matches(self, run_id: str) -> str:
        return f"{self.history}__run_{run_id}"

    def staged_ledger(self, run_id: str) -> str:
        return f"{self.ledger}__next_{run_id}"

    def earlier_rows(self, run_id: str) -> str:
        """History rows that carried the run's time before the run."""
        return f"{self.history}__before_{run_id}"


def _run_id(as_of: str) -> str:
    return "".join(ch for ch in str(as_of) if ch.isdigit())


def _journal_steps(spark: SparkSession, t: RunTables, run_id: str) -> set[str]:
    if not spark.catalog.tableExists(t.journal):
        spark.createDataFrame([], "run_id string, step string").write.saveAsTable(t.journal)
        return set()
    rows = spark.table(t.journal).where(F.col("run_id") == run_id).select("step").distinct().collect()
    return {r["step"] for r in rows}


def _journal(spark: SparkSession, t: RunTables, run_id: str, step: str) -> None:
    spark.createDataFrame([(run_id, step)], "run_id string, step string").write.insertInto(t.journal)


def _append_missing(spark: SparkSession, t: RunTables, run_id: str, as_of: str) -> None:
    """Append the run's matches that the history lacks.

    All of them carry the run's time. At that time the history is to hold what
    it held before the run plus the run's matches; whatever part of an append
    survived a stop, only the difference is added.
    """
    history = spark.table(t.history)
    wanted = spark.table(t.earlier_rows(run_id)).unionByName(aligned(spark.table(t.staged_matches(run_id)), history))
    present = history.where(F.col("match_time") == as_of_literal(as_of))
    rest = f"{t.history}__rest_{run_id}"
    wanted.exceptAll(present).write.mode("overwrite").saveAsTable(rest)
    append_by_name(spark.table(rest), t.history)
    spark.sql(f"DROP TABLE {rest}")


def incremental_run(
    spark: SparkSession,
    src: Sources,
    tables: RunTables,
    as_of: str,
    work_folder: str,
    params: MatchParams = DEFAULT_PARAMS,
    stop_after: str | None = None,
    prepared_tables: tuple[str, str] | None = None,
    how: Preparation = Preparation(),
) -> DataFrame:
    """One scheduled run, safe to restart with the same ``as_of``.

    1. Skip clients and companies settled in the history, gate clients on
       registry freshness against the ledger, prepare, match.
    2. Fix this run's matches and next ledger in staging tables before
       touching the history or the ledger.
    3. Append the matches to the history once, then swap the ledger.
    A journal table records each finished step, so a rerun after a stop
    resumes where the earlier attempt ended and a rerun after completion
    changes nothing. Returns this run's matches (with stage).

    ``prepared_tables`` names catalog tables for the prepared clients and
    registry; without it they are files under ``work_folder``.

    ``stop_after`` ('staged' or 'history') ends the run right after that
    step, the way a stopped job would; restart drills use it.
    """
    run_id = _run_id(as_of)
    done = _journal_steps(spark, tables, run_id)
    staged = tables.staged_matches(run_id)
    next_ledger = tables.staged_ledger(run_id)

    if "staged" not in done:
        history = spark.table(tables.history)
        ledger = spark.table(tables.ledger)
        registry_raw = skip_matched_registry(src.registry, history)
        clients_raw = skip_matched_clients(src.clients, history)
        clients_raw = freshness_gate(clients_raw, registry_raw, ledger, as_of)
        run_src = Sources(clients_raw, src.identifiers, registry_raw, src.cities, src.pages)
        prepared = prepare_job(run_src, f"{work_folder}/prepared", how)
        clients, registry = prepared.read(spark)
        if prepared_tables:
            save_tables(dict(zip(prepared_tables, (clients, registry))))
            clients, registry = map(spark.table, prepared_tables)
        res = match_cascade(clients, registry, as_of, params, persist=True, candidates_folder=f"{work_folder}/candidates")
        try:
            res.matches.write.mode("overwrite").saveAsTable(staged)
        finally:
            res.release()
        matches = spark.table(staged)
        new_ledger = update_ledger(
            ledger, best_score_per_pair(res.fuzzy.candidates), matches, as_of
        )
        at_run_time = history.where(F.col("match_time") == as_of_literal(as_of))
        at_run_time.write.mode("overwrite").saveAsTable(tables.earlier_rows(run_id))
        new_ledger.write.mode("overwrite").saveAsTable(next_ledger)
        _journal(spark, tables, run_id, "staged")
    if stop_after == "staged":
        return spark.table(staged)

    if "history" not in done:
        _append_missing(spark, tables, run_id, as_of)
        _journal(spark, tables, run_id, "history")
    if stop_after == "history":
        return spark.table(staged)

    if "ledger" not in done:
        replace_table(spark, spark.table(next_ledger), tables.ledger)
        _journal(spark, tables, run_id, "ledger")
        for finished in (next_ledger, tables.earlier_rows(run_id)):
            spark.sql(f"DROP TABLE IF EXISTS {finished}")

    return spark.table(staged)


def month_end(month: str) -> str:
    """The last second of a month 'YYYY-MM', as 'YYYY-MM-DD HH:MM:SS'."""
    year, number = map(int, month.split("-"))
    return f"{month}-{calendar.monthrange(year, number)[1]:02d} 23:59:59"


def backfill_runs(
    spark: SparkSession,
    src: Sources,
    tables: RunTables,
    months: tuple[str, ...],
    work_folder: str,
    params: MatchParams = DEFAULT_PARAMS,
    how: Preparation = Preparation(),
) -> DataFrame:
    """Make up for missed scheduled runs: one per month ('YYYY-MM'), oldest first.

    Each run takes place at the month's last second (UTC), on the client and registry
    versions dated until then, and finds history and ledger as the run before left
    them. Versions without a readable date are left out; the other tables count whole.
    Months that an earlier, stopped backfill finished are not run again. Returns the new
    matches of all runs, told apart by match_time.
    """
    found = []
    for month in sorted(set(months)):
        end = month_end(month)
        # Source dates are UTC clock times without a zone, so they are compared as such.
        dated = replace(
            src,
            clients=src.clients.where(parse_client_time("time") <= F.to_timestamp(F.lit(end))),
            registry=src.registry.where(parse_iso_date("date_technique") <= F.to_date(F.lit(end))),
        )
        found.append(incremental_run(spark, dated, tables, f"{end}+00:00", f"{work_folder}/{month}", params, how=how))
    matches = found[0]
    for more in found[1:]:
        matches = matches.unionByName(more)
    return matches
