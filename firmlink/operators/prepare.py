"""Preparation: reduce raw client and registry versions to one standard shape.

Standard shape: id, raison_sociale, sigle, rc_and_ct, ice. Clients are keyed
by ``numero_personne_host`` and registry companies by ``bilid``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlink.functions.text import (
    clean_name,
    clean_text,
    composite_key,
    fold_accents,
    is_usable_key,
    normalize_key,
    parse_client_time,
    parse_iso_date,
)
from firmlink.session import busy_tasks

log = logging.getLogger(__name__)

CLIENT_ID = "numero_personne_host"
REGISTRY_ID = "bilid"
ICE_TYPE = "09"
DEFAULT_PLACEHOLDERS = ("specimen raison_socia2", "client de passage")


# ---------------------------------------------------------------- filters


def ice_identifiers(identifiers: DataFrame) -> DataFrame:
    """Identifier rows of the company-identifier type, exactly the text '09'."""
    return identifiers.where(F.col("code_type_identifiant") == ICE_TYPE)


def company_clients(clients: DataFrame) -> DataFrame:
    """Client rows whose category is exactly the text '3' (companies)."""
    return clients.where(F.col("categ") == "3")


def placeholder_name_filter(
    clients: DataFrame, placeholders: tuple[str, ...] = DEFAULT_PLACEHOLDERS
) -> DataFrame:
    """Drop clients whose standardized name is null or contains a placeholder."""
    name = F.col("raison_sociale")
    keep = name.isNotNull()
    for p in placeholders:
        keep = keep & ~name.contains(p)
    return clients.where(keep)


def usable_key_filter(df: DataFrame, column: str) -> DataFrame:
    """Rows whose normalized ``column`` can drive an exact join, with ``key``."""
    return df.withColumn("key", normalize_key(F.col(column))).where(is_usable_key("key"))


def usable_name_filter(df: DataFrame, id_col: str) -> DataFrame:
    """(id, raison_sociale) of rows whose name has at least one bigram."""
    # Dealt anew, since standardized rows may lie in few partitions and cleaning is slow for their size.
    named = df.select(id_col, "raison_sociale").where(F.col("raison_sociale").isNotNull()).repartition(busy_tasks(df.sparkSession))
    # Two letters make a bigram, so none needs to be built.
    return named.where(F.length(clean_name(fold_accents("raison_sociale"))) >= 2)


# ------------------------------------------------------- keyed reductions


def one_ice_per_client(identifiers: DataFrame) -> DataFrame:
    """The smallest non-null type-09 identifier (text order) of each client.

    A plain min aggregate: partial aggregation combines map-side, so a
    client holding many identifiers never lands whole in one task.
    """
    return (
        ice_identifiers(identifiers)
        .where(F.col("valeur_identifiant").isNotNull())
        .groupBy(CLIENT_ID)
        .agg(F.min("valeur_identifiant").alias("ice"))
    )


def attach_ice(clients: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Every client row plus ``ice`` from ``one_ice_per_client`` (null if none).

    The right side has one row per client, so the row count is unchanged.
    """
    return clients.join(one_ice_per_client(identifiers), CLIENT_ID, "left")


def latest_per_key(
    df: DataFrame, key: str, order: str, columns: list[str], one_row: bool = False
) -> DataFrame:
    """Rows at each key's greatest ``order`` value, projected to ``columns``,
    exact repeats dropped. Ties survive; null keys and null orders do not.
    With ``one_row`` the first of tied rows stays, by ``columns`` ascending with
    nulls last.

    ``rank() == 1`` lets Spark insert a partial group limit before the
    shuffle, so a key with a large share of the rows (a walk-in account)
    is cut down to its local latest rows on each map task.
    """
    ties = [F.col(c).asc_nulls_last() for c in columns if c != key] if one_row else []
    w = Window.partitionBy(key).orderBy(F.col(order).desc(), *ties)
    return (
        df.where(F.col(key).isNotNull() & F.col(order).isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .select(*columns)
        .dropDuplicates()
    )


def latest_client_versions(clients: DataFrame) -> DataFrame:
    """Raw client rows at each client's latest parsed time, all columns."""
    cols = clients.columns
    return latest_per_key(
        clients.withColumn("_t", parse_client_time("time")), CLIENT_ID, "_t", cols
    )


def latest_registry_versions(registry: DataFrame) -> DataFrame:
    """Raw registry rows at each company's latest ``date_technique``."""
    cols = registry.columns
    return latest_per_key(
        registry.withColumn("_d", parse_iso_date("date_technique")), REGISTRY_ID, "_d", cols
    )


# ------------------------------------------------------------ standardize


def court_code_lookup(registry: DataFrame, cities: DataFrame) -> DataFrame:
    """Registry rows with ``tribunal_code``: the code of each city row whose
    name equals ``tribunal`` exactly, else the raw ``tribunal``.

    The city table has a fixed, small size; Spark's size-checked automatic
    broadcast turns this into a map-side join.
    """
    c = cities.select(F.col("ville").alias("_ville"), F.col("code_ville").alias("_code"))
    joined = registry.join(c, registry["tribunal"] == c["_ville"], "left")
    return joined.select(
        *[registry[x] for x in registry.columns],
        F.when(F.col("_ville").isNull(), F.col("tribunal"))
        .otherwise(F.coalesce(F.col("_code"), F.col("tribunal")))
        .alias("tribunal_code"),
    )


def standardize_registry(registry: DataFrame, cities: DataFrame, unique: bool = False) -> DataFrame:
    """bilid, raison_sociale, sigle, rc_and_ct, ice at each company's latest date.

    With ``unique`` every company has one row, and '/' stands between register
    number and court.
    """
    std = court_code_lookup(registry, cities).select(
        REGISTRY_ID,
        clean_text("denomination").alias("raison_sociale"),
        clean_text("sigle").alias("sigle"),
        composite_key("rc", "tribunal_code", "/" if unique else "").alias("rc_and_ct"),
        F.col("ice"),
        parse_iso_date("date_technique").alias("_d"),
    )
    return latest_per_key(
        std, REGISTRY_ID, "_d", [REGISTRY_ID, "raison_sociale", "sigle", "rc_and_ct", "ice"], unique
    )


def standardize_clients(clients: DataFrame, identifiers: DataFrame, unique: bool = False) -> DataFrame:
    """numero_personne_host, raison_sociale, sigle, rc_and_ct, ice at each
    client's latest time, with the attached ICE.

    The ICE depends only on the client number, so it is attached after the
    latest versions are kept: the join then sees one row per version kept
    instead of every raw version.

    With ``unique`` every client has one row, a name with a missing part is the
    other part, a blank joins both, and '/' stands between register number and
    court.
    """
    name = composite_key("raisoc1_nom", "raisoc2_prenom", " ", skip_missing=True) if unique else composite_key("raisoc1_nom", "raisoc2_prenom")
    std = clients.select(
        CLIENT_ID,
        name.alias("raison_sociale"),
        clean_text("sigle").alias("sigle"),
        composite_key("no_rgcom", "centr_imm", "/" if unique else "").alias("rc_and_ct"),
        parse_client_time("time").alias("_t"),
    )
    latest = latest_per_key(std, CLIENT_ID, "_t", [CLIENT_ID, "raison_sociale", "sigle", "rc_and_ct"], unique)
    return latest.join(one_ice_per_client(identifiers), CLIENT_ID, "left").select(
        CLIENT_ID, "raison_sociale", "sigle", "rc_and_ct", "ice"
    )


# ------------------------------------------------------------- validation

REQUIRED = ("raison_sociale", "sigle", "rc_and_ct", "ice")


def _side_report(df: DataFrame, side: str, id_col: str) -> DataFrame:
    per_id = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("n"))
    return per_id.agg(
        F.lit(side).alias("side"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(id_col).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.count(F.when(F.col(id_col).isNotNull() & (F.col("n") > 1), True)).cast("bigint").alias("repeated_ids"),
    )


def validate_inputs(clients: DataFrame, registry: DataFrame) -> DataFrame:
    """Fail when a side lacks a required column; otherwise report, per side,
    row count, rows with a null id and ids that occur on several rows.

    Null ids are logged as a warning (the report has two rows).
    """
    missing_c = [c for c in (CLIENT_ID, *REQUIRED) if c not in clients.columns]
    missing_r = [c for c in (REGISTRY_ID, *REQUIRED) if c not in registry.columns]
    if missing_c or missing_r:
        raise ValueError(f"missing columns - clients: {missing_c}, registry: {missing_r}")
    report = _side_report(clients, "client", CLIENT_ID).unionByName(
        _side_report(registry, "registry", REGISTRY_ID)
    )
    for row in report.where(F.col("null_ids") > 0).collect():
        log.warning("%s side has %d rows with a null id", row["side"], row["null_ids"])
    return report
