"""Review reports over the prepared sides, the cascade and the enrichment.

Every report is a grouped aggregate or an anti/semi join over tables the
jobs already produce, so each one costs at most a shuffle or two on its keys
and returns a small table for people to read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlink.functions.stopwords import ENGLISH_STOP_WORDS
from firmlink.functions.text import composite_key, fold_accents, is_usable_key, normalize_key
from firmlink.operators.prepare import CLIENT_ID, REGISTRY_ID

STAGES = ("ice", "rc", "fuzzy")


def match_rate_by_stage(matches: DataFrame, clients: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows, distinct clients and distinct companies per cascade stage, plus a
    'none' row counting prepared clients and companies in no match.

    Every stage has a row, zeros included (a left join from the stage list).
    """
    spark = matches.sparkSession
    per_stage = matches.groupBy("stage").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(CLIENT_ID).alias("clients"),
        F.countDistinct(REGISTRY_ID).alias("companies"),
    )
    stages = spark.createDataFrame([(s,) for s in STAGES], "stage string")
    staged = stages.join(per_stage, "stage", "left").select(
        "stage", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows", "clients", "companies")]
    )
    lost_c = (
        clients.select(F.col(CLIENT_ID).alias("id")).where(F.col("id").isNotNull()).distinct()
        .join(matches.select(F.col(CLIENT_ID).alias("id")), "id", "left_anti")
        .select(F.lit(1).alias("c"), F.lit(0).alias("r"))
    )
    lost_r = (
        registry.select(F.col(REGISTRY_ID).alias("id")).where(F.col("id").isNotNull()).distinct()
        .join(matches.select(F.col(REGISTRY_ID).alias("id")), "id", "left_anti")
        .select(F.lit(0).alias("c"), F.lit(1).alias("r"))
    )
    none = lost_c.unionByName(lost_r).agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("clients"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("companies"),
    ).select(F.lit("none").alias("stage"), F.col("clients").alias("rows"), "clients", "companies")
    return staged.unionByName(none)


def shared_identifier_report(clients: DataFrame, registry: DataFrame) -> DataFrame:
    """Normalized ICE keys held by several clients or several companies.

    Placeholder keys are kept: they are what this report is for. Counting
    distinct ids is a partial aggregate per key, so a placeholder held by a
    third of all clients costs one hash-aggregate entry per task, not a hot
    partition.
    """
    c = clients.select(normalize_key("ice").alias("key"), F.col(CLIENT_ID).alias("cid"), F.lit(None).cast("string").alias("rid"))
    r = registry.select(normalize_key("ice").alias("key"), F.lit(None).cast("string").alias("cid"), F.col(REGISTRY_ID).alias("rid"))
    counts = (
        c.unionByName(r).where(F.col("key").isNotNull())
        .groupBy("key")
        .agg(F.countDistinct("cid").alias("clients"), F.countDistinct("rid").alias("companies"))
    )
    return counts.where((F.col("clients") > 1) | (F.col("companies") > 1))


def tied_version_report(clients: DataFrame, registry: DataFrame) -> DataFrame:
    """Ids with more than one standardized row, per side."""
    def side(df: DataFrame, name: str, id_col: str) -> DataFrame:
        return (
            df.groupBy(F.col(id_col).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("side"), "id", "rows")
        )
    return side(clients, "client", CLIENT_ID).unionByName(side(registry, "registry", REGISTRY_ID))


def composite_key_collisions(raw_clients: DataFrame) -> DataFrame:
    """Register keys produced by more than one (number, court) split."""
    parts = raw_clients.where(F.col("no_rgcom").isNotNull() & F.col("centr_imm").isNotNull()).select(
        F.col(CLIENT_ID),
        F.trim(F.col("no_rgcom")).alias("n"),
        F.trim(F.col("centr_imm")).alias("c"),
        composite_key("no_rgcom", "centr_imm").alias("rc_and_ct"),
    )
    return (
        parts.groupBy("rc_and_ct")
        .agg(
            F.countDistinct("n", "c").alias("splits"),
            F.countDistinct(CLIENT_ID).alias("clients"),
        )
        .where(F.col("splits") > 1)
    )


def unknown_court_report(raw_registry: DataFrame, cities: DataFrame) -> DataFrame:
    """Registry court names (null included) that equal no city name exactly."""
    names = cities.select(F.col("ville").alias("tribunal")).where(F.col("tribunal").isNotNull()).distinct()
    unknown = raw_registry.join(names, "tribunal", "left_anti")
    return unknown.groupBy("tribunal").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct(REGISTRY_ID).alias("companies")
    )


def many_to_many_exact_matches(matches: DataFrame) -> DataFrame:
    """Ids with several distinct counterparts within one exact stage."""
    exact = matches.where(F.col("stage").isin("ice", "rc")).select("stage", CLIENT_ID, REGISTRY_ID)

    def side(name: str, id_col: str, other: str) -> DataFrame:
        return (
            exact.groupBy("stage", F.col(id_col).alias("id"))
            .agg(F.countDistinct(other).alias("partners"))
            .where(F.col("partners") > 1)
            .select("stage", F.lit(name).alias("side"), "id", "partners")
        )
    return side("client", CLIENT_ID, REGISTRY_ID).unionByName(side("registry", REGISTRY_ID, CLIENT_ID))


def ice_conflicts_in_rc_matches(matches: DataFrame) -> DataFrame:
    """Register-key matches whose two usable ICEs disagree."""
    kc, kr = normalize_key("ice_client"), normalize_key("ice_registry")
    return matches.where(
        (F.col("stage") == "rc") & is_usable_key(kc) & is_usable_key(kr) & (kc != kr)
    ).select(CLIENT_ID, REGISTRY_ID, "ice_client", "ice_registry")


def unmatched_clients_report(clients: DataFrame, matches: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per unmatched client: number of distinct candidate companies and the
    best one (highest score, then smallest bilid)."""
    unmatched = (
        clients.select(CLIENT_ID).where(F.col(CLIENT_ID).isNotNull()).distinct()
        .join(matches.select(CLIENT_ID), CLIENT_ID, "left_anti")
    )
    per_client = candidates.groupBy(CLIENT_ID).agg(
        F.countDistinct(REGISTRY_ID).alias("candidates"),
        F.min(F.struct((-F.col("score")).alias("neg_score"), F.col(REGISTRY_ID))).alias("_best"),
    )
    return unmatched.join(per_client, CLIENT_ID, "left").select(
        CLIENT_ID,
        F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint").alias("candidates"),
        F.col(f"_best.{REGISTRY_ID}").alias("best_bilid"),
        (-F.col("_best.neg_score")).alias("best_score"),
    )


def enrichment_coverage(lookups: DataFrame, resolved: DataFrame, picks: DataFrame) -> DataFrame:
    """Per lookup route: client rows, rows whose lookup found a stored page,
    rows with a picked card, and rows whose card was picked by name.

    ``resolved`` and ``picks`` hold one row per distinct lookup, so joining
    them to the per-row lookups keeps one row per client row.
    """
    pages = resolved.where(F.col("html").isNotNull()).select("search_type", "query", F.lit(1).alias("_page"))
    picked = picks.select("search_type", "query", "pick")
    rows = lookups.join(pages, ["search_type", "query"], "left").join(picked, ["search_type", "query"], "left")
    return rows.groupBy("search_type").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count("_page").alias("with_page"),
        F.count("pick").alias("with_card"),
        F.count(F.when(F.col("pick") == "best_name", 1)).alias("by_name"),
    )


def enriched_match_gain(enriched_matches: DataFrame, plain_matches: DataFrame) -> DataFrame:
    """Clients whose cascade stage differs with and without enrichment."""
    a = enriched_matches.select(CLIENT_ID, F.col("stage").alias("stage_enriched")).distinct()
    b = plain_matches.select(CLIENT_ID, F.col("stage").alias("stage_plain")).distinct()
    return a.join(b, CLIENT_ID, "full_outer").where(
        ~F.col("stage_enriched").eqNullSafe(F.col("stage_plain"))
    )


def name_token_frequency(clients: DataFrame, registry: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent whitespace-separated words of folded names.

    Word counts are a partial aggregate per word; only the final ``k`` rows
    are ranked, by a single-partition window over the already-limited table.
    """
    names = clients.select("raison_sociale").unionByName(registry.select("raison_sociale"))
    words = names.where(F.col("raison_sociale").isNotNull()).select(
        F.explode(F.split(fold_accents("raison_sociale"), "\\s+")).alias("word")
    ).where(F.col("word") != "")
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    top = counts.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(k)
    stop = F.array(*[F.lit(w) for w in ENGLISH_STOP_WORDS])
    return top.select(
        F.row_number().over(
            Window.orderBy(F.col("occurrences").desc(), F.col("word").asc())
        ).cast("int").alias("rank"),
        "word", "occurrences", F.array_contains(stop, F.col("word")).alias("stop"),
    )


def duplicate_clients_by_ice(clients: DataFrame) -> DataFrame:
    """Pairs of distinct client numbers sharing a usable ICE key.

    The output is every pair within a key by definition; unusable keys
    (the shared placeholder among them) are removed before the self join.
    """
    ids = clients.select(F.col(CLIENT_ID), normalize_key("ice").alias("key")).where(
        is_usable_key("key") & F.col(CLIENT_ID).isNotNull()
    ).distinct()
    a = ids.select(F.col(CLIENT_ID).alias("client_a"), "key")
    b = ids.select(F.col(CLIENT_ID).alias("client_b"), "key")
    return a.join(b, "key").where(F.col("client_a") < F.col("client_b")).select("client_a", "client_b", "key")


def fuzzy_rivals_report(best: DataFrame, selected: DataFrame) -> DataFrame:
    """Best-per-client rows that lost their company to a rival."""
    winners = selected.select(
        F.col(REGISTRY_ID), F.col(CLIENT_ID).alias("winner"), F.col("score").alias("winner_score")
    )
    lost = best.join(
        selected.select(CLIENT_ID, REGISTRY_ID), [CLIENT_ID, REGISTRY_ID], "left_anti"
    )
    return lost.join(winners, REGISTRY_ID, "left").select(CLIENT_ID, REGISTRY_ID, "score", "winner", "winner_score")


def enrichment_consistency(picks: DataFrame, cards: DataFrame) -> DataFrame:
    """ICE lookups whose picked card lacks an ICE or carries another one."""
    ice_picks = picks.where(F.col("search_type") == "ice")
    picked = ice_picks.join(cards, ["search_type", "query", "position"], "inner")
    card_ice = F.col("fields").getItem("ice")
    return picked.where(
        card_ice.isNull() | (normalize_key(card_ice) != normalize_key(F.col("query")))
    ).select("query", "position", card_ice.alias("card_ice"))
