"""Matching: exact identifier stages, the fuzzy name stage, and the cascade.

All match tables share one flat schema (``MATCH_COLUMNS``); the cascade adds
``stage``. ``as_of`` is the match time written on every row, so a rerun of the
same run produces the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.functions.text import edit_similarity, is_missing_value, is_usable_key, normalize_key
from firmlink.operators.blocking import name_candidates, top_k_candidates
from firmlink.operators.prepare import CLIENT_ID, REGISTRY_ID
from firmlink.params import DEFAULT_PARAMS, MatchParams
from firmlink.session import stored
from firmlink.sources.tables import MATCH_COLUMNS

EVIDENCE = ("rc_and_ct", "sigle", "ice")
# Tie order shared by the greedy selections, after score, distance and ids.
TIE_COLUMNS = (
    "rs_registry", "rc_and_ct_registry", "sigle_registry", "ice_registry",
    "rs_client", "rc_and_ct_client", "sigle_client", "ice_client",
)
SCORED_COLUMNS = tuple(c for c in MATCH_COLUMNS if c != "match_time")
STAGED_COLUMNS = ("numero_personne_host", "bilid", "stage", *MATCH_COLUMNS[2:])


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    """The run's match time as a timestamp literal (now when not given)."""
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        return F.to_timestamp(F.lit(as_of))
    return F.lit(as_of).cast("timestamp")


# ---------------------------------------------------------------- exact


def exact_match(
    clients: DataFrame, registry: DataFrame, column: str, as_of=None
) -> DataFrame:
    """Every client row and registry row whose normalized ``column`` keys are
    equal and usable; many-to-many, score 1.0, distance 0.0.

    Unusable keys (null, empty, 'null', all zeros) are removed before the
    join, so a shared placeholder never produces a cross product; real
    hot keys are left to adaptive execution's skew-join splitting.
    """
    c = clients.select(
        F.col(CLIENT_ID), normalize_key(F.col(column)).alias("_k"),
        *[F.col(e).alias(f"{e}_client") for e in EVIDENCE],
        F.col("raison_sociale").alias("rs_client"),
    ).where(is_usable_key("_k"))
    r = registry.select(
        F.col(REGISTRY_ID), normalize_key(F.col(column)).alias("_k"),
        *[F.col(e).cast("string").alias(f"{e}_registry") for e in EVIDENCE],
        F.col("raison_sociale").alias("rs_registry"),
    ).where(is_usable_key("_k"))
    return c.join(r, "_k").select(
        CLIENT_ID, REGISTRY_ID,
        F.lit(1.0).alias("score"), F.lit(0.0).alias("jaccardDist"),
        *MATCH_COLUMNS[4:12], as_of_literal(as_of).alias("match_time"),
    )


def matched_ids(matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct client ids and distinct bilids of a match table."""
    return (
        matches.select(CLIENT_ID).distinct(),
        matches.select(REGISTRY_ID).distinct(),
    )


def residue(
    clients: DataFrame, registry: DataFrame, matches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Both sides without any id that occurs in ``matches`` (anti-joins)."""
    mc, mr = matched_ids(matches)
    return (
        clients.join(mc, CLIENT_ID, "left_anti"),
        registry.join(mr, REGISTRY_ID, "left_anti"),
    )


# ---------------------------------------------------------------- fuzzy


def attach_evidence(candidates: DataFrame, clients: DataFrame, registry: DataFrame) -> DataFrame:
    """Candidates with register key, acronym and ICE of both sides (inner joins
    by id, so tied versions multiply rows). Companies come first, so that what is sent to them
    is narrow and a client's candidates end up together."""
    c = clients.select(CLIENT_ID, *[F.col(e).alias(f"{e}_client") for e in EVIDENCE])
    r = registry.select(REGISTRY_ID, *[F.col(e).cast("string").alias(f"{e}_registry") for e in EVIDENCE])
    return candidates.join(r, REGISTRY_ID).join(c, CLIENT_ID).select(
        CLIENT_ID, REGISTRY_ID, "rs_client", "rs_registry",
        "rc_and_ct_client", "rc_and_ct_registry", "sigle_client", "sigle_registry",
        "ice_client", "ice_registry", "jaccardDist",
    )


def similarities(evidence: DataFrame) -> DataFrame:
    """Relative edit similarity of register key, acronym and ICE per pair."""
    return evidence.select(
        CLIENT_ID, REGISTRY_ID,
        *[edit_similarity(f"{e}_client", f"{e}_registry").alias(f"sim_{n}")
          for e, n in zip(EVIDENCE, ("rc", "sigle", "ice"))],
    )


def _points(field: str, weight: float, gate: float) -> Column:
    a, b = F.col(f"{field}_client"), F.col(f"{field}_registry")
    sim = edit_similarity(a, b)
    return F.when(
        ~is_missing_value(a) & ~is_missing_value(b) & (sim > F.lit(gate)), sim * F.lit(weight)
    ).otherwise(F.lit(0.0))


def weighted_score(evidence: DataFrame, params: MatchParams = DEFAULT_PARAMS) -> DataFrame:
    """Evidence rows plus ``score`` = name points + gated RC, acronym and ICE
    points, added in that order; missing fields earn nothing."""
    score = (
        (F.lit(1.0) - F.col("jaccardDist")) * F.lit(params.w_name)
        + _points("rc_and_ct", params.w_rc, params.gate)
        + _points("sigle", params.w_sigle, params.gate)
        + _points("ice", params.w_ice, params.gate)
    )
    return evidence.withColumn("score", score).select(*SCORED_COLUMNS)


def _first_by(df: DataFrame, group: str, order: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """The row of each group with the highest score, then the first under ``order`` (ascending,
    nulls first), as a min over a struct: an aggregate that combines map-side. Each column is
    held once."""
    rest = [c for c in columns if c not in (group, "score", *order)]
    keyed = F.struct((-F.col("score")).alias("_below"), *order, *rest)
    best = df.groupBy(group).agg(F.min(keyed).alias("_best"))
    values = {group: F.col(group), "score": -F.col("_best._below")}
    return best.select(*[values.get(c, F.col(f"_best.{c}")).alias(c) for c in columns])


def best_per_client(scored: DataFrame) -> DataFrame:
    """One row per client: highest score, nearest name, smallest bilid, then
    the evidence columns (nulls first)."""
    return _first_by(scored, CLIENT_ID, ("jaccardDist", REGISTRY_ID, *TIE_COLUMNS), SCORED_COLUMNS)


def one_to_one(best: DataFrame, as_of=None) -> DataFrame:
    """One row per bilid among the clients' best rows: highest score, then
    smallest client id. Losers get no second choice."""
    return _first_by(best, REGISTRY_ID, (CLIENT_ID, *TIE_COLUMNS), SCORED_COLUMNS).withColumn(
        "match_time", as_of_literal(as_of)
    ).select(*MATCH_COLUMNS)


@dataclass
class FuzzyResult:
    matches: DataFrame
    candidates: DataFrame  # scored top-k candidates
    best: DataFrame  # best row per client before the one-to-one pass


def fuzzy_match(
    clients: DataFrame,
    registry: DataFrame,
    as_of=None,
    params: MatchParams = DEFAULT_PARAMS,
    candidates: DataFrame | None = None,
    folder: str | None = None,
) -> FuzzyResult:
    """Name-similarity stage: candidates below the distance threshold, the
    top k per client, evidence, score, best per client, then one per bilid.

    ``candidates`` are rows of ``name_candidates`` found before; without them
    the names are searched. The scored candidates are written to ``folder``,
    or where that is not given to a fresh one."""
    if candidates is None:
        top = name_candidates(clients, registry, params, nearest=params.top_k)
    else:
        top = top_k_candidates(candidates, params.top_k)
    # The scored candidates (at most top_k per client) feed both the match
    # selection and the candidate output: store them once, so the
    # candidate search runs once however many outputs are written.
    scored = stored(weighted_score(attach_evidence(top, clients, registry), params), "scored_candidates", folder)
    best = best_per_client(scored)
    if params.min_score > 0:
        best = best.where(F.col("score") >= F.lit(params.min_score))
    return FuzzyResult(one_to_one(best, as_of), scored, best)


def fuzzy_output(result: FuzzyResult) -> DataFrame:
    """Matches (kind 'match') and scored candidates (kind 'candidate', no time)."""
    m = result.matches.select(F.lit("match").alias("kind"), *MATCH_COLUMNS)
    c = result.candidates.select(
        F.lit("candidate").alias("kind"), *SCORED_COLUMNS,
        F.lit(None).cast("timestamp").alias("match_time"),
    )
    return m.unionByName(c)


# -------------------------------------------------------------- cascade


@dataclass
class CascadeResult:
    matches: DataFrame  # STAGED_COLUMNS
    fuzzy: FuzzyResult
    residue_clients: DataFrame  # input of the fuzzy stage
    residue_registry: DataFrame
    _persisted: list[DataFrame] = field(default_factory=list)

    def release(self) -> None:
        """Unpersist the residues kept for the stages."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()


def with_stage(matches: DataFrame, stage: str) -> DataFrame:
    return matches.select(CLIENT_ID, REGISTRY_ID, F.lit(stage).alias("stage"), *MATCH_COLUMNS[2:])


def match_cascade(
    clients: DataFrame,
    registry: DataFrame,
    as_of=None,
    params: MatchParams = DEFAULT_PARAMS,
    persist: bool = False,
    candidates_folder: str | None = None,
) -> CascadeResult:
    """Exact ICE, then exact register key on what is left, then fuzzy names
    on what is left after that. No id appears in two stages.

    With ``persist`` the residues are cached (memory and disk) because each
    feeds several branches; call ``release()`` after the last action.
    Without it, Spark reuses the identical shuffles within one action.
    ``candidates_folder`` is where the fuzzy stage keeps its scored candidates.
    """
    kept: list[DataFrame] = []

    def hold(df: DataFrame) -> DataFrame:
        if persist:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
            kept.append(df)
        return df

    ice = exact_match(clients, registry, "ice", as_of)
    c1, r1 = residue(clients, registry, ice)
    c1, r1 = hold(c1), hold(r1)
    rc = exact_match(c1, r1, "rc_and_ct", as_of)
    c2, r2 = residue(c1, r1, rc)
    c2, r2 = hold(c2), hold(r2)
    fz = fuzzy_match(c2, r2, as_of, params, folder=candidates_folder)
    matches = (
        with_stage(ice, "ice")
        .unionByName(with_stage(rc, "rc"))
        .unionByName(with_stage(fz.matches, "fuzzy"))
    )
    return CascadeResult(matches, fz, c2, r2, kept)


def union_stages(ice: DataFrame, rc: DataFrame, fuzzy: DataFrame) -> DataFrame:
    """Bag union by name of three match tables, tagged with their stage."""
    return (
        with_stage(ice, "ice")
        .unionByName(with_stage(rc, "rc"))
        .unionByName(with_stage(fuzzy, "fuzzy"))
    )


def iterative_fuzzy_rounds(
    clients: DataFrame,
    registry: DataFrame,
    as_of,
    folder: str,
    params: MatchParams = DEFAULT_PARAMS,
) -> DataFrame:
    """Fuzzy rounds until one matches nothing: round r + 1 runs on the rows
    whose ids no earlier round matched. Output: MATCH_COLUMNS plus
    ``round``.

    Names are searched once: the pairs of a later round are those of the first
    without the ids matched since. Pairs and each round's matches are written
    under ``folder``, so a lost executor recomputes only the current round.
    """
    spark = clients.sparkSession
    name_candidates(clients, registry, params).write.mode("overwrite").parquet(f"{folder}/pairs/0")
    pairs = spark.read.parquet(f"{folder}/pairs/0")
    rnd = 0
    while True:
        rnd += 1
        found = fuzzy_match(clients, registry, as_of, params, pairs).matches
        path = f"{folder}/matches/round={rnd}"
        found.write.mode("overwrite").parquet(path)
        found = spark.read.parquet(path)
        if found.limit(1).count() == 0:
            break
        settled_clients, settled_companies = matched_ids(found)
        pairs = pairs.join(settled_clients, CLIENT_ID, "left_anti").join(settled_companies, REGISTRY_ID, "left_anti")
        pairs.write.mode("overwrite").parquet(f"{folder}/pairs/{rnd}")
        pairs = spark.read.parquet(f"{folder}/pairs/{rnd}")
    rounds = spark.read.parquet(f"{folder}/matches")
    return rounds.select(F.col("round").cast("int").alias("round"), *MATCH_COLUMNS)
