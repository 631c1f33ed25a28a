"""Name blocking: candidate pairs whose bigram Jaccard distance is below a
threshold, found exactly (by counting shared bigrams) or approximately (MinHash bands).

Both modes first reduce each side to its distinct bigram sets, so repeated
or equal-looking names are compared once, and end with an exact Jaccard
check, so an output pair always carries its true distance.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmlink.functions.minhash import band_keys, minhash_signature
from firmlink.functions.text import jaccard_distance, name_features
from firmlink.operators.set_search import near_sets, nearest_rows
from firmlink.params import DEFAULT_PARAMS, MatchParams
from firmlink.session import busy_tasks, stored


def name_rows(df: DataFrame, id_col: str, stop_words=None) -> DataFrame:
    """(id, name, skey) for every row with a non-empty bigram set.

    skey, the concatenation of the sorted bigrams, is the set. Each different
    name is cleaned once, and the result is stored: a filter on an unstored
    result would clean names again.
    """
    rows = stored(df.select(F.col(id_col).alias("id"), F.col("raison_sociale").alias("name")).where(F.col("name").isNotNull()), "name_rows")
    names = rows.select("name").repartition(busy_tasks(df.sparkSession), "name").distinct()
    cleaned = stored(names.select("name", F.array_join(name_features(F.col("name"), stop_words), "").alias("skey")), "cleaned_names")
    return rows.join(cleaned.where("skey != ''"), "name").select("id", "name", "skey")


def _bigrams(skey: F.Column) -> F.Column:
    return F.transform(F.sequence(F.lit(1), F.length(skey) - 1, F.lit(2)), lambda i: F.substring(skey, i, 2))


def set_pairs_lsh(
    sets_c: DataFrame,
    sets_r: DataFrame,
    max_distance: float = 0.5,
    seed: int = 17,
    bands: int = 20,
    rows_per_band: int = 3,
) -> DataFrame:
    """Approximate ``near_sets`` by MinHash banding.

    Two sets become a candidate when all ``rows_per_band`` MinHash values of
    some band agree; at similarity s that happens with probability
    1 - (1 - s**r)**b (93% at 0.5 and above 99.99% at 0.8 for 20 bands of 3).
    Each pair is emitted at its first agreeing band only, then verified
    exactly, so no pair carries a wrong distance.
    """
    n_hashes = bands * rows_per_band

    def banded(sets: DataFrame) -> DataFrame:
        sig = sets.select(
            "skey", "grams", minhash_signature(F.col("grams"), n_hashes, seed).alias("sig")
        )
        keyed = sig.select("skey", "grams", band_keys(F.col("sig"), bands, rows_per_band).alias("bk"))
        return keyed.select("skey", "grams", "bk", F.posexplode("bk").alias("band", "key"))

    bc = banded(sets_c).alias("c")
    br = banded(sets_r).alias("r")
    first_band = F.array_position(
        F.zip_with(F.col("c.bk"), F.col("r.bk"), lambda x, y: x == y), True
    ) - 1
    dist = jaccard_distance(F.col("c.grams"), F.col("r.grams"))
    # The exact distance test goes last in the join condition, after the
    # cheap band checks, so no later filter is pushed in ahead of them.
    cond = (
        (F.col("c.band") == F.col("r.band"))
        & (F.col("c.key") == F.col("r.key"))
        & (F.col("c.band") == first_band)
        & (dist < F.lit(max_distance))
    )
    return bc.join(br, cond, "inner").select(
        F.col("c.skey").alias("skey_c"), F.col("r.skey").alias("skey_r"), dist.alias("jaccardDist"),
    )


def name_candidates(
    clients: DataFrame,
    registry: DataFrame,
    params: MatchParams = DEFAULT_PARAMS,
    nearest: int | None = None,
) -> DataFrame:
    """Client and registry row pairs with name distance below ``params.max_distance``.

    Inputs carry ``numero_personne_host`` / ``bilid`` and ``raison_sociale``.
    Output: numero_personne_host, bilid, rs_client, rs_registry, jaccardDist;
    a repeated input row repeats its pairs.

    With ``nearest``, only that many rows per client are returned, in the order
    of ``top_k_candidates``. They are cut once per client name before the rows of
    the clients with that name are built: a row outside its name's nearest is
    outside those of every such client. For the same reason only as many rows of
    each company name take part, however many companies share it.
    """
    # Name rows feed the set search and the expansion back to rows, so they are stored too.
    rc = stored(name_rows(clients, "numero_personne_host", params.stop_words), "client_names")
    rr = stored(name_rows(registry, "bilid", params.stop_words), "company_names")
    sc = rc.select("skey").distinct()
    c = rc.select(F.col("skey").alias("skey_c"), F.col("id").alias("numero_personne_host"), F.col("name").alias("rs_client"))
    if nearest is not None:
        rr = _first_rows(rr, "skey", ["id", "name"], nearest)
    if params.search == "exact" and nearest is not None:
        # A client's rows are brought together while its nearest companies are still one array.
        near = c.join(nearest_rows(sc, rr, params.max_distance, nearest), "skey_c").repartition("numero_personne_host")
        rows = near.select("numero_personne_host", "rs_client", F.inline("near").alias("jaccardDist", "bilid", "rs_registry"))
        return top_k_candidates(rows.select("numero_personne_host", "bilid", "rs_client", "rs_registry", "jaccardDist"), nearest)
    if params.search == "exact":
        pairs = near_sets(sc, rr.select("skey").distinct(), params.max_distance)
    elif params.search == "minhash":
        sets = [side.withColumn("grams", _bigrams(F.col("skey"))) for side in (sc, rr.select("skey").distinct())]
        pairs = set_pairs_lsh(*sets, params.max_distance, params.seed, params.bands, params.rows_per_band)
    else:
        raise ValueError(f"unknown search {params.search!r}")
    r = rr.select(F.col("skey").alias("skey_r"), F.col("id").alias("bilid"), F.col("name").alias("rs_registry"))
    near = pairs.join(r, "skey_r")
    if nearest is not None:
        near = _first_rows(near, "skey_c", ["jaccardDist", "bilid", "rs_registry"], nearest)
    rows = near.join(c, "skey_c").select("numero_personne_host", "bilid", "rs_client", "rs_registry", "jaccardDist")
    return rows if nearest is None else top_k_candidates(rows, nearest)


def _first_rows(rows: DataFrame, group: str, order: list[str], k: int) -> DataFrame:
    """The first ``k`` rows of each group. The filter on the row number trims
    each group before the shuffle, so a large group stays small."""
    place = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= k).drop("_place")


def top_k_candidates(candidates: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows per client: distance, then bilid, rs_registry,
    rs_client in text order."""
    return _first_rows(candidates, "numero_personne_host", ["jaccardDist", "bilid", "rs_registry", "rs_client"], k)


def lsh_recall_bound(similarity: float, bands: int = 20, rows_per_band: int = 3) -> float:
    """Probability that a pair at the given similarity shares a band."""
    return 1.0 - math.pow(1.0 - math.pow(similarity, rows_per_band), bands)
