"""Match probabilities from weights that no label teaches.

Each field of a candidate pair agrees, differs or is missing. Matches agree more often
than other pairs, and expectation maximisation tells the two groups apart from how
often the agreements occur together. It works on the counts of the few possible
patterns of agreement, so its cost does not depend on the number of pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmlink.functions.text import edit_similarity, is_missing_value
from firmlink.operators.matching import EVIDENCE
from firmlink.operators.prepare import CLIENT_ID, REGISTRY_ID

FIELDS = ("name", "rc", "sigle", "ice")


@dataclass(frozen=True)
class MatchWeights:
    """matches: share of pairs that are matches. in_matches, in_others: how often each field agrees there."""

    matches: float = 0.1
    in_matches: tuple[float, ...] = (0.9,) * len(FIELDS)
    in_others: tuple[float, ...] = (0.1,) * len(FIELDS)

    def probability(self, agrees: tuple[bool | None, ...]) -> float:
        """Chance that a pair with these agreements is a match; missing fields say nothing."""
        match, other = self.matches, 1 - self.matches
        for a, m, u in zip(agrees, self.in_matches, self.in_others):
            if a is not None:
                match, other = match * (m if a else 1 - m), other * (u if a else 1 - u)
        return match / (match + other) if match + other else 0.0

    def farthest(self, other: MatchWeights) -> float:
        """The largest difference of any value."""
        mine, theirs = ((w.matches, *w.in_matches, *w.in_others) for w in (self, other))
        return max(abs(a - b) for a, b in zip(mine, theirs))


def agreements(evidence: DataFrame, gate: float = 0.65) -> DataFrame:
    """Ids and, per field, whether both sides agree: similarity above ``gate``, null when a side is missing."""
    def agrees(field: str) -> Column:
        a, b = f"{field}_client", f"{field}_registry"
        return F.when(~is_missing_value(a) & ~is_missing_value(b), edit_similarity(a, b) > gate)

    found = [(1 - F.col("jaccardDist")) > gate, *map(agrees, EVIDENCE)]
    return evidence.select(CLIENT_ID, REGISTRY_ID, *[c.alias(f"{f}_agrees") for c, f in zip(found, FIELDS)])


def estimate_weights(patterns: dict[tuple[bool | None, ...], int], start: MatchWeights = MatchWeights(), tolerance: float = 1e-6) -> MatchWeights:
    """Weights under which the counted ``patterns`` of agreement are likeliest, searched from ``start``.

    Stops after the first round that changes no value by more than ``tolerance``. A
    value without any pair to learn from stays as it is.
    """
    total, weights = sum(patterns.values()), start
    while total:
        chance = {p: weights.probability(p) for p in patterns}

        def share(field: int, old: float, of_matches: bool) -> float:
            held = [(p[field], n * (chance[p] if of_matches else 1 - chance[p])) for p, n in patterns.items() if p[field] is not None]
            whole = sum(w for _, w in held)
            return sum(w for agrees, w in held if agrees) / whole if whole else old

        new = replace(
            weights, matches=sum(n * chance[p] for p, n in patterns.items()) / total,
            in_matches=tuple(share(i, m, True) for i, m in enumerate(weights.in_matches)),
            in_others=tuple(share(i, u, False) for i, u in enumerate(weights.in_others)),
        )
        moved, weights = new.farthest(weights), new
        if moved <= tolerance:
            break
    return weights


def match_probabilities(evidence: DataFrame, weights_path: str, gate: float = 0.65) -> DataFrame:
    """Every candidate row with its agreements and match probability.

    ``evidence`` are rows of ``attach_evidence``. The estimated weights are written to
    ``weights_path`` as (field, in_matches, in_others); the row 'all' holds the share
    of matches.
    """
    spark, columns = evidence.sparkSession, [f"{f}_agrees" for f in FIELDS]
    rows = agreements(evidence, gate)
    # Each field has at most three states, so there are at most 81 patterns.
    patterns = {tuple(r)[:-1]: r["count"] for r in rows.groupBy(*columns).count().collect()}
    weights = estimate_weights(patterns)
    table = [("all", weights.matches, 1 - weights.matches), *zip(FIELDS, weights.in_matches, weights.in_others)]
    spark.createDataFrame(table, "field string, in_matches double, in_others double").write.parquet(weights_path)
    known = spark.createDataFrame(
        [(*p, weights.probability(p)) for p in patterns], ", ".join(f"p_{c} boolean" for c in columns) + ", probability double"
    )
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"p_{c}"))
    return rows.join(F.broadcast(known), same).select(CLIENT_ID, REGISTRY_ID, *columns, "probability")
