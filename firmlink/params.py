"""Matching parameters shared by the operators."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class MatchParams:
    """Thresholds and weights of the fuzzy stage.

    max_distance: name pairs are candidates when their bigram Jaccard
        distance is strictly below this value.
    top_k: candidates kept per client before scoring.
    gate: a register, acronym or ICE similarity earns points only when it
        is strictly above this value.
    weights: name, register key, acronym and ICE weights of the score.
    min_score: matches scoring below this are dropped (0 keeps all).
    search: how name pairs are found, 'exact' or 'minhash'.
    seed, bands, rows_per_band: of the MinHash search.
    """

    max_distance: float = 0.5
    top_k: int = 10
    gate: float = 0.65
    w_name: float = 0.45
    w_rc: float = 0.20
    w_sigle: float = 0.05
    w_ice: float = 0.30
    min_score: float = 0.0
    search: str = "exact"
    seed: int = 17
    bands: int = 20
    rows_per_band: int = 3
    stop_words: tuple[str, ...] | None = field(default=None)


DEFAULT_PARAMS = MatchParams()
