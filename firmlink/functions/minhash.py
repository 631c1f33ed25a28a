"""Seeded MinHash over bigram arrays, as Spark array expressions.

Hash function i of seed s maps a bigram g to xxhash64(s * 1_000_003 + i, g);
the signature entry is the minimum over the set. Equal sets get equal
signatures, repeated bigrams change nothing, and the values depend only on
the seed, never on partitioning or process.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlink.functions.text import computed_once


def _hash_seed(seed: int, i: int) -> int:
    return seed * 1_000_003 + i


def _hasher(s: int):
    # One-argument lambda: F.transform passes (element, index) to a
    # two-argument one, which would hash positions instead of bigrams.
    return lambda g: F.xxhash64(F.lit(s), g)


def minhash_signature(grams: Column, n: int = 48, seed: int = 17) -> Column:
    """array<bigint> of ``n`` MinHash values of a non-empty string array."""
    return computed_once(grams, lambda g: F.array(*[F.array_min(F.transform(g, _hasher(_hash_seed(seed, i)))) for i in range(n)]))


def band_keys(signature: Column, bands: int, rows_per_band: int) -> Column:
    """array<bigint> with one hash per band of consecutive signature rows."""
    return F.array(
        *[
            F.xxhash64(F.lit(b), F.slice(signature, b * rows_per_band + 1, rows_per_band))
            for b in range(bands)
        ]
    )


def signature_agreement(a: Column, b: Column) -> Column:
    """Fraction of positions where two equal-length signatures agree."""
    same = F.zip_with(a, b, lambda x, y: F.when(x == y, 1).otherwise(0))
    return F.aggregate(same, F.lit(0), lambda acc, x: acc + x).cast("double") / F.size(a)
