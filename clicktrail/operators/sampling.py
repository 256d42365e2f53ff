"""Reproducible random samples that do not depend on partitioning."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.schema import EVENT_KEY

_UNIT = float(1 << 53)


def uniform_hash(seed: int, cols: Sequence[str]) -> Column:
    """A value in [0, 1) drawn from a 64-bit hash of the seed and the columns.

    The same row and seed give the same value on any executor and with any
    partitioning, unlike per-partition random generators.
    """
    h = F.xxhash64(F.lit(seed), *[F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols])
    return F.pmod(h, F.lit(1 << 53)) / F.lit(_UNIT)


def sample_by_region(
    cleaned: DataFrame,
    fraction: float = 0.01,
    seed: int = 42,
    fractions: Mapping[str, float] | None = None,
    key: Sequence[str] = EVENT_KEY,
) -> DataFrame:
    """Keep each cleaned event independently with its region's probability.

    Cleaned events are unique per event key, so hashing the key (with the
    seed) gives each row its own draw. `fractions` overrides the default
    fraction for named regions.
    """
    p: Column = F.lit(fraction)
    for region, f in (fractions or {}).items():
        p = F.when(F.col("region") == region, F.lit(f)).otherwise(p)
    return cleaned.filter(uniform_hash(seed, key) < p)
