"""Deterministic pseudo-random values.

Each value is a hash of a seed, a salt and the row's keys. Unlike with ``F.rand``, results are therefore
reproducible across task retries, repartitioning and reruns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from visionframe.defaults import SEED


def uniform(salt: str, *keys: Column, seed: int = SEED) -> Column:
    """Return a uniform value in [0, 1) that is independent for each salt and combination of keys."""
    return (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), *keys), 11) / 2.0**53
    )
