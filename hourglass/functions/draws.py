"""Deterministic pseudo-random draws computed from (seed, row id, draw number).

Hashing the row identity instead of using a random generator per task makes
every draw independent of how the rows are partitioned or re-executed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, row_id: Column, draw: int) -> Column:
    """A double uniform on [0, 1), from 53 bits of xxhash64(seed, id, draw)."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), row_id.cast("bigint"), F.lit(draw).cast("int"))
    return (h.bitwiseAND(F.lit(_MANTISSA))).cast("double") / F.lit(float(1 << 53))


def pick_index(u: Column, size: Column) -> Column:
    """An index uniform on [0, size) from a uniform draw."""
    return F.least(F.floor(u * size), size - 1).cast("bigint")
