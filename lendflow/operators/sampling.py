"""Reproducible sampling decided per key, not per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def keep_with_probability(key: Column, fraction: float, seed: int) -> Column:
    """True for about ``fraction`` of the distinct keys, the same for every row of a key.

    The key is hashed with the seed (xxHash64) into 2**30 buckets and kept
    when its bucket falls below ``fraction`` of them. The result depends only
    on the key and the seed, so reruns and any partitioning give the same
    sample, and the filter can run before any shuffle.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_BUCKETS))
    return bucket < F.lit(int(fraction * _BUCKETS))
