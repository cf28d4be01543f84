"""Bounded sampling for fitting models on a single node."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

_HASH_BUCKETS = 1 << 50


def bounded_sample(df: DataFrame, key: str, n: int) -> DataFrame:
    """Sample up to ``n`` rows, chosen and ordered by a hash of ``key``, regardless of partitioning.

    Pre-filters to roughly ``2 * n`` rows, so the sort stays small with any number of tasks.
    """
    hash_bucket = pmod(xxhash64(key), _HASH_BUCKETS)
    fraction = min(1.0, (2 * n + 100) / max(df.count(), 1))
    return (
        df.filter(hash_bucket < fraction * _HASH_BUCKETS).orderBy(hash_bucket).limit(n)
    )
