"""Default job settings and helpers that convert a support fraction to a minimum count."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The miner's default support, then the jobs' support, rule confidence, sample fraction and seed.
DEFAULT_SUPPORT = 0.3
JOB_SUPPORT = 0.092
MIN_CONFIDENCE = 0.8
SAMPLE_FRACTION = 0.02
SAMPLE_SEED = 810


def validate_fraction(name: str, value: float) -> float:
    """Return ``value`` as a float, or raise ``ValueError`` if it is not in [0, 1]."""
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie in [0, 1], not {value}")
    return float(value)


def support_count(n_baskets: int, min_support: float, min_count: int = 1) -> int:
    """Return the minimum number of baskets, out of ``n_baskets``, that must contain an itemset.

    The product uses double precision, as in Spark ML, so 7% of 100 baskets rounds up to 8, not 7.
    """
    return max(
        min_count, math.ceil(validate_fraction("min_support", min_support) * n_baskets)
    )


def support_count_column(
    n_baskets_col: str, min_support: float, min_count: int = 1
) -> Column:
    """Compute :func:`support_count` for a column of basket counts."""
    support = validate_fraction("min_support", min_support)
    return expr(f"greatest({min_count}L, ceil({support!r}D * {n_baskets_col}))")
