"""Incremental maintenance of an exact model by counting only changed baskets.

*Tracked counts* (``items``, ``freq``, ``is_frequent``) cover the empty set, every single item, the
frequent and near-frequent itemsets, and the border of candidates one item longer. An untracked
itemset can become frequent only after a border itemset does (Thomas et al., 1997). Until then,
historical baskets do not need to be rescanned.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketmine.execution import materialize, materialize_with_metrics
from basketmine.functions.thresholds import support_count
from basketmine.operators.baskets import to_weighted_baskets
from basketmine.operators.counting import (
    count_itemsets,
    extensions,
    uncounted_extensions,
)
from basketmine.operators.items import Census, rank_items
from basketmine.operators.mining import mine_anchors

# Track itemsets down to this fraction of the threshold so typical drift stays within the border.
_SUPPORT_SLACK_FACTOR = 0.85


def update_item_counts(counts: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply basket changes, whose ``weight`` may be negative, to the counts per ``item``. The null
    item holds the total basket count. Items whose count falls to zero are dropped."""
    changes = to_weighted_baskets(changes, signed=True)
    item_deltas = changes.selectExpr("explode(concat(items, array(NULL)))", "weight")
    combined = counts.select("item", "freq").union(item_deltas)
    return combined.groupBy("item").agg(expr("sum(freq) AS freq")).filter("freq > 0")


def track_itemsets(baskets: DataFrame, min_support: float) -> DataFrame:
    """Compute the tracked counts for ``baskets`` from scratch."""
    item_stats = Census.of(baskets)
    relaxed_threshold = math.ceil(
        _SUPPORT_SLACK_FACTOR * support_count(item_stats.n_baskets, min_support)
    )
    ranked_items = rank_items(item_stats.frequent(0, relaxed_threshold))
    tracked = mine_anchors(baskets, ranked_items, ranked_items)
    counts = _to_singleton_itemsets(item_stats.tallies).union(
        count_itemsets(baskets, extensions(tracked))
    )
    return _flag_frequent(counts, item_stats.n_baskets, min_support)


def refresh_itemsets(
    tracked: DataFrame, changes: DataFrame, baskets: DataFrame, min_support: float
) -> DataFrame:
    """Apply ``changes`` to the tracked counts; a negative ``weight`` retracts a basket.
    ``baskets`` is the full updated snapshot and is read only if new candidates need counting.
    """
    changes = materialize(changes.select("items", "weight"))
    singletons = tracked.filter("size(items) < 2").selectExpr(
        "get(items, 0) AS item", "freq"
    )
    singletons = _to_singleton_itemsets(update_item_counts(singletons, changes))
    multi_item = tracked.filter("size(items) > 1").selectExpr("items", "freq AS before")
    multi_item = count_itemsets(changes, multi_item).selectExpr(
        "items", "before + freq"
    )
    counts, metrics = materialize_with_metrics(
        singletons.union(multi_item), n="sum(IF(size(items) = 0, freq, 0))"
    )
    counts = _flag_frequent(counts, metrics["n"] or 0, min_support)
    if uncounted_extensions(counts, "is_frequent").isEmpty():
        return counts
    return track_itemsets(baskets, min_support)


def _to_singleton_itemsets(item_counts: DataFrame) -> DataFrame:
    return item_counts.selectExpr("array_compact(array(item)) AS items", "freq")


def _flag_frequent(counts: DataFrame, n_baskets: int, min_support: float) -> DataFrame:
    threshold = support_count(n_baskets, min_support)
    return counts.selectExpr(
        "items", "freq", f"size(items) > 0 AND freq >= {threshold} AS is_frequent"
    )
