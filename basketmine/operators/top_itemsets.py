"""Top-k and high-revenue itemset mining, neither of which needs a support threshold."""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from basketmine.execution import Lookup, materialize, materialize_with_metrics
from basketmine.functions.sets import join_with_spaces
from basketmine.operators.baskets import (
    compact_baskets,
    prune_baskets,
    to_weighted_baskets,
)
from basketmine.operators.items import Census, frequent_items, rank_items
from basketmine.operators.mining import mine_anchors
from basketmine.operators.ordering import with_row_number
from basketmine.operators.pairs import pair_counts, with_item_counts


def top_k_itemsets(baskets: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent itemsets of two or more items, ranked by ``place``.

    Ties are broken by fewer items, then by string representation, so every itemset ranks below its
    subsets. This prunes the search in two ways: a top-k itemset has fewer than ``k`` eligible
    subsets, and the current top k set the threshold for longer itemsets. The maximum size only
    doubles per pass, so a heavily duplicated long basket cannot cause a combinatorial explosion.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    stats = Census.of(baskets)
    # Forming k pairs takes over sqrt(2k) items, and an itemset is no more frequent than its items.
    top_items = stats.counts.orderBy(desc("freq")).limit(math.isqrt(2 * k) + 1)
    threshold = min((row.freq for row in top_items.collect()), default=1)
    while True:
        top_k, has_k_results = _mine_top_k(
            baskets, rank_items(stats.frequent(0, threshold)), k
        )
        if has_k_results or threshold == 1:
            numbered = with_row_number(top_k, _ranking_order(), "place")
            return numbered.selectExpr("int(place + 1) AS place", "items", "freq")
        threshold = max(threshold // 4, 1)


def _ranking_order() -> list[Column]:
    return [desc("freq"), F.size("items"), join_with_spaces("items")]


def _mine_top_k(
    baskets: DataFrame, ranked: DataFrame, k: int
) -> tuple[DataFrame, bool]:
    """Return the top itemsets that meet the ``min_count`` in ``ranked``, and whether ``k`` of them
    were found."""
    compacted = materialize(
        compact_baskets(prune_baskets(to_weighted_baskets(baskets), ranked))
    )
    max_size = next(size for size in count(2) if 2 ** (size + 1) - size - 2 > k)
    top_k, anchors, size = None, ranked, 1
    while size < max_size:
        prev_size, size = size, 2 * size if 2 * size + 1 < max_size else max_size
        mined = mine_anchors(compacted, ranked, anchors, max_size=size).drop("anchor")
        mined = mined.filter(f"size(items) > {prev_size}")
        merged = (
            (mined if top_k is None else top_k.union(mined))
            .orderBy(*_ranking_order())
            .limit(k)
        )
        top_k, metrics = materialize_with_metrics(
            merged, n="count(*)", freq="min(freq)"
        )
        if metrics["n"] == k:
            anchors = ranked.withColumn("min_count", expr(f"{metrics['freq'] + 1}L"))
    return top_k, metrics["n"] == k


def high_revenue_itemsets(
    baskets: DataFrame, prices: DataFrame, revenue_divisor: int, min_count: int = 1
) -> DataFrame:
    """Return the itemsets whose ``revenue`` (frequency times summed item ``price``) is positive
    and at least total revenue divided by ``revenue_divisor``. Prices must be integers.

    An itemset can qualify even if its subsets do not, so the search is pruned with two bounds.
    First, the prices of the items that co-occur with an anchor imply a minimum count for its
    itemsets; most anchors cannot reach it and are skipped. Second, an itemset is only extended
    while the remaining candidate items could raise its revenue to the threshold.
    """
    stats = Census.of(baskets)
    prices = Lookup.of(prices.filter("price > 0").select("item", "price"))
    (total,) = (
        prices.join_to(stats.counts, ["item"]).selectExpr("sum(freq * price)").first()
    )
    min_revenue = max(1, -(-(total or 0) // revenue_divisor))
    bounds = _anchor_min_counts(baskets, stats, prices, min_count, min_revenue)
    bounds, metrics = materialize_with_metrics(
        stats.counts.join(bounds, "item"), freq="min(freq)"
    )
    ranked = rank_items(frequent_items(stats.counts, lit(metrics["freq"])))
    ranked = materialize(prices.join_to(ranked, ["item"], "left").fillna(0))
    # The revenue bound is summed in doubles, so allow for floating-point rounding error.
    bounds = bounds.selectExpr(
        "item", "min_count", f"{min_revenue * (1 - 1e-9)!r}D AS min_revenue"
    )
    anchors = materialize(ranked.join(bounds, "item"))
    exploded = mine_anchors(baskets, ranked, anchors).selectExpr(
        "*", "explode_outer(items) AS item"
    )
    return (
        prices.join_to(exploded, ["item"])
        .groupBy("items", "freq")
        .agg(expr("freq * sum(price) AS revenue"))
        .filter(f"revenue >= {min_revenue}")
    )


def _anchor_min_counts(
    baskets: DataFrame, stats: Census, prices: Lookup, min_count: int, min_revenue: int
) -> DataFrame:
    """Compute the ``min_count`` for each anchor ``item`` whose itemsets can reach ``min_revenue``.

    An itemset with frequency f can only contain items that co-occur with its anchor at least f
    times, which gives an upper bound on its price.
    """
    pairs = with_item_counts(pair_counts(baskets, min_count, stats), stats.counts)
    cooccurrences = pairs.selectExpr(
        "IF(freq_a < freq_b, item_a, item_b) AS anchor",
        "IF(freq_a < freq_b, item_b, item_a) AS item",
        "freq",
    ).union(frequent_items(stats.counts, min_count).select("item", "item", "freq"))
    grouped = prices.join_to(cooccurrences, ["item"]).groupBy("anchor", "freq")
    max_price = "sum(price) OVER (PARTITION BY anchor ORDER BY freq DESC)"
    return (
        grouped.agg(expr("sum(price) AS price"))
        .selectExpr(
            "anchor AS item", "freq", f"{min_revenue - 1} DIV {max_price} + 1 AS needed"
        )
        .filter("needed <= freq")
        .groupBy("item")
        .agg(expr(f"greatest(min(needed), {min_count}) AS min_count"))
    )
