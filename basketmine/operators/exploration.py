"""Exploratory analysis of baskets and models for choosing a support threshold."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from basketmine.execution import materialize_with_metrics
from basketmine.functions.sets import array_literal
from basketmine.functions.thresholds import MIN_CONFIDENCE, support_count
from basketmine.operators.counting import count_itemsets
from basketmine.operators.mining import mine
from basketmine.operators.rules import confident_rules


def size_quantiles(
    baskets: DataFrame, by: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return ``n_baskets``, ``max_size`` and basket size percentiles (e.g. ``p90``) per group.

    Basket sizes have low cardinality, so an exact histogram is smaller than a quantile sketch.
    """
    histogram = baskets.groupBy(*by, expr("size(items) AS size")).count()
    partition_clause = f"PARTITION BY {', '.join(by)}"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(count) OVER ({partition_clause} ORDER BY size) AS n_up_to",
        f"sum(count) OVER ({partition_clause}) AS total",
    )
    return cumulative.groupBy(*by).agg(
        expr("sum(count) AS n_baskets"),
        expr("max(size) AS max_size"),
        *(
            expr(f"min(IF(100 * n_up_to >= {p} * total, size, NULL)) AS p{p}")
            for p in percentiles
        ),
    )


def support_sweep(
    baskets: DataFrame,
    supports: Sequence[float],
    min_count: int = 1,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Count the itemsets and rules at each ``support``, mining once at the lowest threshold."""
    model = mine(baskets, min(supports), min_count=min_count)
    itemset_sizes = model.itemsets.selectExpr("freq", "size(items) AS size")
    rules = confident_rules(model.itemsets, min_confidence).select("freq", "confidence")
    struct_exprs = []
    for support in supports:
        threshold = support_count(model.census.n_baskets, support, min_count)
        filter_clause = f"FILTER (WHERE freq >= {threshold})"
        struct_exprs.append(
            f"""struct({support!r}D AS support, {threshold}L AS min_count,
                count(size) {filter_clause} AS n_itemsets,
                count(IF(size = 1, 1, NULL)) {filter_clause} AS n_items,
                coalesce(max(size) {filter_clause}, 0) AS max_size,
                coalesce(sum(nullif(size, 1)) {filter_clause}, 0) AS n_rules,
                count(confidence) {filter_clause} AS n_confident)"""
        )
    combined = itemset_sizes.unionByName(rules, allowMissingColumns=True)
    return combined.selectExpr(f"inline(array({', '.join(struct_exprs)}))")


def itemset_drift(
    baskets: DataFrame, period_col: str, min_support: float, min_count: int = 1
) -> DataFrame:
    """Compute the support in every period of each itemset that is frequent in at least one.

    ``period_col`` is a date column. ``growth`` is ``support`` divided by the previous period's
    support, or null if that is zero or missing.
    """
    model = mine(baskets, min_support, min_count=min_count, by=[period_col])
    totals = model.census.totals
    # Safe to collect: there is one row per period, regardless of the number of baskets.
    periods = [row.asDict() for row in totals.collect()]
    exploded_periods = inline(array_literal(periods, totals.schema.simpleString()))
    itemset_periods = (
        model.itemsets.select("items").distinct().select("items", exploded_periods)
    )
    counts = count_itemsets(baskets, itemset_periods, by=[period_col])
    previous_support = f"lag(support) OVER (PARTITION BY items ORDER BY {period_col})"
    return counts.selectExpr(
        "items", period_col, "freq", "freq / n_baskets AS support"
    ).selectExpr("*", f"try_divide(support, {previous_support}) AS growth")


def approx_itemsets(
    df: DataFrame,
    min_support: float,
    max_error: float,
    failure_prob: float = 1e-7,
    to_baskets: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Estimate itemset ``support`` from a sample sized by the error bound, not the input size.

    By Hoeffding's bound, any single estimate is off by more than ``max_error`` with probability
    below ``failure_prob``. Rows are sampled by ``basket_id`` before ``to_baskets`` parses them. If
    it rejects too many, sampling is retried with a larger fraction.
    """
    min_sample_size = math.ceil(math.log(2 / failure_prob) / (2 * max_error**2))
    fraction = 1.1 * min_sample_size / max(df.count(), 1)
    while True:
        raw_sample = df.filter(
            f"shiftrightunsigned(xxhash64(basket_id), 11) < {fraction * 2**53!r}D"
        )
        sample, metrics = materialize_with_metrics(
            to_baskets(raw_sample).select("items"), n="count(items)"
        )
        if metrics["n"] >= min_sample_size or fraction >= 1:
            itemsets = mine(sample, min_support).itemsets
            return itemsets.selectExpr("items", f"freq / {metrics['n']} AS support")
        fraction *= 1.1 * min_sample_size / max(metrics["n"], 1)
