"""Sequential pattern mining within carts and across consecutive visits."""

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketmine.execution import (
    Lookup,
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
    get_sort_partitions,
)
from basketmine.functions.sets import drop_last
from basketmine.functions.thresholds import support_count
from basketmine.operators.baskets import item_type
from basketmine.operators.items import Census
from basketmine.operators.ordering import pair_consecutive_rows
from basketmine.operators.pairs import mirror_pairs, pair_counts, with_item_counts


def sequential_patterns(
    steps: DataFrame, min_support: float, min_count: int = 1, long_sequence: int = 5000
) -> DataFrame:
    """Mine frequent subsequences, allowing gaps, and return their ``items`` and ``freq``.

    ``steps`` has a ``sequence_id``, an orderable ``position`` and an ``item``; duplicate rows count
    once. Sequences of ordinary length are collected into arrays and mined with Spark ML's
    PrefixSpan. Outliers longer than ``long_sequence`` steps are never collected: the rest are mined
    assuming the long sequences contain every pattern, and joins then count their actual matches.
    """
    lengths, metrics = materialize_with_metrics(
        steps.groupBy("sequence_id").count(),
        n="count(*)",
        steps="sum(count)",
        longest="max(count)",
    )
    if metrics["n"] == 0:
        return steps.selectExpr("array(item) AS items", "0L AS freq")
    threshold = support_count(metrics["n"], min_support, min_count)
    # Fewer than threshold / 10 sequences can be this long, so the threshold drops only slightly.
    long_seqs = lengths.filter(
        f"count > {max(long_sequence, 10 * metrics['steps'] // threshold)}"
    )
    long_seqs = Lookup.of(long_seqs.selectExpr("sequence_id", "true AS is_long"))
    if long_seqs.n_rows == 0:
        return _run_prefix_span(steps, metrics["n"], threshold, metrics["longest"])
    flagged = long_seqs.join_to(steps, ["sequence_id"], "left")
    candidates = _run_prefix_span(
        flagged.filter("is_long IS NULL"),
        metrics["n"] - long_seqs.n_rows,
        threshold - long_seqs.n_rows,
        metrics["longest"],
    )
    counts = candidates.union(_match_patterns(flagged.filter("is_long"), candidates))
    return (
        counts.groupBy("items")
        .agg(expr("sum(freq) AS freq"))
        .filter(f"freq >= {threshold}")
    )


def _run_prefix_span(
    steps: DataFrame, n_sequences: int, min_count: int, longest: int
) -> DataFrame:
    sequences = (
        steps.repartition(get_shuffle_partitions(steps), "sequence_id")
        .groupBy("sequence_id")
        .agg(expr("sort_array(collect_set(struct(position, item))) AS steps"))
        .selectExpr("transform(steps, step -> array(step.item)) AS sequence")
    )
    # Subtract 0.5 so the fractional support cannot round up to a count above min_count.
    miner = PrefixSpan(
        minSupport=(min_count - 0.5) / n_sequences, maxPatternLength=min(longest, 2**30)
    )
    patterns = miner.findFrequentSequentialPatterns(materialize(sequences))
    return materialize(patterns.selectExpr("flatten(sequence) AS items", "freq"))


def _match_patterns(steps: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return one row (``items``, 1) per pattern and sequence that contains it.

    ``patterns`` must include all of their prefixes. Each iteration matches one more item at its
    earliest position after the previous match, so a sequence stays distributed across tasks.
    """
    steps = materialize(steps.select("sequence_id", "item", "position"))
    patterns = patterns.select(
        "items",
        drop_last("items").alias("prefix"),
        expr("try_element_at(items, -1) AS item"),
    )
    matches = Lookup.of(patterns.filter("size(prefix) = 0")).join_to(steps, ["item"])
    result = patterns.select("items").limit(0)
    while True:
        earliest = matches.groupBy("sequence_id", "items").agg(
            expr("min(position) AS reached")
        )
        earliest = materialize(earliest)
        result = result.union(earliest.select("items"))
        extensions = Lookup.of(
            earliest.withColumnRenamed("items", "prefix").join(patterns, "prefix")
        )
        if extensions.n_rows == 0:
            return result.selectExpr("items", "1L")
        matches = extensions.join_to(
            steps, ["sequence_id", "item"], condition="position > reached"
        )


def next_visit_rules(
    baskets: DataFrame, min_support: float, min_count: int = 1
) -> DataFrame:
    """Count how often (``freq``) shoppers who buy ``item`` buy ``next_item`` on their next visit.

    Baskets are ordered by ``bought_at``, then ``basket_id``. Support is relative to all transitions
    between visits, and ``confidence`` to those whose earlier visit contains the item.
    """
    visits = baskets.filter("shopper_id IS NOT NULL AND bought_at IS NOT NULL")
    # For sizing, each basket appears in two transitions, and even an empty one takes up space.
    n_visits, n_items = visits.selectExpr(
        "count(*)", "2 * nvl(sum(size(items) + 1), 0)"
    ).first()
    order = ["bought_at", "basket_id"]
    n_partitions = get_sort_partitions(visits, n_items)
    transitions = pair_consecutive_rows(
        visits, "shopper_id", order, "items", n_partitions, n_visits
    )
    # Encode each transition as one basket, with the low bit marking items from the later visit.
    codes = "concat(transform(earlier, item -> 2L * item), transform(later, item -> 2L * item + 1))"
    encoded = materialize(
        transitions.selectExpr(
            "monotonically_increasing_id() AS basket_id", f"{codes} AS items"
        )
    )
    stats = Census.of(encoded)
    threshold = support_count(stats.n_baskets, min_support, min_count)
    pairs = mirror_pairs(pair_counts(encoded, threshold, stats, two_sided=True)).filter(
        "item_a % 2 = 0"
    )
    return with_item_counts(pairs, stats.frequent(0, threshold)).selectExpr(
        f"CAST(shiftright(item_a, 1) AS {item_type(baskets)}) AS item",
        f"CAST(shiftright(item_b, 1) AS {item_type(baskets)}) AS next_item",
        "freq",
        "freq / freq_a AS confidence",
    )
