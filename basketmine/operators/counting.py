"""Support counting and candidate generation for frequent itemsets."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, sort_array, struct

from basketmine.execution import (
    MAX_BROADCAST_BYTES,
    Lookup,
    materialize,
    materialize_with_metrics,
    union_all,
    written_table,
)
from basketmine.functions.kernels import ItemsetMatcher, split_groups
from basketmine.functions.sets import drop_last
from basketmine.operators.baskets import to_weighted_baskets
from basketmine.operators.containment import PatternIndex

_MAX_SLICES = 64


def count_itemsets(
    baskets: DataFrame,
    itemsets: DataFrame,
    by: Sequence[str] = (),
    items_col: str = "items",
) -> DataFrame:
    """Set each itemset's ``freq`` to the total weight of the baskets that contain it.

    Itemsets in ``items_col`` must be non-empty; weights may be negative. With ``by``, only baskets
    in the same group are counted. Counting is map-side, with one scan of the baskets per
    broadcast-sized slice of itemsets, so only partial sums are shuffled. If that would take more
    than ``_MAX_SLICES`` scans, the itemsets are joined to the deduplicated baskets instead.
    """
    return make_itemset_counter(itemsets, by, items_col)(baskets)


def make_itemset_counter(
    itemsets: DataFrame, by: Sequence[str] = (), items_col: str = "items"
) -> Callable[[DataFrame], DataFrame]:
    """Build a :func:`count_itemsets` function that can be reused across basket DataFrames."""
    itemsets = itemsets.drop("freq")
    lookup = Lookup.of(
        itemsets.selectExpr("*", "monotonically_increasing_id() AS _set")
    )
    columns = [*by, "_set", f"{items_col} AS _members"]
    if lookup.n_bytes <= _MAX_SLICES * MAX_BROADCAST_BYTES.of(itemsets):
        matchers = [
            _make_bitmap_matcher(chunk.selectExpr(*columns), by)
            for chunk in lookup.slices()
        ]
    else:
        matchers = [_make_join_matcher(lookup.rows.selectExpr(*columns), by)]
    zero_counts = lookup.rows.selectExpr(
        "_set", "0L AS weight", "struct(* EXCEPT (_set)) AS row"
    )

    def count(baskets: DataFrame) -> DataFrame:
        sums = union_all(
            match(to_weighted_baskets(baskets, by, signed=True)) for match in matchers
        )
        return (
            zero_counts.union(sums.selectExpr("_set", "weight", "NULL"))
            .groupBy("_set")
            .agg(expr("any_value(row, true) AS row"), expr("sum(weight) AS freq"))
            .selectExpr("row.*", "freq")
        )

    return count


def _make_join_matcher(
    itemsets: DataFrame, by: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that sums basket ``weight`` per ``_set`` using a containment join."""
    index = PatternIndex.of(itemsets, "_members", by)
    weight_sum = expr("sum(weight) AS weight")

    def match(baskets: DataFrame) -> DataFrame:
        deduplicated = baskets.groupBy(*by, sort_array("items").alias("items")).agg(
            weight_sum
        )
        return index.join_to(deduplicated).groupBy("_set").agg(weight_sum)

    return match


def _make_bitmap_matcher(
    itemsets: DataFrame, by: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a function that sums basket ``weight`` per ``_set`` within each partition."""
    itemsets_bc = itemsets.sparkSession.sparkContext.broadcast(itemsets.toArrow())

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        candidates = dict(split_groups(itemsets_bc.value, by))
        matchers = {}
        totals = {}
        for batch in batches:
            for group, rows in split_groups(batch, by):
                if group not in candidates:
                    continue
                if group not in matchers:
                    matchers[group] = ItemsetMatcher(
                        candidates[group]["_members"].combine_chunks()
                    )
                counts = matchers[group].count(rows["items"], rows["weight"].to_numpy())
                totals[group] = totals.get(group, 0) + counts
        for group, freq in totals.items():
            partial_sums = pa.table({"_set": candidates[group]["_set"], "weight": freq})
            yield from partial_sums.filter(freq != 0).to_batches()

    def match(baskets: DataFrame) -> DataFrame:
        rows = baskets.sortWithinPartitions(*by) if by else baskets
        return rows.mapInArrow(count_partition, "_set bigint, weight bigint")

    return match


def sibling_pairs(
    itemsets: DataFrame, by: Sequence[str], value_cols: Sequence[str] = ()
) -> DataFrame:
    """Return pairs of itemsets that differ only in their last item, with their union as ``items``.

    The ``low`` and ``high`` structs hold each side's ``last`` item and ``value_cols``. Each shared
    prefix (``stem``) has at most one itemset per frequent item, regardless of the basket count.
    """
    suffix = struct(expr("array_max(items) AS last"), *value_cols)
    prefixes = itemsets.select(
        *by, drop_last("items").alias("stem"), suffix.alias("low")
    )
    siblings = prefixes.join(prefixes.withColumnRenamed("low", "high"), [*by, "stem"])
    union_expr = "concat(stem, array(low.last, high.last)) AS items"
    return siblings.filter("low.last < high.last").selectExpr("*", union_expr)


def extensions(itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Generate candidates one item longer by merging frequent ``itemsets`` that share a prefix
    (the Apriori join step; Agrawal and Srikant, 1994)."""
    return sibling_pairs(itemsets, by).select(*by, "items")


def uncounted_extensions(
    counts: DataFrame, is_frequent: str, by: Sequence[str] = ()
) -> DataFrame:
    """Extend the rows matching the ``is_frequent`` predicate and return the uncounted candidates.

    If all single items are counted and the result is empty, no frequent itemset is missing.
    """
    return extensions(counts.filter(is_frequent), by).join(
        counts, [*by, "items"], "left_anti"
    )


def count_to_completion(
    candidates: DataFrame,
    count_fn: Callable[[DataFrame], DataFrame],
    by: Sequence[str],
    max_size: int | None = None,
    extend_fn: Callable[[DataFrame, Sequence[str]], DataFrame] = extensions,
) -> DataFrame:
    """Iteratively count and extend ``candidates``, returning all itemsets that reach ``min_count``.

    The candidates must include the single items, and ``by`` must include ``min_count``. Good
    initial candidates need only one pass; poor ones need more passes but give the same result.
    ``extend_fn`` can replace :func:`extensions` to prune unwanted candidates.
    """
    is_frequent = "freq >= min_count"
    size_filter = "true" if max_size is None else f"size(items) <= {max_size}"
    counts = materialize(count_fn(candidates.filter(size_filter)))
    while True:
        extended = extend_fn(counts.filter(is_frequent), by).filter(size_filter)
        uncounted, metrics = materialize_with_metrics(
            extended.join(counts, [*by, "items"], "left_anti"), n="count(*)"
        )
        if metrics["n"] == 0:
            return counts.filter(is_frequent)
        counts = written_table(counts.unionByName(count_fn(uncounted)))
