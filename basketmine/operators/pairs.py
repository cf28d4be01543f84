"""Count pairwise co-occurrences across all items.

Baskets are never exploded into pairs. Pairs among the top items, which make up most of each basket,
are counted map-side in a small dense matrix. The remaining items are hashed into *buckets* (the
``lane`` column). A basket is sent once to each bucket that owns one of its items, and the bucket's
task counts co-occurrences for the items it owns. This spreads a very large basket across all
buckets, and infrequent pairs are filtered out within the task. The number of buckets and tasks
scales with the data; a bucket that would still overload a task is salted by basket ID into
*sub-buckets* (the ``tile`` column), whose partial counts are summed afterwards.

Two-sided counting is cheaper when there are few enough frequent items. All pairs involving a top
item are counted map-side, so top items are dropped before the shuffle and only even item IDs are
bucketed.

These operators expect one row per basket, with a ``basket_id``, integer items and no weight.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, get

from basketmine.execution import (
    MAX_INLINE_ITEMS,
    MAX_TASK_ITEMS,
    Lookup,
    get_shuffle_partitions,
    get_sort_partitions,
)
from basketmine.functions.kernels import (
    co_occurrences,
    count_cooccurrences,
    build_indicator_matrix,
)
from basketmine.functions.sets import array_literal
from basketmine.operators.baskets import item_type, relabel_baskets
from basketmine.operators.items import Census, frequent_items, most_frequent

_BEST_SELLERS = 128
# Drop infrequent items before the shuffle if they make up at least this fraction of occurrences.
_WORTH_PRUNING = 0.05
# Take item IDs modulo a prime before bucketing, so regularly spaced IDs do not cause skew.
_LANE_PRIME = 8191
# Approximate maximum ratio of reduce tasks to map tasks in the bucket shuffle.
_RECEIVERS_PER_SENDER = 4
# A lossy counting block is flushed after the batch that reaches either limit.
_BATCHES_PER_BLOCK = 32
_ITEMS_PER_BLOCK = 8_000_000


def pair_counts(
    baskets: DataFrame,
    min_count: int = 1,
    census: Census | None = None,
    two_sided: bool = False,
    mirrored: bool = False,
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that occur in at least ``min_count`` baskets, with ``freq``.

    If ``two_sided``, only pairs of one even and one odd item are counted. Pass a precomputed
    ``census`` to avoid an extra scan of the baskets.

    If ``mirrored``, each pair is returned in both orders. Unlike with :func:`mirror_pairs`, all
    rows for an ``item_a`` outside the top items come from one task, allowing local top-N filtering.
    """
    census = census or Census.of(baskets)
    counts = frequent_items(census.counts, min_count)
    top_items = most_frequent(counts, min(_BEST_SELLERS, MAX_INLINE_ITEMS.of(baskets)))
    bucket_filter = f"item NOT IN ({', '.join(map(str, top_items)) or 'NULL'})"
    should_prune = (
        min_count > 1 and _infrequent_fraction(census, min_count) >= _WORTH_PRUNING
    )
    unbucketed_items, other_items = top_items, None
    if two_sided and not mirrored and _fits_in_one_task(counts, len(top_items)):
        counts = counts.filter(bucket_filter)
        should_prune = True
        other_items = counts.select("item").toArrow()["item"].combine_chunks()
        bucket_filter = f"{bucket_filter} AND item % 2 = 0"
        unbucketed_items = other_items.filter(_is_odd(other_items))
    dense_pairs = _count_dense_pairs(baskets, top_items.sort(), two_sided, other_items)
    if should_prune:
        baskets = relabel_baskets(
            baskets, counts.selectExpr("item", "array(item) AS labels")
        )
    sparse_pairs = _count_pairs_by_bucket(
        baskets, census, bucket_filter, unbucketed_items, min_count, two_sided, mirrored
    )
    return (
        (mirror_pairs(dense_pairs) if mirrored else dense_pairs)
        .union(sparse_pairs)
        .filter(f"freq >= {min_count}")
    )


def _fits_in_one_task(counts: DataFrame, n_top_items: int) -> bool:
    """Check whether a count matrix of top items by the items in ``counts`` fits in one task."""
    return n_top_items > 0 and n_top_items * counts.count() <= MAX_TASK_ITEMS.of(counts)


def _is_odd(items: pa.Array) -> np.ndarray:
    return items.to_numpy() % 2 == 1


def _infrequent_fraction(census: Census, min_count: int) -> float:
    """Return the fraction of item occurrences that come from items below ``min_count``."""
    (n_infrequent,) = (
        census.counts.filter(f"freq < {min_count}").selectExpr("sum(freq)").first()
    )
    return n_infrequent / census.n_mentions if n_infrequent else 0.0


def _count_dense_pairs(
    baskets: DataFrame,
    items: pa.Array,
    two_sided: bool,
    other_items: pa.Array | None = None,
) -> DataFrame:
    """Return nonzero pair counts within a small, ascending array of ``items``, and between those
    items and any ``other_items`` of opposite parity."""
    is_odd = _is_odd(items)
    left_idx, right_idx = (
        np.flatnonzero(mask | (not two_sided)) for mask in (is_odd, ~is_odd)
    )
    sides = []
    if other_items:
        sides = [
            (left_idx, other_items.filter(~_is_odd(other_items))),
            (right_idx, other_items.filter(_is_odd(other_items))),
        ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_matrix = np.zeros((len(items), len(items)), np.int64)
        cross_counts = [
            np.zeros((len(side_idx), len(opposite_items)), np.int64)
            for side_idx, opposite_items in sides
        ]
        for batch in batches:
            indicators = build_indicator_matrix(batch["items"], items).T
            float_indicators = indicators.astype(np.float32, order="C")
            count_matrix[np.ix_(left_idx, right_idx)] += (
                float_indicators[left_idx] @ float_indicators[right_idx].T
            ).astype(np.int64)
            for (side_idx, opposite_items), freq in zip(sides, cross_counts):
                freq += count_cooccurrences(
                    batch["items"], indicators[side_idx], opposite_items
                )
        count_matrix = np.triu(np.maximum(count_matrix, count_matrix.T), 1)
        a, b = count_matrix.nonzero()
        pairs = {"item_a": items.take(a), "item_b": items.take(b)}
        yield pa.record_batch({**pairs, "freq": count_matrix[a, b]})
        for (side_idx, opposite_items), counts in zip(sides, cross_counts):
            for item, freq in zip(items.to_numpy()[side_idx], counts):
                paired_items = opposite_items.to_numpy()[freq > 0]
                pairs = {
                    "item_a": np.minimum(item, paired_items),
                    "item_b": np.maximum(item, paired_items),
                }
                yield pa.record_batch({**pairs, "freq": freq[freq > 0]})

    return _sum_pair_counts(
        baskets.select("items").mapInArrow(count_partition, _pair_schema(baskets))
    )


def approx_heavy_pairs(
    baskets: DataFrame, min_support: float, error: float
) -> DataFrame:
    """Return the pairs that may reach ``min_support``, undercounted by at most ``error * N``.

    Each block of baskets discards pairs that occur in at most an ``error`` fraction of its rows
    (lossy counting; Manku and Motwani, 2002), so only a small number of counts are shuffled, never
    the baskets. A task buffers one block at a time, and larger baskets mean fewer rows per block.
    """

    def count_block(items: pa.ChunkedArray) -> Iterator[pa.RecordBatch]:
        return co_occurrences(items, int(error * len(items)) + 1)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, n_items = [], 0
        for batch in batches:
            block.append(batch["items"])
            n_items += len(batch["items"].flatten())
            if len(block) == _BATCHES_PER_BLOCK or n_items >= _ITEMS_PER_BLOCK:
                yield from count_block(pa.chunked_array(block))
                block, n_items = [], 0
        if block:
            yield from count_block(pa.chunked_array(block))

    estimates = _sum_pair_counts(
        baskets.select("items").mapInArrow(count_partition, _pair_schema(baskets))
    )
    return estimates.filter(col("freq") >= (min_support - error) * baskets.count())


def mirror_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both orders: ``(a, b)`` and ``(b, a)``."""
    mirror_expr = "inline(array(struct(item_a, item_b), struct(item_b AS item_a, item_a AS item_b)))"
    return pairs.selectExpr(mirror_expr, "freq")


def with_item_counts(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``freq_a`` and ``freq_b``, dropping pairs with an item missing from ``counts``."""
    lookup = Lookup.of(counts.selectExpr("item AS _item", "freq AS _freq"))
    for side in "ab":
        pairs = lookup.join_to(
            pairs.withColumn("_item", col(f"item_{side}")), ["_item"]
        )
        pairs = pairs.withColumnRenamed("_freq", f"freq_{side}")
    return pairs.drop("_item")


def _count_pairs_by_bucket(
    baskets: DataFrame,
    census: Census,
    bucket_filter: str,
    followers: pa.Array,
    min_count: int,
    two_sided: bool,
    mirrored: bool,
) -> DataFrame:
    """Count pairs with at least one bucketed item. Some counts may be below ``min_count``.

    ``followers`` lists the items that are not bucketed. Every other ``item`` in the baskets must
    satisfy the SQL predicate ``bucket_filter``.
    """
    bucket_sizes = _estimate_bucket_sizes(
        census.counts.filter(bucket_filter), census.n_mentions
    )
    limit = MAX_TASK_ITEMS.of(baskets)
    n_tasks = get_sort_partitions(baskets, sum(bucket_sizes))
    salt_counts = [max(math.ceil(size / limit), 1) for size in bucket_sizes]
    n_buckets = len(salt_counts)
    bucket_offsets = list(accumulate(salt_counts, initial=0))
    buckets_expr = f"transform(filter(items, item -> {bucket_filter}), item -> {_bucket_sql(n_buckets)})"
    salted_baskets = (
        _repartition_large_splits(
            baskets.select("basket_id", "items"), n_tasks // _RECEIVERS_PER_SENDER
        )
        .selectExpr("*", f"explode(array_distinct({buckets_expr})) AS lane")
        .withColumn("n_tiles", get(array_literal(salt_counts, "int"), "lane"))
        .withColumn("first_tile", get(array_literal(bucket_offsets, "int"), "lane"))
        .selectExpr("first_tile + pmod(hash(basket_id), n_tiles) AS tile", "items")
    )

    def count_sub_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        bucket = bisect_right(bucket_offsets, table["tile"][0].as_py()) - 1
        return co_occurrences(
            table["items"],
            min_count if salt_counts[bucket] == 1 else 1,
            is_own=lambda items: items % _LANE_PRIME % n_buckets == bucket,
            followers=followers,
            two_sided=two_sided,
            mirrored=mirrored,
        )

    # Each task sorts all of its sub-buckets before it starts counting.
    pairs = (
        salted_baskets.repartitionById(n_tasks, "tile")
        .groupBy("tile")
        .applyInArrow(count_sub_bucket, _pair_schema(baskets))
    )
    partition_keys = ["item_a"] if mirrored else ["item_a", "item_b"]
    return (
        _sum_pair_counts(pairs.repartition(n_tasks, *partition_keys))
        if max(salt_counts) > 1
        else pairs
    )


def _repartition_large_splits(baskets: DataFrame, n_map_tasks: int) -> DataFrame:
    """Repartition large input splits, since a map task buffers every basket copy it shuffles."""
    if (
        n_map_tasks <= get_shuffle_partitions(baskets)
        or n_map_tasks <= baskets.rdd.getNumPartitions()
    ):
        return baskets
    return baskets.repartition(n_map_tasks, "basket_id")


def _bucket_sql(n_buckets: int) -> str:
    return f"int(pmod(item, {_LANE_PRIME})) % {n_buckets}"


def _estimate_bucket_sizes(item_counts: DataFrame, n_mentions: float) -> list[float]:
    """Return each bucket's maximum item count, using enough buckets for most to fit in a task."""
    partitions = get_shuffle_partitions(item_counts)
    limit = MAX_TASK_ITEMS.of(item_counts)
    if n_mentions <= limit:
        return [n_mentions] * min(partitions, _LANE_PRIME)
    (total_size,) = item_counts.selectExpr("coalesce(sum(volume), 0)").first()
    n_buckets = min(max(partitions, int(2 * total_size / limit)), _LANE_PRIME)
    bucket_sizes = dict(
        item_counts.groupBy(expr(_bucket_sql(n_buckets))).sum("volume").collect()
    )
    return [min(bucket_sizes.get(bucket, 0), n_mentions) for bucket in range(n_buckets)]


def _pair_schema(baskets: DataFrame) -> str:
    return f"item_a {item_type(baskets)}, item_b {item_type(baskets)}, freq bigint"


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(expr("sum(freq) AS freq"))
