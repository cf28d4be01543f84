"""Test that per-task data size and memory usage stay bounded as the input grows."""

import random
import tracemalloc
from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from basketmine.execution import (
    MAX_INLINE_ITEMS,
    MAX_SORT_ITEMS,
    MAX_TASK_ITEMS,
    materialize,
)
from basketmine.functions.kernels import co_occurrences
from basketmine.operators import affinity, sequences
from basketmine.operators.ordering import top_per_group
from basketmine.operators.pairs import approx_heavy_pairs, pair_counts
from tests.helpers import assert_rows, make_baskets_df


def make_uniform_baskets(n_baskets, n_items=400, size=10):
    rng = random.Random(3)
    return [rng.sample(range(n_items), size) for _ in range(n_baskets)]


def reference_pair_counts(baskets):
    return Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )


def rows_per_task(df):
    return Counter(
        partition_id
        for (partition_id,) in df.selectExpr("spark_partition_id()").collect()
    ).values()


@pytest.mark.parametrize("task_items", [1500, 150], ids=["whole_lanes", "split_lanes"])
def test_pair_counting_parallelism_scales_with_input_size(spark, configure, task_items):
    configure(
        {
            MAX_TASK_ITEMS.key: task_items,
            MAX_SORT_ITEMS.key: 1500,
            MAX_INLINE_ITEMS.key: 2,
        }
    )
    baskets = make_uniform_baskets(600)
    expected = [(*pair, n) for pair, n in reference_pair_counts(baskets).items()]
    result_df = materialize(pair_counts(make_baskets_df(spark, baskets)))
    assert_rows(result_df, expected)
    assert max(rows_per_task(result_df)) < len(expected) / 20


def test_visit_sorting_parallelism_scales_with_input_size(
    spark, configure, monkeypatch
):
    configure({MAX_SORT_ITEMS.key: 600})
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(sequences, "materialize", spy_materialize)
    baskets = make_uniform_baskets(2000, n_items=20, size=2)
    visits_df = make_baskets_df(spark, baskets).selectExpr(
        "*", "1 AS shopper_id", "0 AS bought_at"
    )
    counts = Counter(
        pair for transition in pairwise(baskets) for pair in product(*transition)
    )
    result_df = sequences.next_visit_rules(visits_df, 0).drop("confidence")
    assert_rows(result_df, [(*pair, n) for pair, n in counts.items()])
    (transitions_df,) = materialized_dfs
    assert max(rows_per_task(transitions_df)) < 150


@pytest.mark.parametrize("task_items", [1500, 150], ids=["whole_lanes", "split_lanes"])
def test_bought_together_colocates_pairs_by_item_in_small_partitions(
    spark, configure, monkeypatch, task_items
):
    configure(
        {
            MAX_TASK_ITEMS.key: task_items,
            MAX_SORT_ITEMS.key: 1000,
            MAX_INLINE_ITEMS.key: 2,
        }
    )
    input_dfs = []

    def spy_top_per_group(df, *args):
        input_dfs.append(materialize(df))
        return top_per_group(input_dfs[-1], *args)

    monkeypatch.setattr(affinity, "top_per_group", spy_top_per_group)
    baskets = make_uniform_baskets(600)
    co_occurring_items = {item: [] for item in range(400)}
    for (a, b), n in reference_pair_counts(baskets).items():
        if n >= 2:
            co_occurring_items[a].append((-n, b))
            co_occurring_items[b].append((-n, a))
    expected = [
        (item, rank, other_item, -neg_count)
        for item, candidates in co_occurring_items.items()
        for rank, (neg_count, other_item) in enumerate(sorted(candidates)[:3], 1)
    ]
    result_df = affinity.bought_together(
        make_baskets_df(spark, baskets), n=3, min_count=2
    )
    assert_rows(result_df.drop("confidence", "lift"), expected)
    (pairs_df,) = input_dfs
    assert max(rows_per_task(pairs_df)) < pairs_df.count() / 16
    item_partitions_df = pairs_df.selectExpr(
        "item_a", "spark_partition_id()"
    ).distinct()
    assert item_partitions_df.groupBy("item_a").count().filter("count > 1").count() == 2


def counted(batches):
    rows = [tuple(row.values()) for batch in batches for row in batch.to_pylist()]
    counts = {(a, b): freq for a, b, freq in rows}
    assert len(counts) == len(rows)
    return counts


@pytest.mark.parametrize("two_sided", [False, True])
def test_peak_memory_per_item_is_bounded_for_block_with_hot_item(two_sided):
    baskets = [[-1, *basket] for basket in make_uniform_baskets(100, size=9)]
    block = pa.array(baskets, pa.list_(pa.int32())).take(np.arange(300_000) % 100)
    tracemalloc.start()
    try:
        actual = counted(co_occurrences(block, 1, two_sided=two_sided))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    counts = reference_pair_counts(baskets).items()
    assert actual == {
        pair: 3000 * n for pair, n in counts if sum(pair) % 2 or not two_sided
    }
    assert peak_bytes < 32 * len(block.flatten())


@pytest.mark.parametrize("n_items", [65_534, 65_536, 70_000])
def test_pair_counts_near_32_bit_index_limit(n_items):
    baskets = [[item, item + 1] for item in range(0, n_items, 2)]
    assert counted(co_occurrences(pa.array(baskets), 1)) == reference_pair_counts(
        baskets
    )


def test_long_baskets_reduce_rows_per_block(spark, configure, monkeypatch):
    def count_with_size_check(block, min_count):
        if len(block) > 30:
            raise MemoryError("the block is too large")
        return co_occurrences(block, min_count)

    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})
    monkeypatch.setattr("basketmine.operators.pairs._ITEMS_PER_BLOCK", 600)
    monkeypatch.setattr(
        "basketmine.operators.pairs.co_occurrences", count_with_size_check
    )
    baskets = make_uniform_baskets(200, n_items=50, size=20)
    estimates_df = approx_heavy_pairs(
        make_baskets_df(spark, baskets).coalesce(1), 0.2, 0.05
    )
    actual = counted(estimates_df.toArrow().to_batches())
    counts = reference_pair_counts(baskets)
    assert actual and actual.keys() >= {pair for pair, n in counts.items() if n >= 40}
    assert all(
        counts[pair] >= 30 and 0 <= counts[pair] - n <= 10 for pair, n in actual.items()
    )
