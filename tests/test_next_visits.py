"""Tests for next-visit rule counts and shuffle volume, using synthetic visits."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from basketmine.execution import (
    MAX_INLINE_ITEMS,
    MAX_TASK_ITEMS,
    create_literal_table,
    materialize,
)
from basketmine.operators import ordering, pairs
from basketmine.operators.baskets import as_baskets
from basketmine.operators.sequences import next_visit_rules
from tests.helpers import assert_rows, make_baskets_df

VISIT_SCHEMA = "basket_id bigint, shopper_id bigint, bought_at int, items array<int>"


def reference_next_visit_rules(visits, min_count):
    histories = defaultdict(list)
    for basket_id, shopper, bought_at, items in visits:
        if None not in (shopper, bought_at, items):
            histories[shopper].append((bought_at, basket_id, set(items) - {None}))
    transitions = [
        (a[2], b[2])
        for history in histories.values()
        for a, b in pairwise(sorted(history))
    ]
    antecedent_counts = Counter(
        item for previous_items, _ in transitions for item in previous_items
    )
    counts = Counter(
        pair for transition in transitions for pair in product(*transition)
    )
    return [
        (a, b, n, n / antecedent_counts[a])
        for (a, b), n in counts.items()
        if n >= min_count
    ]


@pytest.mark.parametrize(
    "limits",
    [{}, {MAX_INLINE_ITEMS: 1}, {MAX_INLINE_ITEMS: 5, MAX_TASK_ITEMS: 700}],
    ids=["as_is", "one_best_seller", "split_lanes"],
)
def test_handles_edge_case_and_duplicate_visits(spark, configure, limits):
    configure({limit.key: value for limit, value in limits.items()})
    rng = random.Random(9)
    choice = rng.choice
    items = [None, -(2**31), 2**31 - 1, *range(-30, 36)]

    def make_visit(basket_id):
        shopper = choice([None, 0, *rng.choices(range(1, 900), k=8)])
        basket = [
            choice([*range(3), *rng.choices(items, k=5)])
            for _ in range(choice(range(9)))
        ]
        return (
            basket_id,
            shopper,
            choice([None, *range(20)]),
            choice([None, *[basket] * 15]),
        )

    visits = [make_visit(basket_id) for basket_id in range(3000)]
    visits += visits[::7]
    baskets_df = as_baskets(create_literal_table(spark, visits, VISIT_SCHEMA))
    assert_rows(
        next_visit_rules(baskets_df, 0, min_count=3),
        reference_next_visit_rules(visits, 3),
    )


def test_two_sided_baskets_are_shuffled_by_even_item_without_hot_items(
    spark, configure, monkeypatch
):
    def count_with_shuffle_check(block, *args, is_own, **kwargs):
        for basket in block.to_pylist():
            if min(basket) < 4 or not any(
                is_own(item) for item in basket if item % 2 == 0
            ):
                raise MemoryError(f"{basket} was sent for nothing")
        return original_co_occurrences(block, *args, is_own=is_own, **kwargs)

    original_co_occurrences = pairs.co_occurrences
    monkeypatch.setattr(pairs, "co_occurrences", count_with_shuffle_check)
    configure({MAX_INLINE_ITEMS.key: 4})
    rng = random.Random(10)
    baskets = [[*range(4), *rng.sample(range(4, 60), 4)] for _ in range(500)]
    counts = Counter(
        (a, b)
        for basket in baskets
        for a, b in product(basket, basket)
        if a < b and (a + b) % 2
    )
    result_df = pairs.pair_counts(make_baskets_df(spark, baskets), 2, two_sided=True)
    assert_rows(result_df, [(*pair, n) for pair, n in counts.items() if n >= 2])


@pytest.mark.parametrize("n_guest_visits", [0, 2000])
def test_only_skewed_shoppers_are_range_partitioned(
    spark, monkeypatch, any_plan, n_guest_visits
):
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(ordering, "materialize", spy_materialize)
    shoppers = [1 + n // 3 for n in range(6000)] + [0] * n_guest_visits
    visits = [
        (n, shopper, -n // 2, [n % 5, 5 + n % 3]) for n, shopper in enumerate(shoppers)
    ]
    result_df = next_visit_rules(create_literal_table(spark, visits, VISIT_SCHEMA), 0)
    assert_rows(result_df, reference_next_visit_rules(visits, 1))
    assert {df.count() for df in materialized_dfs} == {n_guest_visits} - {0}


def test_pair_consecutive_rows_keeps_null_key_and_skips_null_next_value(
    spark, any_plan
):
    groups = {None: range(300), 1: range(300, 900), 2: [900, None, 901], 3: [902]}
    rows = [
        (key, n, value)
        for key, values in groups.items()
        for n, value in enumerate(values)
    ]
    df = create_literal_table(spark, rows, "shopper int, time int, value int")
    expected = [
        (a, b)
        for values in groups.values()
        for a, b in pairwise(values)
        if b is not None
    ]
    assert_rows(
        ordering.pair_consecutive_rows(df, "shopper", ["time"], "value", 4, len(rows)),
        expected,
    )
