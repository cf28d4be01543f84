"""Property-based tests of the executor-side kernels against brute-force implementations."""

from collections import Counter
from functools import partial
from itertools import chain, combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketmine.functions import kernels
from tests import brute_force

ITEM_STRATEGY = st.integers(-2, 6)
ITEMSET_STRATEGY = st.lists(ITEM_STRATEGY, min_size=1, max_size=4, unique=True)
# Repeat the generated baskets so that they cross bitmap word and block boundaries.
BASKETS_STRATEGY = st.builds(
    lambda baskets, n_repeats: baskets * n_repeats,
    st.lists(st.lists(ITEM_STRATEGY, max_size=6, unique=True), max_size=25),
    st.sampled_from([1, 7]),
)
RULES_STRATEGY = st.lists(
    st.tuples(ITEMSET_STRATEGY, ITEM_STRATEGY, st.sampled_from([0.25, 0.5, 1.0])),
    max_size=20,
)
hypothesis_settings = settings(max_examples=150, deadline=None, database=None)


@pytest.fixture(scope="module", autouse=True)
def tiny_working_arrays():
    with patch.object(kernels, "_WORKING_WORDS", 8):
        yield


def lists(values):
    """Build an Arrow list array with a nonzero buffer offset to mimic a sliced batch."""
    return pa.array([[99], *values], pa.list_(pa.int32()))[1:]


def draw_weights(data, baskets, least):
    pattern = data.draw(
        st.lists(st.integers(least, 9) | st.just(2**40), min_size=1, max_size=5)
    )
    return [pattern[index % len(pattern)] for index in range(len(baskets))]


def sorted_itemset_counts(chunks):
    rows = (
        row
        for itemsets, counts in chunks
        for row in zip(itemsets.to_pylist(), counts.tolist())
    )
    return sorted((tuple(sorted(items)), n) for items, n in rows)


@hypothesis_settings
@given(BASKETS_STRATEGY, st.integers(1, 30), st.integers(0, 6), st.data())
def test_frequent_subsets(baskets, min_count, max_size, data):
    weights = draw_weights(data, baskets, least=1)
    counts = {(): sum(weights), **brute_force.count_subsets(baskets, weights)}
    expected = [
        (s, n) for s, n in counts.items() if n >= min_count and len(s) <= max_size
    ]
    n_shards = data.draw(st.integers(1, 3))
    weights = np.array(weights, int)
    search = partial(
        kernels.frequent_subsets, lists(baskets), weights, min_count, max_size
    )
    shard_results = (search(slice(shard, None, n_shards)) for shard in range(n_shards))
    assert sorted_itemset_counts(chain(*shard_results)) == sorted(expected)


@hypothesis_settings
@given(BASKETS_STRATEGY, st.integers(1, 5), st.integers(0, 3), st.integers(1, 200))
def test_revenue_constraint_keeps_all_qualifying_itemsets(
    baskets, min_count, base_price, min_revenue
):
    def filter_by_revenue(counts):
        return [
            (s, n)
            for s, n in counts
            if n * (base_price + sum(item % 4 for item in s)) >= min_revenue
        ]

    constraint = kernels.RevenueConstraint(
        lists(baskets).flatten().to_numpy() % 4, base_price, min_revenue
    )
    unit_weights = np.ones(len(baskets), int)
    actual = kernels.frequent_subsets(
        lists(baskets), unit_weights, min_count, np.inf, goal=constraint
    )
    counts = {(): len(baskets), **brute_force.count_subsets(baskets)}
    frequent = sorted((items, n) for items, n in counts.items() if n >= min_count)
    assert filter_by_revenue(sorted_itemset_counts(actual)) == filter_by_revenue(
        frequent
    )


@hypothesis_settings
@given(BASKETS_STRATEGY, st.lists(ITEMSET_STRATEGY, max_size=15), st.data())
def test_itemset_matcher_counts_with_signed_weights(baskets, itemsets, data):
    weights = draw_weights(data, baskets, least=-9)
    counts = brute_force.count_subsets(baskets, weights)
    actual = kernels.ItemsetMatcher(lists(itemsets)).count(
        lists(baskets), np.array(weights, int)
    )
    assert actual.tolist() == [counts[tuple(sorted(items))] for items in itemsets]


def get_rule_firings(baskets, rules, best_steps):
    rules = sorted(rules, key=lambda rule: (-rule[2], rule[1]))
    consequents = pa.array([rule[1] for rule in rules], pa.int32())
    matcher = kernels.ItemsetMatcher(lists([rule[0] for rule in rules]), consequents)
    firings = kernels.fire_rules(lists(baskets), matcher, consequents, best_steps)
    return sorted(
        (row, step, *rules[rule_index][1:])
        for step, *indices in firings
        for row, rule_index in zip(*indices)
    )


@hypothesis_settings
@given(BASKETS_STRATEGY, RULES_STRATEGY, st.integers(1, 4))
def test_firing_best_rule_matches_basket_completion(baskets, rules, max_steps):
    completions = (
        brute_force.complete_basket(basket, rules, max_steps) for basket in baskets
    )
    expected = [
        (row, *step)
        for row, completion in enumerate(completions)
        for step in completion
    ]
    assert get_rule_firings(baskets, rules, max_steps) == expected


@hypothesis_settings
@given(BASKETS_STRATEGY, RULES_STRATEGY)
def test_firing_all_rules_matches_closure(baskets, rules):
    closures = enumerate(
        brute_force.compute_closure(basket, rules) for basket in baskets
    )
    expected = [
        (row, step, item)
        for row, step_by_item in closures
        for item, step in step_by_item.items()
    ]
    assert [firing[:3] for firing in get_rule_firings(baskets, rules, None)] == sorted(
        expected
    )


def cells(batches):
    return sorted(tuple(row.values()) for batch in batches for row in batch.to_pylist())


@hypothesis_settings
@given(
    BASKETS_STRATEGY,
    st.integers(1, 4),
    st.lists(ITEM_STRATEGY, max_size=3, unique=True),
)
def test_each_pair_is_counted_once_across_two_shards(
    baskets, min_count, trailing_items
):
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (*p, n)
        for p, n in counts.items()
        if n >= min_count and set(p) - set(trailing_items)
    ]

    def count_shard_pairs(is_in_shard):
        trailing_array = pa.array(trailing_items, pa.int32())
        return kernels.co_occurrences(
            lists(baskets), min_count, is_in_shard, trailing_array
        )

    actual = chain(
        count_shard_pairs(lambda items: items % 2 == 0),
        count_shard_pairs(lambda items: items % 2 == 1),
    )
    assert cells(actual) == sorted(expected)


@hypothesis_settings
@given(BASKETS_STRATEGY, st.integers(1, 4))
def test_two_sided_co_occurrences_count_only_bipartite_pairs(baskets, min_count):
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, n) for (a, b), n in counts.items() if n >= min_count and (a + b) % 2
    ]
    actual = kernels.co_occurrences(lists(baskets), min_count, two_sided=True)
    assert cells(actual) == sorted(expected)
