"""Tests for frequent itemset mining and itemset counting."""

import math
from itertools import combinations

import pytest
from pyspark.errors import PySparkException
from pyspark.ml.fpm import FPGrowth

from basketmine import confident_rules, frequent_itemsets, mine
from basketmine.execution import (
    MAX_BROADCAST_BYTES,
    MAX_TASK_ITEMS,
    create_literal_table,
)
from basketmine.operators import mining
from basketmine.operators.counting import count_itemsets
from basketmine.operators.top_itemsets import high_revenue_itemsets, top_k_itemsets
from tests import brute_force
from tests.helpers import assert_rows, make_baskets_df, collect_itemset_counts

BASKETS = brute_force.random_baskets(seed=1, n=200)


@pytest.mark.parametrize(
    ("baskets", "min_support", "expected"),
    [
        pytest.param(
            [[1]] * 7 + [[2]] * 93,
            0.07,
            {(2,): 93},
            id="threshold in double arithmetic",
        ),
        pytest.param([[1], []], 0.6, {}, id="an empty basket counts"),
        pytest.param([[1], None], 0.6, {(1,): 1}, id="a null basket does not"),
        pytest.param(
            [[1, None, 1, 2]], 1, {(1,): 1, (2,): 1, (1, 2): 1}, id="a basket is a set"
        ),
        pytest.param(
            [[1], [2]], 0, {(1,): 1, (2,): 1}, id="support 0 gives what occurs"
        ),
    ],
)
def test_edge_cases(spark, baskets, min_support, expected):
    assert (
        collect_itemset_counts(
            frequent_itemsets(make_baskets_df(spark, baskets), min_support)
        )
        == expected
    )


@pytest.mark.parametrize(
    "arguments",
    [
        {"min_support": -0.1},
        {"min_support": 1.5},
        {"min_support": math.nan},
        {"num_partitions": 0},
    ],
)
def test_rejects_invalid_parameters(spark, arguments):
    with pytest.raises(ValueError, match=next(iter(arguments))):
        frequent_itemsets(make_baskets_df(spark, [[1]]), **arguments)


@pytest.mark.parametrize("num_partitions", [1, 13])
def test_num_partitions_is_applied_without_changing_results(spark, num_partitions):
    result_df = frequent_itemsets(
        make_baskets_df(spark, BASKETS), 0, num_partitions, min_count=7
    )
    assert result_df.rdd.getNumPartitions() == num_partitions
    assert collect_itemset_counts(result_df) == brute_force.frequent(BASKETS, 7)


def test_matches_spark_ml_fpgrowth(spark):
    baskets_df = make_baskets_df(spark, BASKETS)
    model = FPGrowth(minSupport=0.035, minConfidence=0.6).fit(baskets_df)
    itemsets_df = frequent_itemsets(baskets_df, 0.035)
    assert_rows(
        itemsets_df, [(sorted(items), n) for items, n in model.freqItemsets.collect()]
    )
    rules = [
        (sorted(row[0]), row[1][0], row[2]) for row in model.associationRules.collect()
    ]
    assert_rows(confident_rules(itemsets_df, 0.6).drop("freq"), rules)


def test_rejects_non_positive_weights(spark):
    with pytest.raises(PySparkException, match="weight must be positive"):
        frequent_itemsets(
            make_baskets_df(spark, BASKETS).selectExpr("items", "basket_id AS weight")
        )


def test_weights_are_equivalent_to_repeated_baskets(spark, any_plan):
    weights = [
        3 * 10**12,
        *((index % 7 + 1) * 10**10 + index for index in range(1, 200)),
    ]
    baskets = [[0, 1, 5, 6], *BASKETS[1:]]
    df = create_literal_table(
        spark, list(zip(baskets, weights)), "items array<int>, weight bigint"
    )
    expected = brute_force.frequent(baskets, math.ceil(0.05 * sum(weights)), weights)
    assert collect_itemset_counts(frequent_itemsets(df, 0.05)) == expected


def test_mines_string_items_independently_per_group(spark, any_plan):
    stores = {
        store: [
            [f"item {item}" for item in basket]
            for basket in brute_force.random_baskets(n, n)
        ]
        for store, n in (("web", 150), ("town", 30), ("kiosk", 1))
    }
    rows = [(store, basket) for store, baskets in stores.items() for basket in baskets]
    baskets_df = create_literal_table(spark, rows, "store string, items array<string>")
    expected = [
        (store, list(items), n)
        for store, baskets in stores.items()
        for items, n in brute_force.frequent(
            baskets, max(2, math.ceil(0.1 * len(baskets)))
        ).items()
    ]
    assert_rows(mine(baskets_df, 0.1, min_count=2, by=["store"]).itemsets, expected)


def test_max_size_limits_itemset_length(spark, any_plan):
    result_df = mine(make_baskets_df(spark, BASKETS), 0.02, max_size=2).itemsets
    expected = {
        items: n
        for items, n in brute_force.frequent(BASKETS, 4).items()
        if len(items) < 3
    }
    assert collect_itemset_counts(result_df) == expected


def test_representative_sample_needs_one_counting_pass(spark, configure, monkeypatch):
    baskets = brute_force.random_baskets(seed=2, n=8000, longest=12)
    calls = []

    def spy_count_itemsets(*args):
        calls.append(1)
        return count_itemsets(*args)

    monkeypatch.setattr(mining, "count_itemsets", spy_count_itemsets)
    configure({MAX_TASK_ITEMS.key: 2500})
    result_df = frequent_itemsets(make_baskets_df(spark, baskets), 0.03)
    assert collect_itemset_counts(result_df) == brute_force.frequent(baskets, 240)
    assert len(calls) == 1


def test_counts_given_itemsets(spark, any_plan):
    baskets = [*BASKETS, list(range(12)), list(range(11))]
    itemsets = [[1], [1], [3, 0], [-2, 4, 5], [99], list(range(12))]
    itemsets_df = create_literal_table(
        spark, list(enumerate(itemsets)), "number int, items array<int>"
    )
    expected = [
        (itemset_id, items, sum(set(items) <= set(basket) for basket in baskets))
        for itemset_id, items in enumerate(itemsets)
    ]
    assert_rows(count_itemsets(make_baskets_df(spark, baskets), itemsets_df), expected)


def best_first(counts):
    multi_item_rows = [
        (list(items), n) for items, n in counts.items() if len(items) > 1
    ]
    multi_item_rows.sort(
        key=lambda row: (-row[1], len(row[0]), " ".join(map(str, row[0])))
    )
    return [(rank, *row) for rank, row in enumerate(multi_item_rows, start=1)]


@pytest.mark.parametrize("k", [1, 57])
def test_top_k(spark, k):
    baskets = BASKETS + [[5, 6, 7, 10, 11, 12]] * 150
    expected = best_first(brute_force.count_subsets(baskets))[:k]
    assert_rows(top_k_itemsets(make_baskets_df(spark, baskets), k), expected)


def test_top_k_handles_many_duplicates_of_long_basket(spark):
    expected = best_first(dict.fromkeys(combinations(range(60), 2), 30))[:100]
    assert_rows(
        top_k_itemsets(make_baskets_df(spark, [list(range(60))] * 30), 100), expected
    )


def test_finds_high_revenue_itemsets_with_subsets_below_threshold(spark, any_plan):
    baskets = BASKETS + [[20, 21, 22]] * 4
    prices = {item: 3 * (item % 4) for item in range(-2, 7)} | {20: 20, 21: 20, 22: 20}
    total_revenue = sum(prices.get(item, 0) for basket in baskets for item in basket)
    revenue_rows = (
        (list(items), n, n * sum(prices.get(item, 0) for item in items))
        for items, n in brute_force.frequent(baskets, 3).items()
    )
    share_denominator = total_revenue // 240 + 1
    expected = [
        row for row in revenue_rows if row[2] * share_denominator >= total_revenue
    ]
    assert [row[0] for row in expected if 20 in row[0]] == [[20, 21, 22]]
    prices_df = create_literal_table(
        spark, list(prices.items()), "item int, price bigint"
    )
    assert_rows(
        high_revenue_itemsets(
            make_baskets_df(spark, baskets), prices_df, share_denominator, 3
        ),
        expected,
    )


def test_prunes_subsets_of_long_basket_at_revenue_threshold(spark):
    long_basket = list(range(100, 160))
    prices = [(1, 99 * 60 * 7), *((item, 7) for item in long_basket)]
    prices = create_literal_table(spark, prices, "item int, price bigint")
    result_df = high_revenue_itemsets(
        make_baskets_df(spark, [long_basket, [1]] * 5), prices, 100, 5
    )
    assert_rows(result_df, [([1], 5, 99 * 2100), (long_basket, 5, 2100)])


def test_long_pattern_search_is_distributed_across_tasks(spark, configure):
    configure({MAX_TASK_ITEMS.key: 1000})
    baskets = [list(range(12))] * 3
    result_df = frequent_itemsets(make_baskets_df(spark, baskets), 1.0)
    assert collect_itemset_counts(result_df) == brute_force.frequent(baskets, 3)
    assert max(result_df.rdd.glom().map(len).collect()) < 2**12 / 3


def test_itemsets_over_broadcast_limit_are_counted_in_chunks(spark, configure, capsys):
    configure({MAX_BROADCAST_BYTES.key: 5000})
    expected = brute_force.frequent(BASKETS, 1)
    counts_df = count_itemsets(
        make_baskets_df(spark, BASKETS), make_baskets_df(spark, list(expected))
    )
    counts_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") > 2 and "Join" not in plan
    assert collect_itemset_counts(counts_df) == expected
