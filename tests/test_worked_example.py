"""End-to-end tests on a ten-basket dataset whose results can be verified by hand."""

import pytest

from basketmine import all_rules, confident_rules, mine, recommend
from basketmine.operators.baskets import (
    compact_baskets,
    conditional_baskets,
    merge_baskets,
    order_by_rank,
    prune_baskets,
)
from basketmine.operators.items import (
    frequent_items,
    item_counts,
    rank_items,
    support_threshold,
)
from basketmine.operators.itemsets import format_itemsets
from basketmine.operators.mining import mine_anchored_itemsets
from basketmine.plans.recommender import mine_job, recommend_job
from tests.helpers import (
    assert_rows,
    make_baskets_df,
    collect_itemset_counts,
    read_output_lines,
    format_basket_lines,
    write_lines,
)

BASKETS = [
    [1, 2, 3],
    [1, 2, 3],
    [1, 2, 3, 10],
    [1, 2, 10],
    [1, 2],
    [1, 3],
    [1, 10],
    [2, 3],
    [1, 7],
    [10],
]
ITEMSET_LINES = ["1", "10", "10 1", "2", "2 1", "3", "3 1", "3 2", "3 2 1"]
EXPECTED_RECOMMENDATIONS = [
    ([3], 1, 4 / 5),
    ([1], 2, 5 / 8),
    ([1, 2], 3, 4 / 6),
    ([1, 3], 2, 4 / 5),
    ([1, 2, 3], 10, 3 / 8),
    ([1, 2, 3, 10], 0, 0.0),
    ([7], 0, 0.0),
    ([10, 7, 10], 1, 3 / 4),
]


@pytest.fixture(scope="module")
def baskets(spark):
    return make_baskets_df(spark, BASKETS)


@pytest.fixture(scope="module")
def model(baskets):
    return mine(baskets)


def test_items_are_counted_filtered_and_ranked(baskets, any_plan):
    assert_rows(support_threshold(baskets, 0.3), [(10, 3)])
    ranked_df = rank_items(frequent_items(item_counts(baskets), 3))
    assert_rows(ranked_df, [(1, 8, 0), (2, 6, 1), (3, 5, 2), (10, 4, 3)])


def test_itemsets_are_formatted_in_rank_order(model, any_plan):
    formatted_df = format_itemsets(
        order_by_rank(model.itemsets, model.ranked), "display"
    )
    single_item_sets = ["{1}: 8", "{2}: 6", "{3}: 5", "{10}: 4"]
    multi_item_sets = ["{1,2}: 5", "{1,3}: 4", "{2,3}: 4", "{1,10}: 3", "{1,2,3}: 3"]
    assert_rows(
        formatted_df.select("display"),
        [(text,) for text in single_item_sets + multi_item_sets],
    )
    with pytest.raises(ValueError, match="style"):
        format_itemsets(model.itemsets, "table")


def test_confident_rules_applies_inclusive_threshold(model):
    assert all_rules(model.itemsets).count() == 11
    assert confident_rules(model.itemsets, 0.75).count() == 6
    expected = [([2], 1, 5, 5 / 6), ([3], 1, 4, 4 / 5), ([3], 2, 4, 4 / 5)]
    assert_rows(confident_rules(model.itemsets), expected)


def test_recommendations(spark, model, any_plan):
    cases = [*EXPECTED_RECOMMENDATIONS, ([], 0, 0.0), (None, 0, 0.0)]
    recommendations_df = recommend(
        make_baskets_df(spark, [case[0] for case in cases]), all_rules(model.itemsets)
    )
    assert_rows(
        recommendations_df,
        [(basket_id, *case[1:]) for basket_id, case in enumerate(cases)],
    )


def test_merging_compacted_splits_matches_full_compaction(baskets, model):
    pruned_df = prune_baskets(baskets, model.ranked)
    single_occurrence_baskets = [
        [1],
        [1, 2],
        [1, 2, 3, 10],
        [1, 2, 10],
        [1, 3],
        [1, 10],
        [2, 3],
        [10],
    ]
    expected = [([1, 2, 3], 2), *((items, 1) for items in single_occurrence_baskets)]
    assert_rows(compact_baskets(pruned_df), expected)
    compacted_splits = (
        compact_baskets(pruned_df.filter(f"basket_id % 2 = {parity}"))
        for parity in (0, 1)
    )
    assert_rows(merge_baskets(*compacted_splits), expected)


def test_conditional_baskets(baskets, model):
    pruned_df = prune_baskets(baskets, model.ranked)
    assert_rows(
        conditional_baskets(pruned_df, 3), [(3, [1, 2], 3), (3, [1], 1), (3, [2], 1)]
    )
    assert_rows(conditional_baskets(pruned_df, 1), [(1, [], 8)])
    assert conditional_baskets(pruned_df, 99).isEmpty()


def test_anchored_itemsets(spark, baskets):
    itemsets_df = mine_anchored_itemsets(baskets, spark.sql("SELECT 3 AS item"), 0.3)
    assert collect_itemset_counts(itemsets_df) == {
        (3,): 5,
        (1, 3): 4,
        (2, 3): 4,
        (1, 2, 3): 3,
    }


def test_mine_and_recommend_jobs_end_to_end(spark, tmp_path):
    training_path = write_lines(tmp_path / "training", format_basket_lines(BASKETS))
    users_path = write_lines(
        tmp_path / "users",
        format_basket_lines(case[0] for case in EXPECTED_RECOMMENDATIONS),
    )
    mine_job(spark, training_path, f"{tmp_path}/itemsets", fraction=1, min_support=0.3)
    recommend_job(
        spark,
        training_path,
        users_path,
        f"{tmp_path}/answers",
        fraction=1,
        min_support=0.3,
    )
    assert read_output_lines(tmp_path / "itemsets") == ITEMSET_LINES
    assert read_output_lines(tmp_path / "answers") == [
        str(case[1]) for case in EXPECTED_RECOMMENDATIONS
    ]
