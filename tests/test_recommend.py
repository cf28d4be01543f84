"""Tests for join-based and bitmap-based matching of rules to baskets."""

import pytest

from basketmine import match_rules, recommend
from basketmine.operators.recommend import complete_baskets, rule_closure
from basketmine.operators.rules import improving_rules, nonredundant_rules
from tests import brute_force
from tests.helpers import assert_rows, make_baskets_df, make_rules_df

RULES = brute_force.generate_rules(
    brute_force.frequent(brute_force.random_baskets(3, 300), 4)
)
USERS = [*brute_force.random_baskets(4, 80, n_items=13), list(range(-2, 11))]


def expected_recommendations(rules):
    return [
        (basket_id, *(brute_force.offers(basket, rules) or [(0, 0.0)])[0])
        for basket_id, basket in enumerate(USERS)
    ]


def test_recommend_uses_top_ranked_rule(spark, any_plan):
    result_df = recommend(
        make_baskets_df(spark, [*USERS, None]), make_rules_df(spark, RULES)
    )
    assert_rows(result_df, [*expected_recommendations(RULES), (len(USERS), 0, 0.0)])


def test_zero_is_valid_item_id(spark, any_plan):
    rules_df = make_rules_df(spark, [([0], 5, 0.5), ([7], 0, 0.25)])
    result_df = recommend(
        make_baskets_df(spark, [[0], [1], [7]]), rules_df, default=None
    )
    assert_rows(result_df, [(0, 5, 0.5), (1, None, 0.0), (2, 0, 0.25)])


def test_long_antecedent_requires_all_items(spark, any_plan):
    antecedent = list(range(20))
    baskets = [
        antecedent,
        *([item for item in antecedent if item != missing] for missing in antecedent),
    ]
    matches_df = match_rules(
        make_baskets_df(spark, baskets), make_rules_df(spark, [(antecedent, 50, 1.0)])
    )
    assert_rows(matches_df.select("basket_id"), [(0,)])


def test_complete_baskets_matches_brute_force(spark, any_plan):
    result_df = complete_baskets(
        make_baskets_df(spark, USERS), make_rules_df(spark, RULES), 3
    )
    expected = [
        (basket_id, *step)
        for basket_id, basket in enumerate(USERS)
        for step in brute_force.complete_basket(basket, RULES, 3)
    ]
    assert_rows(result_df, expected)


def test_closure_is_transitive_and_terminates_on_cycles(spark, any_plan):
    rules = [([item], (item + 1) % 5, 0.9) for item in range(5)] + [
        ([0, 4], 9, 0.8),
        ([3], 9, 1.0),
    ]
    expected = [
        (basket_id, item, step)
        for basket_id, basket in enumerate(USERS)
        for item, step in brute_force.compute_closure(basket, rules).items()
    ]
    assert_rows(
        rule_closure(make_baskets_df(spark, USERS), make_rules_df(spark, rules)),
        expected,
    )


@pytest.mark.parametrize("shrink", [improving_rules, nonredundant_rules])
def test_pruning_redundant_rules_preserves_recommendations(spark, shrink):
    retained_rules = shrink(make_rules_df(spark, RULES)).collect()
    assert len(retained_rules) < len(RULES)
    assert expected_recommendations(retained_rules) == expected_recommendations(RULES)


def test_redundancy_check_covers_all_antecedent_subsets(spark):
    parent_rules = [([1, 2], 9, 0.5), ([1, 3], 9, 0.5), ([2, 3], 9, 0.5)]
    rules_df = make_rules_df(spark, [([1], 9, 0.9), *parent_rules, ([1, 2, 3], 9, 0.7)])
    assert_rows(nonredundant_rules(rules_df), [([1], 9, 0.9), ([2, 3], 9, 0.5)])
