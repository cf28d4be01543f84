"""Test that operator results are unchanged when a hot key or long row is split across tasks."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest

from basketmine.execution import (
    MAX_BROADCAST_BYTES,
    MAX_ROWS_PER_KEY,
    Lookup,
    create_literal_table,
)
from basketmine.operators.categories import category_ancestors
from basketmine.operators.components import connected_components
from basketmine.operators.ordering import (
    pair_consecutive_rows,
    with_row_number,
    with_running_total,
)
from basketmine.operators.pairs import pair_counts
from basketmine.operators.sequences import next_visit_rules, sequential_patterns
from basketmine.queries import all_queries, journeys, table_jobs
from tests import brute_force
from tests.comparison import assert_same_table, run_sql, get_reference_sql
from tests.helpers import assert_rows, make_baskets_df, collect_itemset_counts
from tests.odd_warehouse import write_warehouse

BULK_ORDERS = [list(range(-20, 400, step)) for step in (1, 2, 3, 5)]
BASKETS = brute_force.random_baskets(5, 150) + BULK_ORDERS


def test_pair_counts(spark, any_plan):
    counts = Counter(
        pair for basket in BASKETS for pair in combinations(sorted(basket), 2)
    )
    expected = [(*pair, n) for pair, n in counts.items() if n >= 3]
    assert_rows(pair_counts(make_baskets_df(spark, BASKETS), 3), expected)


def test_next_visit_rules_with_hot_shopper_key(spark, any_plan):
    visits_df = make_baskets_df(spark, BASKETS).selectExpr(
        "*", "1 AS shopper_id", "0 AS bought_at"
    )
    counts = Counter(
        pair for visit_pair in pairwise(BASKETS) for pair in product(*visit_pair)
    )
    antecedent_counts = Counter(item for basket in BASKETS[:-1] for item in basket)
    expected = [
        (a, b, n, n / antecedent_counts[a]) for (a, b), n in counts.items() if n >= 2
    ]
    assert_rows(next_visit_rules(visits_df, 0, min_count=2), expected)


def test_lookup_left_join_keeps_unmatched_and_null_keys(spark, any_plan):
    facts = [(row_id, key) for row_id, key in enumerate([1] * 30 + [2, 3, None])]
    lookup = Lookup.of(
        create_literal_table(spark, [(1, "hot"), (2, "cold")], "key int, name string")
    )
    joined_df = lookup.join_to(
        create_literal_table(spark, facts, "number int, key int"), ["key"], "left"
    )
    assert_rows(
        joined_df, [(*fact, {1: "hot", 2: "cold"}.get(fact[1])) for fact in facts]
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    numbered_df = with_row_number(
        spark.range(500).selectExpr("string(id) AS text"), ["text"], "number"
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_rows(
        numbered_df.select("number", "text"), enumerate(sorted(map(str, range(500))))
    )


def test_consecutive_rows_of_hot_key_are_paired_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    groups = {0: [5], 1: range(10, 400), 2: [400, 401], 3: range(500, 560)}
    rows = [
        (group, -value, value) for group, values in groups.items() for value in values
    ]
    df = create_literal_table(spark, rows, "shopper int, time int, value int")
    expected = [
        pair for values in groups.values() for pair in pairwise(reversed(values))
    ]
    assert_rows(pair_consecutive_rows(df, "shopper", ["time"], "value"), expected)


def test_connected_components_of_chain_star_and_single_edge(spark):
    chain = random.Random(6).sample(range(100), 100)
    star = [(250, leaf) for leaf in range(200, 250)]
    edges = [*pairwise(chain), *pairwise(range(300, 340)), *star, (-1, -2)]
    nodes_by_root = {0: chain, 300: range(300, 340), 200: range(200, 251), -2: [-1, -2]}
    components_df = connected_components(
        create_literal_table(spark, edges, "a int, b int")
    )
    assert_rows(
        components_df,
        [(node, root) for root, nodes in nodes_by_root.items() for node in nodes],
    )


def test_category_ancestors_in_deep_hierarchy_with_cycle(spark):
    parents = [(n, n + 1) for n in range(20)] + [(20, 18), (30, None), (31, 99)]
    ancestors_df = category_ancestors(
        create_literal_table(spark, parents, "category_id int, parent_id int")
    )
    expected = {n: set(range(min(n + 1, 18), 21)) for n in range(21)} | {31: {99}}
    assert {
        row.category_id: set(row.ancestors) for row in ancestors_df.collect()
    } == expected


def test_sequential_patterns_count_oversized_sequences(spark):
    rng = random.Random(7)
    short_sequences = [rng.choices(range(3), k=rng.randint(1, 5)) for _ in range(200)]
    long_sequence = [2] * 400 + [0] * 400 + [1]

    def contains_pattern(sequence, pattern):
        remaining = iter(sequence)
        return all(item in remaining for item in pattern)

    patterns = [
        pattern for size in range(1, 6) for pattern in product(range(3), repeat=size)
    ]
    counts = {
        p: sum(
            contains_pattern(sequence, p)
            for sequence in [*short_sequences, long_sequence]
        )
        for p in patterns
    }
    rows = [
        (n, *step)
        for n, sequence in enumerate([*short_sequences, long_sequence])
        for step in enumerate(sequence)
    ]
    steps_df = create_literal_table(
        spark, rows + rows[::9], "sequence_id int, position int, item int"
    )
    patterns_df = sequential_patterns(steps_df, 0, min_count=18, long_sequence=50)
    assert collect_itemset_counts(patterns_df) == {
        pattern: n for pattern, n in counts.items() if n >= 18
    }


def test_salted_join_spreads_identical_rows_across_partitions(spark, configure):
    configure(
        {
            MAX_BROADCAST_BYTES.key: -1,
            MAX_ROWS_PER_KEY.key: 100,
            "spark.sql.adaptive.enabled": False,
        }
    )
    lookup = Lookup.of(spark.range(3).toDF("key"))
    joined_df = lookup.join_to(
        spark.range(10_000).selectExpr("id DIV 20000 AS key"), ["key"]
    )
    partition_sizes = joined_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 2500


def test_running_total_of_hot_key_spans_partitions(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    df = spark.range(300).selectExpr("int(id >= 280) AS group", "id", "2 AS n")
    expected = [(n, 2 * n + 2, 560) for n in range(280)]
    expected += [(280 + n, 2 * n + 2, 40) for n in range(20)]
    assert_rows(with_running_total(df, "group", "id", "n").drop("group", "n"), expected)


@pytest.fixture(scope="module")
def one_busy_cart(odd_tables, tmp_path_factory):
    events = [
        (event_id, cart_id if event_id % 3 else 7, *rest)
        for event_id, cart_id, *rest in odd_tables["cart_events"]
    ]
    return write_warehouse(
        tmp_path_factory.mktemp("busy"), odd_tables | {"cart_events": events}
    )


@pytest.mark.parametrize(
    "query", [journeys.cart_baskets_job, table_jobs.offer_replay_job]
)
def test_cart_jobs_match_reference_with_hot_cart_key(
    spark, one_busy_cart, configure, any_plan, query
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 70})
    assert_same_table(
        query(spark, one_busy_cart).toArrow(),
        run_sql(get_reference_sql(query), one_busy_cart),
    )


@pytest.mark.parametrize(
    "name",
    [
        "rule_usage",
        "top_n_recommendations",
        "recommendation_changes",
        "recommendations_per_store",
        "basket_outlier_scores",
        "category_itemsets",
    ],
)
def test_queries_match_reference_when_broadcast_is_disabled(
    spark, odd_warehouse, configure, name
):
    configure({MAX_BROADCAST_BYTES.key: -1})
    query = all_queries()[name]
    assert_same_table(
        query(spark, odd_warehouse).toArrow(),
        run_sql(get_reference_sql(query), odd_warehouse),
    )
