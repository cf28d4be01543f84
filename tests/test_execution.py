"""Test cluster execution: shared scratch storage, safe task retries and scalable query plans."""

import re
from unittest.mock import Mock

import pytest
from pyspark import TaskContext

from basketmine import match_rules, mine, recommend
from basketmine.execution import (
    MAX_BROADCAST_BYTES,
    Lookup,
    new_scratch_dir,
    get_shared_dir,
)
from basketmine.operators.baskets import order_by_rank, relabel_baskets
from basketmine.operators.carts import checked_out_baskets
from basketmine.operators.evaluation import recommendation_changes
from basketmine.operators.recommend import rule_usage, top_recommendations
from basketmine.queries.baskets import prune_and_rank_baskets
from basketmine.sources.text import read_lines
from basketmine.sources.warehouse import read_purchases, read_table, read_active_rules
from tests import brute_force
from tests.helpers import (
    assert_rows,
    make_baskets_df,
    collect_itemset_counts,
    make_rules_df,
    write_lines,
)
from tests.test_recommend import RULES


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert new_scratch_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_task_retries_do_not_change_counts(spark, any_plan):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    baskets = brute_force.random_baskets(10, 100, longest=4)
    baskets_df = make_baskets_df(spark, baskets)
    model = mine(baskets_df.mapInArrow(fail_first_attempt, baskets_df.schema), 0.1)
    assert model.census.n_baskets == 100
    assert collect_itemset_counts(model.itemsets) == brute_force.frequent(baskets, 10)


def test_lookup_size_is_measured_in_bytes_not_rows(spark, configure):
    configure({MAX_BROADCAST_BYTES.key: 10_000})
    assert Lookup.of(spark.range(100)).fits_broadcast
    assert not Lookup.of(
        spark.range(1).selectExpr("sequence(1, 5000) AS items")
    ).fits_broadcast


def test_pruning_reads_two_columns_without_shuffle(spark, odd_warehouse, plan_of):
    plan = plan_of(prune_and_rank_baskets(spark, odd_warehouse))
    assert "ReadSchema: struct<basket_id:bigint,item_ids:array<int>>" in plan
    assert "PushedFilters: [IsNotNull(item_ids)]" in plan
    assert "Exchange" not in plan


def test_line_numbering_does_not_shuffle(spark, tmp_path, plan_of):
    plan = plan_of(read_lines(spark, write_lines(tmp_path / "lines", ["1", "2"])))
    assert " Exchange" not in plan and "Window" not in plan


def test_rule_matching_uses_equi_join_and_respects_broadcast_threshold(
    spark, odd_warehouse, configure, plan_of
):
    baskets_df = read_purchases(spark, odd_warehouse)
    rules_df = read_active_rules(spark, odd_warehouse)
    broadcast_plan = plan_of(match_rules(baskets_df, rules_df))
    assert "BroadcastHashJoin" in broadcast_plan and " Exchange" not in broadcast_plan
    configure({MAX_BROADCAST_BYTES.key: 100})
    salted_plan = plan_of(match_rules(baskets_df, rules_df))
    assert re.search(r"SortMergeJoin\nLeft keys \[2\]: \[_key#\d+, _salt#", salted_plan)


def test_recommend_does_not_shuffle(spark, odd_warehouse, plan_of):
    recommendations_df = recommend(
        read_purchases(spark, odd_warehouse), make_rules_df(spark, RULES)
    )
    assert "Exchange" not in plan_of(recommendations_df)


def test_warns_when_cluster_checkpoint_dir_may_be_local(caplog):
    mock_spark = Mock()
    mock_spark.conf.get.return_value, mock_spark.sparkContext.master = (
        "file:/scratch",
        "yarn",
    )
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    assert (
        get_shared_dir(mock_spark) == "file:/scratch" and "every machine" in caplog.text
    )


def shuffle_keys(plan: str) -> list[str]:
    """Return the first partitioning key of each shuffle in a query plan."""
    keys = re.findall(r"Arguments: hashpartitioning\((\w+)", plan)
    assert len(keys) == len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
    return keys


def test_only_aggregated_matches_are_shuffled(spark, odd_warehouse, plan_of):
    baskets_df = read_purchases(spark, odd_warehouse)
    rules_df = read_active_rules(spark, odd_warehouse)
    assert shuffle_keys(plan_of(top_recommendations(baskets_df, rules_df, 5))) == []
    assert shuffle_keys(plan_of(rule_usage(baskets_df, rules_df))) == ["rule_id"]
    changes_plan = plan_of(
        recommendation_changes(baskets_df, rules_df, make_rules_df(spark, RULES))
    )
    assert (
        shuffle_keys(changes_plan) == ["old_item"]
        and changes_plan.count("ReadSchema") == 1
    )


def test_large_rankings_and_labels_are_applied_without_shuffle(
    spark, odd_warehouse, plan_of
):
    baskets_df = read_purchases(spark, odd_warehouse)
    ranking_df = spark.range(5000).selectExpr(
        "int(id) AS item", "int(4999 - id) AS rank"
    )
    labels_df = ranking_df.selectExpr("item", "array(item % 3) AS labels")
    assert shuffle_keys(plan_of(relabel_baskets(baskets_df, labels_df))) == []
    assert shuffle_keys(plan_of(order_by_rank(baskets_df, ranking_df))) == []
    ordered_df = order_by_rank(
        make_baskets_df(spark, [[1, 7000, 3], [], None]), ranking_df
    )
    assert_rows(ordered_df, [(0, [3, 1], [4996, 4998]), (1, [], []), (2, [], [])])


def test_unskewed_carts_are_shuffled_once(spark, odd_warehouse, plan_of):
    events_df = read_table(spark, odd_warehouse, "cart_events")
    assert shuffle_keys(plan_of(checked_out_baskets(events_df))) == ["cart_id"]
