"""Tests for table versioning, basket upserts, model refreshes and rule merges."""

import math
import shutil
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from basketmine.execution import create_literal_table
from basketmine.functions.sets import join_with_spaces
from basketmine.operators import incremental
from basketmine.plans import models
from basketmine.plans.baskets import BasketTable, basket_upsert_job
from basketmine.plans.rules import (
    history_table,
    rule_history_job,
    rule_table,
    rule_table_merge_job,
)
from basketmine.queries.table_jobs import BASKET_UPSERT_JOB_SQL, RULE_HISTORY_JOB_SQL
from basketmine.sources import folders
from basketmine.sources.partitioned import PartitionedTable
from basketmine.sources.quarantine import Quarantine
from basketmine.sources.versioned import ExpiredVersionError, VersionedTable
from basketmine.sources.warehouse import SCHEMAS, read_table
from tests import brute_force
from tests.comparison import assert_same_table, run_sql
from tests.helpers import (
    assert_rows,
    make_baskets_df,
    collect_itemset_counts,
    make_rules_df,
    stop,
)
from tests.odd_warehouse import START
from tests.test_worked_example import BASKETS

SCHEMA = "key int, value string"


def test_versioned_table_upserts_time_travel_and_compaction(spark, tmp_path):
    def make_df(*rows):
        return create_literal_table(spark, rows, SCHEMA)

    table = VersionedTable(spark, f"{tmp_path}/table", SCHEMA, keys=["key"])
    assert table.read().isEmpty()
    table.replace(make_df((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.update(make_df((1, "e"), (4, "f")), deleted=make_df((1, None), (2, None)))
    table.update(make_df((4, "g"), (4, "h")))
    table.update(make_df((3, "a replay of version 2")), version=2)
    latest_rows = [(1, "e"), (3, "d"), (4, "g"), (4, "h")]
    assert_rows(table.read(), latest_rows)
    assert_rows(table.read(1), [(1, "e"), (3, "d"), (4, "f")])

    failing_df = spark.range(4).selectExpr("int(id)", "string(raise_error('stopped'))")
    with pytest.raises(PySparkException, match="stopped"):
        table.update(failing_df.toDF("key", "value"))
    assert table.latest_version() == 2
    table.compact()
    assert_rows(table.read(), latest_rows)
    assert all("snapshot=2" in path for path in table.read().inputFiles())


def test_upsert_handles_duplicate_and_out_of_order_changes_across_loads(
    spark, odd_warehouse, tmp_path
):
    baskets_df = read_table(spark, odd_warehouse, "baskets")
    changes_df = read_table(spark, odd_warehouse, "basket_changes")
    for load_filter in ("voided", "change_id % 2 = 0", "change_id % 2 = 1"):
        basket_upsert_job(
            baskets_df, changes_df.filter(load_filter), f"{tmp_path}/table"
        )
    expected = run_sql(BASKET_UPSERT_JOB_SQL, odd_warehouse)
    merged_df = (
        BasketTable(spark, f"{tmp_path}/table").read().select(expected.column_names)
    )
    assert_same_table(merged_df.toArrow(), expected)


def run_refresh(spark, before, n_deleted, inserted):
    after = before[n_deleted:] + inserted
    changes = [(basket, -1) for basket in before[:n_deleted]] + [
        (basket, 1) for basket in inserted
    ]
    changes = create_literal_table(spark, changes, "items array<int>, weight bigint")
    tracked = incremental.track_itemsets(make_baskets_df(spark, before), 0.1)
    return (
        tracked,
        changes,
        after,
        brute_force.frequent(after, math.ceil(0.1 * len(after))),
    )


def test_small_changes_refresh_model_without_rescanning_baskets(spark):
    baskets = brute_force.random_baskets(8, 420)
    tracked, changes, _, expected = run_refresh(spark, baskets[:400], 5, baskets[400:])
    counts_df = incremental.refresh_itemsets(
        tracked, changes, baskets=None, min_support=0.1
    )
    assert collect_itemset_counts(counts_df.filter("is_frequent")) == expected


def test_newly_frequent_itemset_count_includes_historical_baskets(spark):
    before = [*brute_force.random_baskets(8, 100), [50, 51, 52]]
    tracked, changes, after, expected = run_refresh(
        spark, before, 30, [[50, 51, 52]] * 20
    )
    counts_df = incremental.refresh_itemsets(
        tracked, changes, make_baskets_df(spark, after), 0.1
    )
    assert collect_itemset_counts(counts_df.filter("is_frequent")) == expected
    assert expected[50, 51, 52] == 21


def test_refresh_is_atomic_and_idempotent(spark, odd_warehouse, tmp_path, monkeypatch):
    paths = (f"{tmp_path}/baskets", f"{tmp_path}/model")
    basket_table = BasketTable(spark, paths[0])
    model_table = models.ModelTable(spark, paths[1])
    basket_table.create(read_table(spark, odd_warehouse, "baskets"))
    models.itemset_refresh_job(spark, *paths)
    initial_counts = collect_itemset_counts(model_table.read())
    for load_filter in ("NOT voided", "voided"):
        basket_table.merge(
            read_table(spark, odd_warehouse, "basket_changes").filter(load_filter)
        )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(VersionedTable, "replace", stop)
        models.itemset_refresh_job(spark, *paths)
    assert collect_itemset_counts(model_table.read()) == initial_counts

    item_arrays = [
        row.item_ids
        for row in basket_table.read().collect()
        if row.item_ids is not None
    ]
    baskets = [[item for item in items if item is not None] for items in item_arrays]
    for _ in range(2):
        models.itemset_refresh_job(spark, *paths)
        assert collect_itemset_counts(model_table.read()) == brute_force.frequent(
            baskets, math.ceil(0.092 * len(baskets))
        )


def test_rerunning_rule_merge_preserves_rules(spark, tmp_path):
    baskets_df = make_baskets_df(spark, BASKETS).withColumnRenamed("items", "item_ids")
    stored_rules_df = make_rules_df(
        spark, [([2, 2], 1, 0.99), ([9, 8], 7, 0.2), ([8, 9], 7, 0.4), ([], 5, 0.5)]
    )
    path = f"{tmp_path}/rules"
    for status in ("inserted", "updated"):
        rule_table_merge_job(baskets_df, stored_rules_df, path, min_support=0.3)
        mined_rules = [
            ([2], 1, 5 / 6, "updated"),
            ([3], 1, 0.8, status),
            ([3], 2, 0.8, status),
        ]
        assert_rows(
            rule_table(spark, path).read(), [*mined_rules, ([8, 9], 7, 0.4, "kept")]
        )
    assert_rows(Quarantine.within(path).read(spark, "rules", "consequent int"), [(5,)])


def make_stored_baskets_df(spark, baskets):
    rows = [
        (basket_id, None, None, None, None, items)
        for basket_id, items in enumerate(baskets)
    ]
    return create_literal_table(spark, rows, SCHEMAS["baskets"])


def make_void_changes_df(spark, *basket_ids):
    rows = [(n, n, START, True, None, None, None, None) for n in basket_ids]
    return create_literal_table(spark, rows, SCHEMAS["basket_changes"])


def test_model_is_rebuilt_when_min_support_changes_or_version_expires(spark, tmp_path):
    def refresh_model(min_support):
        models.itemset_refresh_job(
            spark, f"{tmp_path}/baskets", f"{tmp_path}/model", min_support
        )
        return collect_itemset_counts(
            models.ModelTable(spark, f"{tmp_path}/model").read()
        )

    table = BasketTable(spark, f"{tmp_path}/baskets")
    table.create(make_stored_baskets_df(spark, BASKETS))
    assert refresh_model(0.5) == brute_force.frequent(BASKETS, 5)
    assert refresh_model(0.25) == brute_force.frequent(BASKETS, 3)

    table.merge(make_void_changes_df(spark, 0, 1))
    table.versions.compact()
    shutil.rmtree(tmp_path / "baskets/snapshot=0")
    with pytest.raises(ExpiredVersionError):
        table.read(0)
    assert refresh_model(0.25) == brute_force.frequent(BASKETS[2:], 2)


def test_partitioned_table_isolates_partitions(spark, tmp_path, monkeypatch):
    def make_df(*rows):
        return create_literal_table(spark, rows, SCHEMA)

    table = PartitionedTable(
        spark, f"{tmp_path}/table", SCHEMA, ["key"], part="key DIV 10"
    )
    table.update(make_df((1, "a"), (-25, "b"), (30, "c")), 1)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(folders, "rename", stop)
        table.update(make_df((1, "2")), 2, deleted=make_df((30, None)))
    assert_rows(table.read(), [(1, "a"), (-25, "b"), (30, "c")])
    table.update(make_df((1, "2")), 2, deleted=make_df((30, None)))
    for version in range(3, 10):
        table.update(make_df((1, str(version))), version)
    assert_rows(table.read(), [(1, "9"), (-25, "b")])
    assert_rows(table.read(4, parts=[0, 7]), [(1, "4")])
    input_dirs = {
        tuple(path.split("/")[-3:-1]) for path in table.read(parts=[0]).inputFiles()
    }
    assert input_dirs == {("part=0", "snapshot=8"), ("part=0", "delta=9")}

    table.pin_layout()
    with pytest.raises(ValueError, match="other parts"):
        replace(table, part="key DIV 20").pin_layout()


def test_rule_history_job_is_incremental_atomic_and_idempotent(
    spark, odd_warehouse, tmp_path, monkeypatch
):
    baskets_df = read_table(spark, odd_warehouse, "baskets")
    path = f"{tmp_path}/history"
    rule_history_job(baskets_df.filter("bought_at < '2025-02-28T00:00:00Z'"), path)
    initial_rows = history_table(spark, path).read().collect()
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(folders, "rename", stop)
        rule_history_job(baskets_df, path)
    assert_rows(history_table(spark, path).read(), map(tuple, initial_rows))
    for _ in range(2):
        rule_history_job(baskets_df, path)
        result_df = (
            history_table(spark, path)
            .read()
            .withColumn("antecedent", join_with_spaces("antecedent"))
        )
        assert_same_table(
            result_df.toArrow(), run_sql(RULE_HISTORY_JOB_SQL, odd_warehouse)
        )
