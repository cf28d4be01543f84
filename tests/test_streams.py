"""Test that streaming jobs match batch results despite out-of-order data and mid-batch failures."""

import os
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from basketmine.execution import create_literal_table
from basketmine.functions.sets import join_with_spaces
from basketmine.queries import sql, streams
from basketmine.sources import folders, partitioned
from basketmine.sources.partitioned import PartitionedTable
from basketmine.sources.warehouse import SCHEMAS, read_table
from basketmine.streaming.carts import (
    CartRecommendationStream,
    TrendingItemStream,
    SessionBasketStream,
)
from basketmine.streaming.lines import ItemsetStream, RecommendationStream
from basketmine.streaming.purchases import (
    DailyPairStream,
    ItemCountStream,
    RuleMonitorStream,
)
from tests.comparison import assert_same_table, run_sql
from tests.helpers import assert_rows, make_rules_df, write_lines
from tests.odd_warehouse import START, write_table

# Job class -> (streaming source table, static input table, reference SQL).
JOBS = {
    RecommendationStream: (
        "user_lines",
        "stored_rules",
        streams.STREAM_RECOMMENDATIONS_SQL,
    ),
    ItemsetStream: ("basket_lines", None, streams.STREAM_FREQUENT_ITEMSETS_SQL),
    DailyPairStream: ("baskets", None, streams.STREAM_DAILY_PAIRS_SQL),
    RuleMonitorStream: ("baskets", "stored_rules", streams.STREAM_RULE_MONITOR_SQL),
    ItemCountStream: (
        "basket_changes",
        "baskets",
        streams.STREAM_CORRECTED_ITEM_COUNTS_SQL,
    ),
    TrendingItemStream: ("cart_events", None, streams.STREAM_TRENDING_ITEMS_SQL),
    CartRecommendationStream: (
        "cart_events",
        "stored_rules",
        streams.STREAM_CART_RECOMMENDATIONS_SQL,
    ),
    SessionBasketStream: ("cart_events", None, streams.STREAM_SESSION_BASKETS_SQL),
}

# For jobs that reject invalid or late rows: job class -> (side table, SQL selecting those rows).
SIDE_TABLES = {
    RecommendationStream: ("quarantine", f"FROM {sql.USERS} WHERE items IS NULL"),
    ItemsetStream: (
        "quarantine",
        f"FROM {sql.lines('basket_lines')} WHERE items IS NULL",
    ),
    DailyPairStream: (
        "set_aside",
        "FROM baskets WHERE bought_at IS NULL OR received_at > bought_at + INTERVAL 24 HOURS",
    ),
}


def fail_after_first_write(patch):
    """Inject a failure after writing a version, or its first partition in a partitioned table."""
    original_rename = folders.rename

    def rename_and_fail(*args):
        original_rename(*args)
        raise RuntimeError("stopped")

    for module in (folders, partitioned):
        patch.setattr(module, "rename", rename_and_fail)


@pytest.mark.parametrize("job_type", JOBS)
def test_matches_batch_result_after_out_of_order_data_and_failure(
    spark, odd_tables, odd_warehouse, tmp_path, monkeypatch, job_type
):
    source_table, static_table, reference_sql = JOBS[job_type]
    source_dir = tmp_path / "arrivals"
    source_dir.mkdir()

    def write_batch(batch_id):
        rows = odd_tables[source_table][batch_id::3]
        if job_type.source_format == "text":
            write_lines(source_dir / f"{batch_id}.txt", [line for _, line in rows])
        else:
            write_table(source_dir / f"{batch_id}.parquet", source_table, rows)

    def create_job():
        inputs = (
            [read_table(spark, odd_warehouse, static_table)] if static_table else []
        )
        return job_type(spark, str(source_dir), f"{tmp_path}/job", *inputs)

    write_batch(0)
    create_job().catch_up()
    write_batch(1)
    write_batch(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        fail_after_first_write(patch)
        create_job().catch_up(files_per_batch=1)
    job = create_job()
    job.compact()
    job.catch_up(files_per_batch=1)

    result_df = job.result()
    expected = run_sql(reference_sql, odd_warehouse)
    if "items" in result_df.columns:
        result_df = result_df.withColumn("items", join_with_spaces("items")).toDF(
            *expected.column_names
        )
    assert_same_table(result_df.toArrow(), expected)
    if job_type in SIDE_TABLES:
        side_table, rejected_sql = SIDE_TABLES[job_type]
        assert (
            getattr(job, side_table).read().count()
            == run_sql(rejected_sql, odd_warehouse).num_rows
            > 0
        )


def run_batches(spark, tmp_path, job_type, table_name, batches, *job_args):
    """Write each batch to a file and run a new job that reads one file per micro-batch."""
    (tmp_path / "arrivals").mkdir()
    for batch_id, rows in enumerate(batches):
        write_table(path := tmp_path / f"arrivals/{batch_id}.parquet", table_name, rows)
        os.utime(path, (batch_id, batch_id))
    job = job_type(spark, f"{tmp_path}/arrivals", f"{tmp_path}/job", *job_args)
    job.catch_up(files_per_batch=1)
    return job


def add(event_id, event_at, item=5):
    return event_id, event_id, 1, "add", item, event_at, START


FIRST = datetime(1, 1, 1, tzinfo=UTC)
LAST = datetime(9999, 12, 31, 23, 59, tzinfo=UTC)


@pytest.mark.parametrize(
    ("job_type", "n_rows"), [(TrendingItemStream, 14), (SessionBasketStream, 2)]
)
def test_event_streams_handle_min_and_max_dates(spark, tmp_path, job_type, n_rows):
    batches = [[add(1, FIRST), add(2, LAST)], [add(2, LAST), add(3, FIRST)]]
    assert (
        run_batches(spark, tmp_path, job_type, "cart_events", batches).result().count()
        == n_rows
    )


def test_daily_pairs_handle_min_and_max_dates(spark, tmp_path):
    batches = [
        [(0, 1, 1, timestamp, timestamp, [1, 2]) for timestamp in (FIRST, LAST)] * 2
    ] * 2
    result_df = run_batches(
        spark, tmp_path, DailyPairStream, "baskets", batches
    ).result()
    daily_counts_df = result_df.selectExpr("string(sale_day)", "freq")
    assert_rows(daily_counts_df, [("0001-01-01", 4), ("9999-12-31", 4)])


@pytest.fixture
def rows_read(monkeypatch):
    """Track input file row counts by partitioned table and requested version."""
    counts = defaultdict(Counter)
    original_read = PartitionedTable.read

    def spy_read(table, version=None, parts=None):
        df = original_read(table, version, parts)
        files = (urlparse(file).path for file in df.inputFiles())
        counts[Path(table.path).name][version] += sum(
            pq.read_metadata(f).num_rows for f in files
        )
        return df

    monkeypatch.setattr(PartitionedTable, "read", spy_read)
    return counts


@pytest.mark.parametrize(
    "job_type", [TrendingItemStream, SessionBasketStream, CartRecommendationStream]
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, rows_read, job_type
):
    days = [
        [add(3 * n + k, START + timedelta(n, hours=k)) for k in range(3)]
        for n in range(5)
    ]
    batches = [today + yesterday[:1] for yesterday, today in pairwise([[], *days])]
    job_args = {
        TrendingItemStream: [2],
        CartRecommendationStream: [make_rules_df(spark, [([5], 6, 0.5)]), 3],
    }
    run_batches(
        spark, tmp_path, job_type, "cart_events", batches, *job_args.get(job_type, [])
    )
    assert rows_read and all(
        0 < counts[4] == counts[3] for counts in rows_read.values()
    )


def test_late_correction_reads_only_affected_partition(spark, tmp_path, rows_read):
    baskets = [(n, 1, 1, START, START, [5]) for n in range(100)]
    job_args = [create_literal_table(spark, baskets, SCHEMAS["baskets"]), 0.5, 10]
    voids = [(n, n, START, True, None, None, None, None) for n in (0, 99)]
    job = run_batches(
        spark, tmp_path, ItemCountStream, "basket_changes", [voids] * 2, *job_args
    )
    assert_rows(job.result(), [(5, 98, True)])
    assert rows_read["baskets"][1] == 22


def test_daily_partition_auto_compacts_and_is_rescanned_only_for_newly_frequent_items(
    spark, tmp_path, rows_read, monkeypatch
):
    monkeypatch.setattr(partitioned, "COMPACT_AFTER", 4)
    basket_batches = [[[1, 2]] * 3 + [[1, 9]], [[1, 2]] * 4, [[1, 2]] * 4, [[1, 9]] * 2]
    batches = [
        [(0, 1, 1, START, START, items) for items in batch] for batch in basket_batches
    ]
    job = run_batches(spark, tmp_path, DailyPairStream, "baskets", batches)
    assert_rows(
        job.result().select("item_a", "item_b", "freq"), [(1, 2, 11), (1, 9, 3)]
    )
    assert rows_read["baskets"] == {0: 0, 1: 0, 2: 0, 3: 12, 4: 14}
    assert list(tmp_path.glob("job/baskets/part=*/snapshot=4"))
