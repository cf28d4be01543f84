"""Queries for item counts, support thresholds and frequency rankings."""

from pyspark.sql import DataFrame, SparkSession

from basketmine.functions.thresholds import JOB_SUPPORT, support_count
from basketmine.operators import items
from basketmine.queries import sql
from basketmine.sources.warehouse import (
    read_purchases,
    read_weighted_purchases,
    read_training_baskets,
)


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training baskets that contain each item."""
    return items.item_counts(read_training_baskets(spark, data_dir))


ITEM_COUNTS_SQL = f"SELECT item, freq FROM {sql.item_counts(sql.TRAINING)}"


def support_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of valid training baskets and the minimum count for ``JOB_SUPPORT``."""
    return items.support_threshold(read_training_baskets(spark, data_dir), JOB_SUPPORT)


SUPPORT_THRESHOLD_SQL = f"""
SELECT count(*) AS n_baskets, ceil(0.092::DOUBLE * count(*))::BIGINT AS min_count
FROM {sql.TRAINING}"""


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent items in the pre-aggregated baskets, with their weighted counts."""
    item_stats = items.Census.of(read_weighted_purchases(spark, data_dir))
    return item_stats.frequent(JOB_SUPPORT).select("item", "freq")


FREQUENT_ITEMS_SQL = (
    f"SELECT item, freq FROM {sql.frequent_items(sql.WEIGHTED_PURCHASES)}"
)


def rank_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all items in the training file by descending frequency, starting at 0."""
    item_stats = items.Census.of(read_training_baskets(spark, data_dir))
    return items.rank_items(item_stats.counts).select("item", "freq", "rank")


RANK_ITEMS_SQL = f"SELECT item, freq, rank FROM {sql.item_counts(sql.TRAINING)}"


def ranked_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchased item with its count, support threshold and rank (null if infrequent)."""
    item_stats = items.Census.of(read_purchases(spark, data_dir))
    ranks = items.rank_items(item_stats.frequent(JOB_SUPPORT)).select("item", "rank")
    min_count = support_count(item_stats.n_baskets, JOB_SUPPORT)
    return item_stats.counts.join(ranks, "item", "left").selectExpr(
        "item", "freq", f"{min_count}L AS min_count", "rank AS item_rank"
    )


RANKED_ITEM_COUNTS_SQL = f"""
SELECT item, freq, ceil(0.092::DOUBLE * n)::BIGINT AS min_count,
    CASE WHEN freq >= min_count THEN rank END AS item_rank
FROM {sql.item_counts(sql.PURCHASES)}"""
