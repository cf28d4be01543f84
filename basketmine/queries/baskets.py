"""Queries for sampling, pruning, aggregating and profiling baskets."""

from pyspark.sql import DataFrame, SparkSession

from basketmine.execution import new_scratch_dir, repartition_small_scan
from basketmine.functions.sets import join_with_spaces
from basketmine.functions.thresholds import JOB_SUPPORT
from basketmine.operators import baskets
from basketmine.operators.exploration import size_quantiles
from basketmine.operators.items import Census, rank_items
from basketmine.operators.mining import mine
from basketmine.operators.outliers import outlier_scores
from basketmine.plans.baskets import merge_baskets_job
from basketmine.queries import sql
from basketmine.sources.warehouse import (
    read_purchases,
    read_table,
    read_training_baskets,
    read_user_baskets,
)


def _ranked_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases = read_purchases(spark, data_dir)
    return baskets.order_by_rank(
        purchases, rank_items(Census.of(purchases).frequent(JOB_SUPPORT))
    )


_RANKED_PURCHASES = sql.pruned_baskets(
    sql.PURCHASES, "basket_id", sql.frequent_items(sql.PURCHASES)
)


def sample_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of the raw baskets for cheap trial runs."""
    raw_baskets = read_table(spark, data_dir, "baskets")
    return baskets.sample_baskets(raw_baskets).select("basket_id", "item_ids")


SAMPLE_BASKETS_SQL = (
    f"SELECT basket_id, item_ids FROM baskets WHERE {sql.is_sampled('basket_id')}"
)


def prune_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune each user basket to the items that are frequent in the training file, in rank order."""
    ranked_items = rank_items(
        Census.of(read_training_baskets(spark, data_dir)).frequent(JOB_SUPPORT)
    )
    pruned = baskets.prune_baskets(read_user_baskets(spark, data_dir), ranked_items)
    return pruned.select("basket_id", join_with_spaces("items")).toDF(
        "line_id", "basket"
    )


PRUNE_BASKETS_SQL = f"""
SELECT line_id, {sql.space_separated("items")} AS basket
FROM {sql.pruned_baskets(sql.USERS, "line_id", sql.frequent_items(sql.TRAINING))}"""


def prune_and_rank_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each basket's frequent items as ranks and IDs, most frequent first."""
    return _ranked_purchases(spark, data_dir).selectExpr(
        "basket_id", "ranks", "items AS item_ids"
    )


PRUNE_AND_RANK_BASKETS_SQL = (
    f"SELECT basket_id, ranks, items AS item_ids FROM {_RANKED_PURCHASES}"
)


def compact_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pruned baskets, with items in rank order, weighted by occurrence count."""
    compacted = baskets.compact_baskets(_ranked_purchases(spark, data_dir))
    return compacted.select(join_with_spaces("items").alias("basket"), "weight")


COMPACT_BASKETS_SQL = f"""
SELECT {sql.space_separated("items")} AS basket, count(*) AS weight FROM {_RANKED_PURCHASES} GROUP BY ALL"""


def conditional_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each frequent item's conditional pattern base: weighted prefixes of more frequent items."""
    compacted = baskets.compact_baskets(_ranked_purchases(spark, data_dir))
    prefixes = baskets.conditional_baskets(compacted)
    return prefixes.select("item", join_with_spaces("items").alias("prefix"), "weight")


CONDITIONAL_BASKETS_SQL = f"""
SELECT item, {sql.space_separated("items[:place - 1]")} AS prefix, count(*) AS weight
FROM (SELECT items, unnest(items) AS item, generate_subscripts(items, 1) AS place
      FROM {_RANKED_PURCHASES})
GROUP BY ALL"""


def merge_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw baskets and pre-aggregated legacy point-of-sale baskets into one weighted dataset."""
    output_dir = new_scratch_dir(spark)
    weighted_baskets = read_table(spark, data_dir, "weighted_baskets")
    merge_baskets_job(
        read_table(spark, data_dir, "baskets"), weighted_baskets, output_dir
    )
    return spark.read.parquet(output_dir).select(
        join_with_spaces("items").alias("basket"), "weight"
    )


MERGE_BASKETS_SQL = f"""
SELECT {sql.space_separated("items")} AS basket, count(*) AS weight
FROM (SELECT items FROM {sql.PURCHASES} UNION ALL SELECT items FROM {sql.WEIGHTED_PURCHASES})
GROUP BY ALL"""


def basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute basket size quantiles per store, since large baskets drive mining cost."""
    store_purchases = read_purchases(spark, data_dir).filter("store_id IS NOT NULL")
    return size_quantiles(store_purchases, ["store_id"], [50, 90, 99])


BASKET_SIZE_QUANTILES_SQL = f"""
SELECT store_id, len(sizes) AS n_baskets, sizes[-1] AS max_size,
    sizes[(50 * n_baskets + 99) // 100] AS p50,
    sizes[(90 * n_baskets + 99) // 100] AS p90,
    sizes[(99 * n_baskets + 99) // 100] AS p99
FROM (SELECT store_id, list_sort(list(len(items)::INTEGER)) AS sizes FROM {sql.PURCHASES}
      WHERE store_id IS NOT NULL GROUP BY store_id)"""


def basket_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each basket's frequent itemset coverage, with its percentile among similar-sized baskets."""
    purchases = read_purchases(spark, data_dir)
    return outlier_scores(
        repartition_small_scan(purchases, "basket_id"),
        mine(purchases, JOB_SUPPORT).itemsets,
    )


BASKET_OUTLIER_SCORES_SQL = f"""
WITH model AS MATERIALIZED (SELECT items AS members, freq FROM {sql.itemsets(sql.PURCHASES)}),
figures AS (
    SELECT basket_id, count(*) FILTER (len(members) = 1)::INT AS n_frequent_items,
        count(freq) AS n_itemsets, coalesce(sum(freq), 0) AS total
    FROM {sql.PURCHASES}
    LEFT JOIN {sql.containment_join(sql.PURCHASES, "(FROM model)", "members")} USING (basket_id)
    GROUP BY basket_id)
SELECT * EXCLUDE (total), coalesce(total / (SELECT sum(freq) FROM model), 0) AS score,
    cume_dist() OVER (PARTITION BY n_frequent_items ORDER BY total) AS peer_share
FROM figures
"""
