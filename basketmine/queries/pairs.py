"""Queries for item pair co-occurrence and similarity across the full product catalog."""

from pyspark.sql import DataFrame, SparkSession

from basketmine.execution import repartition_small_scan
from basketmine.operators import affinity, pairs
from basketmine.queries import sql
from basketmine.sources.warehouse import read_products, read_purchases

_ITEM_COUNTS = sql.item_counts(sql.PURCHASES)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 co-purchased items for each item, for a "bought together" panel."""
    return affinity.bought_together(read_purchases(spark, data_dir), n=10, min_count=3)


BOUGHT_TOGETHER_SQL = f"""
SELECT item_a AS item,
    row_number() OVER (PARTITION BY item_a ORDER BY pair.freq DESC, item_b)::INTEGER AS place,
    item_b AS companion, pair.freq AS together, pair.freq / a.freq AS confidence,
    confidence * a.n / b.freq AS lift
FROM {sql.pairs(sql.PURCHASES)} pair
JOIN {_ITEM_COUNTS} a ON a.item = item_a JOIN {_ITEM_COUNTS} b ON b.item = item_b
WHERE pair.freq >= 3 QUALIFY place <= 10"""


def substitute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely substitutes: same-category products that co-occur far less than expected by chance."""
    categorized_products = read_products(spark, data_dir).filter(
        "category_id IS NOT NULL"
    )
    return affinity.substitute_pairs(
        read_purchases(spark, data_dir), categorized_products, min_expected=5
    )


SUBSTITUTE_PAIRS_SQL = f"""
WITH product AS MATERIALIZED (FROM {_ITEM_COUNTS} JOIN products ON item = item_id)
SELECT a.item AS item_a, b.item AS item_b, a.category_id, coalesce(pair.freq, 0) AS together,
    a.freq * b.freq / a.n AS expected
FROM product a JOIN product b ON a.category_id = b.category_id AND a.item < b.item
LEFT JOIN {sql.pairs(sql.PURCHASES)} pair ON pair.item_a = a.item AND pair.item_b = b.item
WHERE a.freq * b.freq >= 5 * a.n AND 2 * a.n * together <= a.freq * b.freq"""


def item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of frequently co-purchased items for shelf and bundle planning."""
    return affinity.find_item_groups(
        read_purchases(spark, data_dir), min_count=3, one_in=5
    )


ITEM_GROUPS_SQL = f"""
WITH RECURSIVE link AS MATERIALIZED (
    SELECT item_a, item_b FROM {sql.pairs(sql.PURCHASES)} pair
    JOIN {_ITEM_COUNTS} a ON a.item = item_a JOIN {_ITEM_COUNTS} b ON b.item = item_b
    WHERE pair.freq >= 3 AND 5 * pair.freq >= greatest(a.freq, b.freq)),
reached(item, other) AS (
    SELECT item_a, item_a FROM link
    UNION
    SELECT item, item_b FROM reached JOIN link ON item_a = other)
SELECT item, min(other) AS group_item, count(*) AS group_size FROM reached GROUP BY item"""


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs with support of about 0.2% or more, with count error within 0.05% of all baskets."""
    purchases = repartition_small_scan(read_purchases(spark, data_dir), "basket_id")
    return pairs.approx_heavy_pairs(purchases, min_support=0.002, error=0.0005)


def approx_similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with high basket overlap, including rare items. Reported metrics are exact."""
    return affinity.find_similar_items(
        read_purchases(spark, data_dir), min_similarity=0.3, min_count=5
    )
