"""Readers for warehouse tables, each stored as a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from basketmine.execution import repartition_small_scan
from basketmine.operators.baskets import as_baskets, to_weighted_baskets
from basketmine.operators.ordering import with_row_number
from basketmine.operators.rules import clean_rules
from basketmine.sources.text import parse_baskets

HOLDOUT_START = "2025-03-01T00:00:00Z"

_LINES_SCHEMA = "line_id bigint, line string"

# Only the columns that the library reads. Explicit schemas avoid an inference job per scan.
SCHEMAS = {
    "basket_lines": _LINES_SCHEMA,
    "user_lines": _LINES_SCHEMA,
    "itemset_lines": _LINES_SCHEMA,
    "ranking_lines": _LINES_SCHEMA,
    "baskets": (
        "basket_id bigint, shopper_id bigint, store_id bigint, bought_at timestamp_ltz, "
        "received_at timestamp_ltz, item_ids array<int>"
    ),
    "basket_changes": (
        "change_id bigint, basket_id bigint, changed_at timestamp_ltz, voided boolean, "
        "shopper_id bigint, store_id bigint, bought_at timestamp_ltz, item_ids array<int>"
    ),
    "weighted_baskets": "store_id bigint, item_ids array<int>, weight bigint",
    "cart_events": (
        "event_id bigint, cart_id bigint, shopper_id bigint, kind string, item int, "
        "event_at timestamp_ltz, received_at timestamp_ltz"
    ),
    "archived_itemsets": "model_id bigint, item_ids array<int>, freq bigint",
    "stored_rules": "rule_id bigint, antecedent array<int>, consequent int, confidence double",
    "products": "item_id bigint, category_id bigint, price_cents bigint, promoted boolean",
    "categories": "category_id bigint, parent_id bigint",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "part": "p_partkey bigint, p_brand string",
    "events": "user_id bigint, ts timestamp_ntz, event_type string",
}


def read_table(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read a raw warehouse table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{warehouse_dir}/{name}.parquet")


def read_purchases(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read ``baskets`` with normalized ``items``."""
    return as_baskets(read_table(spark, warehouse_dir, "baskets"), "item_ids")


def split_purchases(
    spark: SparkSession, warehouse_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split timestamped purchases into training and holdout sets at ``HOLDOUT_START``."""
    purchases = read_purchases(spark, warehouse_dir)
    cutoff = f"TIMESTAMP_LTZ '{HOLDOUT_START}'"
    return purchases.filter(f"bought_at < {cutoff}"), purchases.filter(
        f"bought_at >= {cutoff}"
    )


def read_weighted_purchases(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read ``weighted_baskets`` with normalized ``items`` and a positive ``weight``."""
    baskets = as_baskets(
        read_table(spark, warehouse_dir, "weighted_baskets"), "item_ids"
    )
    return to_weighted_baskets(baskets.filter("weight IS NULL OR weight >= 1"))


def read_line_baskets(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read a table of text lines as ``basket_id`` (the line ID) and ``items`` (null if invalid)."""
    lines = read_table(spark, warehouse_dir, name).withColumnRenamed(
        "line_id", "basket_id"
    )
    return parse_baskets(repartition_small_scan(lines, "basket_id")).drop("line")


def read_numbered_baskets(
    spark: SparkSession, warehouse_dir: str, name: str
) -> DataFrame:
    """Like :func:`read_line_baskets`, but ``basket_id`` is the zero-based line number."""
    lines = with_row_number(
        read_table(spark, warehouse_dir, name), ["line_id"], "basket_id"
    )
    return parse_baskets(repartition_small_scan(lines, "basket_id")).select(
        "basket_id", "items"
    )


def read_training_baskets(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read the valid ``basket_lines`` as baskets."""
    return read_line_baskets(spark, warehouse_dir, "basket_lines").filter(
        "items IS NOT NULL"
    )


def read_user_baskets(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read all ``user_lines`` as baskets; invalid lines have null ``items``."""
    return read_line_baskets(spark, warehouse_dir, "user_lines")


def read_active_rules(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read the valid rules from ``stored_rules``."""
    return clean_rules(read_table(spark, warehouse_dir, "stored_rules"))


def read_archived_models(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read ``archived_itemsets`` as ``model_id``, ``items`` and ``freq``, keeping invalid rows."""
    return read_table(spark, warehouse_dir, "archived_itemsets").withColumnRenamed(
        "item_ids", "items"
    )


def read_products(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Read ``products``, adding ``item``: the ID cast to INT to match baskets, null on overflow."""
    return read_table(spark, warehouse_dir, "products").selectExpr(
        "try_cast(item_id AS INT) AS item", "*"
    )
