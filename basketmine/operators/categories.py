"""Mine itemsets and association rules over a product category hierarchy."""

from pyspark.sql import DataFrame

from basketmine.execution import materialize, materialize_with_metrics, written_table
from basketmine.operators.baskets import relabel_baskets
from basketmine.operators.items import Census
from basketmine.operators.mining import mine_frequent_pairs, mine
from basketmine.operators.pairs import mirror_pairs, with_item_counts


def category_ancestors(categories: DataFrame) -> DataFrame:
    """Return all ``ancestors`` of each ``category_id`` that has a ``parent_id``.

    Uses pointer jumping: each iteration merges in the farthest known ancestor's list, doubling the
    depth covered. Cycles and unknown parents are safe because iteration stops when no list grows.
    """
    lineage = categories.filter("parent_id IS NOT NULL").selectExpr(
        "category_id", "array(parent_id) AS ancestors", "parent_id AS farthest"
    )
    while True:
        lookup = lineage.selectExpr(
            "category_id AS farthest", "ancestors AS more", "farthest AS next"
        )
        expanded = lineage.join(lookup, "farthest", "left").selectExpr(
            "category_id",
            "size(ancestors) AS n_before",
            "array_union(ancestors, coalesce(more, array())) AS ancestors",
            "next AS farthest",
        )
        pending_count_expr = (
            "count_if(size(ancestors) > n_before AND farthest IS NOT NULL)"
        )
        lineage, metrics = materialize_with_metrics(
            expanded, written_table, n=pending_count_expr
        )
        if metrics["n"] == 0:
            return lineage.select("category_id", "ancestors")


def category_itemsets(
    baskets: DataFrame, products: DataFrame, min_support: float
) -> DataFrame:
    """Mine frequent category itemsets. ``products`` maps each ``item`` to its ``category_id``."""
    labels = products.selectExpr("item", "array(category_id) AS labels")
    return mine(
        materialize(relabel_baskets(baskets, labels).select("items")), min_support
    ).itemsets


def cross_level_rules(
    baskets: DataFrame, products: DataFrame, categories: DataFrame, min_support: float
) -> DataFrame:
    """Mine ``from_category`` to ``to_category`` rules across all levels of the hierarchy.

    Each basket is expanded to its items' categories and all of their ancestors. Rules between a
    category and its own ancestor are excluded.
    """
    lineage = category_ancestors(categories)
    labels = products.join(lineage, "category_id", "left").selectExpr(
        "item", "array_append(coalesce(ancestors, array()), category_id) AS labels"
    )
    category_baskets = materialize(relabel_baskets(baskets, labels).select("items"))
    ancestor_pairs = lineage.selectExpr(
        "category_id", "explode(ancestors) AS ancestor"
    ).selectExpr("sort_array(array(category_id, ancestor)) AS items")
    stats = Census.of(category_baskets)
    unrelated_pairs = (
        mine_frequent_pairs(category_baskets, stats, min_support)
        .join(ancestor_pairs, "items", "left_anti")
        .selectExpr("items[0] AS item_a", "items[1] AS item_b", "freq")
    )
    return with_item_counts(mirror_pairs(unrelated_pairs), stats.counts).selectExpr(
        "item_a AS from_category",
        "item_b AS to_category",
        "freq",
        "freq / freq_a AS confidence",
    )
