"""Utilities to condense, compare, validate and format itemset DataFrames."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketmine.execution import materialize
from basketmine.functions.sets import item_set, join_with_spaces
from basketmine.operators.rules import leave_one_out

_IS_VALID_ITEMSET = "array_size(items) > 0 AND freq >= 1"


def clean_itemsets(raw_itemsets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clean external itemsets: drop empty itemsets and counts below 1, then deduplicate, keeping
    the highest count."""
    valid_itemsets = raw_itemsets.withColumn("items", item_set("items")).filter(
        _IS_VALID_ITEMSET
    )
    return valid_itemsets.groupBy(*by, "items").agg(expr("max(freq) AS freq"))


def audit_models(raw_itemsets: DataFrame, model_col: str) -> DataFrame:
    """Count data quality issues per saved model: invalid rows, itemsets with conflicting counts,
    itemsets missing an immediate subset, and itemsets with a higher count than such a subset.
    """
    normalized = raw_itemsets.withColumn("items", item_set("items"))
    normalized = normalized.selectExpr(
        model_col, "items", f"IF({_IS_VALID_ITEMSET}, freq, NULL) AS freq"
    )
    itemset_stats = materialize(
        normalized.groupBy(model_col, "items").agg(
            expr("count(*) AS n_rows"),
            expr("count(freq) AS n_usable"),
            expr("min(freq) AS least_freq"),
            expr("max(freq) AS freq"),
        )
    )
    valid_itemsets = itemset_stats.filter("n_usable > 0")
    subsets = valid_itemsets.selectExpr(
        model_col, "items AS antecedent", "freq AS subset_freq"
    )
    violations = (
        leave_one_out(valid_itemsets)
        .join(subsets, [model_col, "antecedent"], "left")
        .selectExpr(
            model_col,
            "items",
            "subset_freq IS NULL AS lacks",
            "freq > subset_freq AS exceeds",
        )
        .filter("lacks OR exceeds")
        .groupBy(model_col, "items")
        .agg(expr("any(lacks) AS lacks"), expr("any(exceeds) AS exceeds"))
    )
    combined = itemset_stats.unionByName(violations, allowMissingColumns=True)
    return combined.groupBy(model_col).agg(
        expr("sum(n_rows) AS n_rows"),
        expr("sum(n_rows - n_usable) AS n_unusable"),
        expr("count(freq) AS n_itemsets"),
        expr("count_if(least_freq < freq) AS n_conflicting"),
        expr("count_if(lacks) AS n_missing_subset"),
        expr("count_if(exceeds) AS n_above_subset"),
    )


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the itemsets of a complete model that have no superset with the same count.
    ``is_maximal`` flags those with no superset. Both checks need only the immediate supersets.
    """
    itemset_counts = itemsets.selectExpr("items", "freq", "NULL AS superset_freq")
    superset_counts = leave_one_out(itemsets).selectExpr("antecedent", "NULL", "freq")
    return (
        itemset_counts.union(superset_counts)
        .groupBy("items")
        .agg(expr("max(freq) AS freq"), expr("max(superset_freq) AS superset_freq"))
        .filter("freq > coalesce(superset_freq, 0)")
        .selectExpr("items", "freq", "superset_freq IS NULL AS is_maximal")
    )


def compare_models(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the itemsets in either model with ``freq_before`` and ``freq_after``, null if absent."""
    return before.selectExpr("items", "freq AS freq_before").join(
        after.selectExpr("items", "freq AS freq_after"), "items", "full"
    )


def format_itemsets(itemsets: DataFrame, style: str = "line") -> DataFrame:
    """Add a formatted string column named after ``style``. Items must already be in rank order.

    ``line`` lists the rarest item first, as in ``3 2 1``; ``display`` gives ``{1,2,3}: 3``.
    """
    if style == "line":
        return itemsets.withColumn(style, join_with_spaces("reverse(items)"))
    if style == "display":
        display_expr = (
            "concat('{', array_join(CAST(items AS ARRAY<STRING>), ','), '}: ', freq)"
        )
        return itemsets.withColumn(style, expr(display_expr))
    raise ValueError(f"style must be 'line' or 'display', not {style!r}")


def sort_itemsets(formatted: DataFrame) -> DataFrame:
    """Return the formatted lines in lexicographic order: ``1``, ``10``, ``10 1``, ``2``."""
    return formatted.select("line").orderBy("line")
