"""Clean, sample, prune and aggregate baskets."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, sort_array

from basketmine.execution import MAX_INLINE_ITEMS, Lookup
from basketmine.functions.sets import array_literal, distinct_items
from basketmine.functions.thresholds import (
    SAMPLE_FRACTION,
    SAMPLE_SEED,
    validate_fraction,
)
from basketmine.operators.labels import with_labels


def as_baskets(df: DataFrame, column: str = "items") -> DataFrame:
    """Convert an array column to ``items``, dropping null arrays and null or duplicate items."""
    non_null_df = df.filter(f"{column} IS NOT NULL").withColumnRenamed(column, "items")
    return non_null_df.withColumn("items", distinct_items("items"))


def item_type(baskets: DataFrame, column: str = "items") -> str:
    """Return the SQL type of the items."""
    return baskets.schema[column].dataType.elementType.simpleString()


def to_weighted_baskets(
    baskets: DataFrame, by: Sequence[str] = (), signed: bool = False
) -> DataFrame:
    """Select ``by``, ``items`` and ``weight``, defaulting missing or null weights to 1. A weight
    below 1 fails the job unless ``signed`` is set to allow retractions."""
    weight = "1L"
    if "weight" in baskets.columns:
        weight = "coalesce(bigint(weight), 1L)"
        if not signed:
            weight = f"IF(weight < 1, raise_error('a basket weight must be positive'), {weight})"
    return baskets.selectExpr(*by, "items", f"{weight} AS weight")


def sample_baskets(
    baskets: DataFrame,
    fraction: float = SAMPLE_FRACTION,
    seed: int = SAMPLE_SEED,
    key: str = "basket_id",
) -> DataFrame:
    """Take a Bernoulli sample without replacement, based on the MD5 hash of ``<seed>:<key>``.

    A row is kept if the first 8 hex digits are below ``fraction * 2**32``. Unlike Spark's built-in
    sampling, this is independent of file layout and retries, and a larger fraction gives a superset.
    """
    threshold = math.ceil(validate_fraction("fraction", fraction) * 2**32)
    if threshold == 2**32:
        return baskets
    # Hex digits sort in numeric order, so the digest can be compared as a string.
    return baskets.filter(f"md5(concat('{int(seed)}:', {key})) < '{threshold:08x}'")


def compact_baskets(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Deduplicate baskets, summing their ``weight``. Items must be consistently ordered."""
    return (
        to_weighted_baskets(baskets, by)
        .groupBy(*by, "items")
        .agg(expr("sum(weight) AS weight"))
    )


def merge_baskets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the weighted union of two basket tables, with items sorted ascending."""
    combined = to_weighted_baskets(left).union(to_weighted_baskets(right))
    return compact_baskets(combined.withColumn("items", sort_array("items")))


def order_by_rank(
    df: DataFrame, ranked: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Filter ``items`` to ranked items, sort them most frequent first, and add their ``ranks``.

    All rows are preserved, possibly with empty arrays. Small rankings are inlined in the plan, and
    those within the broadcast limit use a map-side lookup. Only larger ones need a per-item join.
    """
    max_inline_items = MAX_INLINE_ITEMS.of(df)
    if not ranked.filter(f"rank >= {max_inline_items}").isEmpty():
        return _look_up_ranks(df, ranked, by)
    if by:
        rankings = ranked.groupBy(*by).agg(
            expr("sort_array(collect_list(struct(rank, item))) AS r")
        )
        rankings = Lookup.of(
            rankings.selectExpr(*by, "r.item AS _ranking", "r.rank AS _ranks")
        )
        df = rankings.join_to(df, by, "left")
    else:
        ranking = sorted(ranked.select("rank", "item").collect())
        df = df.withColumns(
            {
                "_ranking": array_literal([row.item for row in ranking], item_type(df)),
                "_ranks": array_literal([row.rank for row in ranking], "int"),
            }
        )
    ranks_expr = "transform(items, item -> element_at(_ranks, int(array_position(_ranking, item))))"
    return (
        df.withColumn(
            "items", expr("coalesce(array_intersect(_ranking, items), array())")
        )
        .withColumn("ranks", expr(ranks_expr))
        .drop("_ranking", "_ranks")
    )


def _look_up_ranks(df: DataFrame, ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    labels = ranked.selectExpr("*", "array(struct(rank, item)) AS labels")
    labeled_df = with_labels(df, labels, by).withColumn("labels", sort_array("labels"))
    array_columns = {"items": col("labels.item"), "ranks": col("labels.rank")}
    return labeled_df.withColumns(array_columns).drop("labels")


def prune_baskets(
    baskets: DataFrame, ranked: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Drop unranked items from each basket and sort the rest by rank."""
    return order_by_rank(baskets, ranked, by).drop("ranks")


def item_prefixes(ordered: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per basket and ``item``, with the prefix of ``items`` preceding it."""
    exploded = to_weighted_baskets(ordered, by).selectExpr(
        "*", "posexplode_outer(items) AS (position, item)"
    )
    # Plain posexplode adds a filter on the array, which would evaluate the array two more times.
    return exploded.filter("item IS NOT NULL").selectExpr(
        *by, "item", "slice(items, 1, position) AS items", "weight"
    )


def conditional_baskets(ordered: DataFrame, item: object = None) -> DataFrame:
    """Build the conditional pattern base of each ``item`` (or the given one): the distinct prefixes
    of more frequent ``items`` preceding it in rank-ordered baskets, with their ``weight``.
    """
    prefixes = item_prefixes(ordered)
    if item is not None:
        prefixes = prefixes.filter(col("item") == item)
    return compact_baskets(prefixes, by=["item"])


def relabel_baskets(baskets: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each ``item`` with its array of ``labels``, such as its categories.

    Unlabeled items are dropped; baskets that become empty are preserved.
    """
    return (
        with_labels(baskets, labels)
        .withColumn("items", distinct_items("labels"))
        .drop("labels")
    )
