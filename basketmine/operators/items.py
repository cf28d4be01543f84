"""Item frequency counts and ranking of frequent items."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr

from basketmine.execution import (
    MAX_INLINE_ITEMS,
    Lookup,
    materialize,
    materialize_with_metrics,
)
from basketmine.functions.thresholds import support_count, support_count_column
from basketmine.operators.baskets import to_weighted_baskets
from basketmine.operators.ordering import with_row_number


def item_counts(baskets: DataFrame) -> DataFrame:
    """Return each ``item`` with its ``freq``, the number of baskets that contain it."""
    exploded = to_weighted_baskets(baskets).selectExpr(
        "explode_outer(items) AS item", "weight"
    )
    return (
        exploded.filter("item IS NOT NULL")
        .groupBy("item")
        .agg(expr("sum(weight) AS freq"))
    )


def support_threshold(baskets: DataFrame, min_support: float) -> DataFrame:
    """Return one row with ``n_baskets`` and the absolute ``min_count`` for a relative support."""
    total = to_weighted_baskets(baskets).selectExpr(
        "coalesce(sum(weight), 0) AS n_baskets"
    )
    return total.withColumn(
        "min_count", support_count_column("n_baskets", min_support, 0)
    )


def frequent_items(counts: DataFrame, min_count: int | Column) -> DataFrame:
    """Return the items whose ``freq`` is at least ``min_count``."""
    return counts.filter(col("freq") >= min_count)


def most_frequent(counts: DataFrame, n: int) -> pa.Array:
    """Return the top ``n`` items by ``freq``, in rank order."""
    return (
        counts.orderBy(desc("freq"), "item").limit(n).toArrow()["item"].combine_chunks()
    )


def rank_items(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a zero-based ``rank`` to frequent items, ordered by descending ``freq``, then by item.

    A ranking within the inline limit is returned as a local relation, which later steps can read
    without triggering a job. Larger rankings are numbered using range partitioning.
    """
    if by:
        # A group has at most (mean basket size / support) frequent items, however large it is.
        row_number_expr = (
            f"row_number() OVER (PARTITION BY {', '.join(by)} ORDER BY freq DESC, item)"
        )
        return materialize(counts.selectExpr("*", f"{row_number_expr} - 1 AS rank"))
    sort_cols = [desc("freq"), "item"]
    inline_limit = MAX_INLINE_ITEMS.of(counts)
    top_items = counts.orderBy(*sort_cols).limit(inline_limit + 1).toArrow()
    if top_items.num_rows > inline_limit:
        return with_row_number(counts, sort_cols, "rank").withColumn(
            "rank", expr("int(rank)")
        )
    ranks = pa.array(range(top_items.num_rows), pa.int32())
    return counts.sparkSession.createDataFrame(top_items.append_column("rank", ranks))


@dataclass(frozen=True)
class Census:
    """Item statistics computed in a single pass over the baskets.

    ``tallies`` holds each item's ``freq`` and ``volume``. The volume is the total size of the
    baskets containing the item, which measures the cost of gathering them. Each group also has a
    null-item row with totals over all its baskets. ``n_mentions`` is the total size of all baskets.
    """

    tallies: DataFrame
    by: Sequence[str]
    n_baskets: int
    n_mentions: float

    @classmethod
    def of(cls, baskets: DataFrame, by: Sequence[str] = ()) -> "Census":
        exploded = (
            to_weighted_baskets(baskets, by)
            .selectExpr("*", "double(weight) * size(items) AS volume")
            .selectExpr("*", "explode(concat(items, array(NULL))) AS item")
        )
        item_stats, metrics = materialize_with_metrics(
            exploded.groupBy(*by, "item").agg(
                expr("sum(weight) AS freq"), expr("sum(volume) AS volume")
            ),
            n_baskets="coalesce(sum(IF(item IS NULL, freq, 0)), 0)",
            n_mentions="coalesce(sum(IF(item IS NULL, volume, 0)), 0)",
        )
        return cls(item_stats, by, **metrics)

    @property
    def counts(self) -> DataFrame:
        """Per-item statistics, excluding the group total rows."""
        return self.tallies.filter("item IS NOT NULL")

    @property
    def totals(self) -> DataFrame:
        """``n_baskets`` per group."""
        return self.tallies.filter("item IS NULL").selectExpr(
            *self.by, "freq AS n_baskets"
        )

    def frequent(self, min_support: float, min_count: int = 1) -> DataFrame:
        """Return statistics for the frequent items, with their group's ``min_count``."""
        if self.by:
            counts = self.counts.join(self.totals, list(self.by))
            threshold = support_count_column("n_baskets", min_support, min_count)
        else:
            counts = self.counts
            threshold = expr(
                f"{support_count(self.n_baskets, min_support, min_count)}L"
            )
        return frequent_items(counts, threshold).withColumn("min_count", threshold)


def popular_candidates(
    baskets: DataFrame, ranked_items: DataFrame, n: int
) -> DataFrame:
    """Return the top ``size(items) + n`` ranked items for each ``basket_id``, which is enough to
    include the ``n`` most frequent items not already in the basket."""
    candidate_ranks = baskets.selectExpr(
        "basket_id", f"explode(sequence(0, size(items) + {n - 1})) AS rank"
    )
    return Lookup.of(ranked_items.select("rank", "item", "freq")).join_to(
        candidate_ranks, ["rank"]
    )
