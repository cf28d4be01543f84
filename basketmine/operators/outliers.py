"""Detect outlier baskets: those that contain few frequent itemsets (He et al., 2005)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketmine.execution import Lookup, materialize
from basketmine.functions.kernels import ItemsetMatcher
from basketmine.operators.containment import PatternIndex
from basketmine.operators.ordering import with_running_total

_METRIC_COLUMNS = ["n_frequent_items", "n_itemsets", "total"]


def outlier_scores(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Score each basket by the frequent ``itemsets`` it contains; low scores indicate outliers.

    For each ``basket_id``, ``score`` is the total ``freq`` of its ``n_itemsets`` matching itemsets
    divided by the total ``freq`` of all itemsets, or 0.0 if there are none. ``peer_share`` is the
    fraction of baskets with the same ``n_frequent_items`` that have an equal or lower score,
    including the basket itself.
    """
    itemset_lookup = Lookup.of(
        itemsets.selectExpr("items AS members", "freq"), total="sum(freq)"
    )
    compute_metrics = (
        _compute_metrics_map_side
        if itemset_lookup.fits_broadcast
        else _compute_metrics_with_join
    )
    metrics = materialize(
        compute_metrics(baskets.select("basket_id", "items"), itemset_lookup.rows)
    )
    peer_counts = metrics.groupBy("n_frequent_items", "total").count()
    peer_counts = with_running_total(peer_counts, "n_frequent_items", "total", "count")
    peer_shares = peer_counts.selectExpr(
        "n_frequent_items", "total", "so_far / in_all AS peer_share"
    )
    score_expr = f"total / {itemset_lookup.metrics['total'] or 1} AS score"
    scored = Lookup.of(peer_shares).join_to(metrics, ["n_frequent_items", "total"])
    return scored.selectExpr(
        "basket_id",
        "int(n_frequent_items) AS n_frequent_items",
        "n_itemsets",
        score_expr,
        "peer_share",
    )


def _compute_metrics_with_join(baskets: DataFrame, sets: DataFrame) -> DataFrame:
    matches = PatternIndex.of(sets, "members").join_to(baskets, "left")
    agg_exprs = [
        "count_if(array_size(members) = 1)",
        "count(freq)",
        "coalesce(sum(freq), 0)",
    ]
    return (
        matches.groupBy("basket_id")
        .agg(*map(expr, agg_exprs))
        .toDF("basket_id", *_METRIC_COLUMNS)
    )


def _compute_metrics_map_side(baskets: DataFrame, sets: DataFrame) -> DataFrame:
    itemset_metrics = sets.selectExpr(
        "members", "bigint(size(members) = 1) AS single", "1L AS one", "freq"
    )
    broadcast_itemsets = sets.sparkSession.sparkContext.broadcast(
        itemset_metrics.toArrow()
    )

    def compute_partition_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        members, *metric_arrays = (
            column.combine_chunks() for column in broadcast_itemsets.value.columns
        )
        matcher = ItemsetMatcher(members)
        for batch in batches:
            totals = np.zeros((len(metric_arrays), len(batch)), np.int64)
            for basket_idx, itemset_idx in matcher.matches(batch["items"]):
                for total, values in zip(totals, metric_arrays):
                    np.add.at(total, basket_idx, values.to_numpy()[itemset_idx])
            yield pa.record_batch(
                [batch["basket_id"], *totals], ["basket_id", *_METRIC_COLUMNS]
            )

    schema = baskets.selectExpr(
        "basket_id", *(f"0L AS {name}" for name in _METRIC_COLUMNS)
    ).schema
    return baskets.mapInArrow(compute_partition_metrics, schema)
