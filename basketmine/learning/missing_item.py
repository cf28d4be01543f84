"""Predict a basket's missing item by scoring candidates against all of its items."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, expr

from basketmine.execution import Lookup, materialize_with_metrics
from basketmine.functions.kernels import ItemIndex, parent_indices
from basketmine.operators.baskets import item_type
from basketmine.operators.items import Census, popular_candidates, rank_items
from basketmine.operators.pairs import mirror_pairs, pair_counts, with_item_counts

# Fixed-point scale for weights, so sums are exact regardless of aggregation order.
_WEIGHT_UNIT = 2**20
# Approximate number of weights a task sums per chunk.
_MAX_WORKING_WEIGHTS = 1 << 20


def hold_out_one_item(baskets: DataFrame) -> DataFrame:
    """Hold out one item as ``hidden_item`` from each basket with at least two items. The item with
    the smallest MD5 of ``<basket_id>:<item>`` is chosen, which is arbitrary but deterministic.
    """
    hashed = "transform(items, item -> struct(md5(concat(basket_id, ':', item)), item AS item))"
    return (
        baskets.filter("size(items) > 1")
        .withColumn("hidden_item", expr(f"array_min({hashed}).item"))
        .withColumn("items", expr("array_remove(items, hidden_item)"))
    )


@dataclass(frozen=True)
class MissingItemModel:
    """Sparse item-to-item ``weights`` and item ``counts`` for all training items.

    The weight from item A to item B is the certainty factor, (P(B|A) - P(B)) / (1 - P(B)).
    A candidate's score is the sum of its weights from the items in the basket.
    """

    weights: Lookup
    counts: DataFrame

    @classmethod
    def train(
        cls, baskets: DataFrame, min_pair_count: int = 3, min_gain: float = 0.05
    ) -> "MissingItemModel":
        """Train on all baskets. A pair must co-occur in at least ``min_pair_count`` baskets and
        raise the consequent's probability by at least ``min_gain``. This limits an item's number of
        weights to the mean size of its baskets divided by ``min_gain``."""
        item_stats = Census.of(baskets)
        pairs = mirror_pairs(pair_counts(baskets, min_pair_count, item_stats))
        prior = f"freq_b / {item_stats.n_baskets}"
        gain = f"(freq / (freq_a + {min_pair_count}) - {prior})"
        weight = f"bigint({_WEIGHT_UNIT} * {gain} / (1 - {prior})) AS weight"
        strong_pairs = with_item_counts(pairs, item_stats.counts).filter(
            f"{gain} >= {min_gain}"
        )
        weights = strong_pairs.selectExpr("item_a AS held", "item_b AS item", weight)
        return cls(Lookup.of(weights), item_stats.counts)

    def predict(self, baskets: DataFrame) -> DataFrame:
        """Add ``predicted_item``, the highest-scoring item not already in the basket.

        Ties go to the smallest item. A basket with no candidates falls back to the most frequent
        training item it does not contain, or null if there is none. Scoring runs map-side when the
        weights fit within the broadcast limit.
        """
        if self.weights.fits_broadcast:
            prediction_col = _predict_with_udf(self.weights.rows, item_type(baskets))
            predicted = baskets.withColumn("predicted_item", prediction_col)
        else:
            predicted = _predict_with_join(self.weights, baskets)
        predicted, metrics = materialize_with_metrics(
            predicted, n="count_if(predicted_item IS NULL)"
        )
        if metrics["n"] == 0:
            return predicted
        unscored = predicted.filter("predicted_item IS NULL").select(
            "basket_id", "items"
        )
        basket_items = unscored.selectExpr("basket_id", "explode(items) AS item")
        fallback = (
            popular_candidates(unscored, rank_items(self.counts), 1)
            .join(basket_items, ["basket_id", "item"], "left_anti")
            .groupBy("basket_id")
            .agg(expr("min_by(item, rank) AS fallback"))
        )
        return (
            predicted.join(fallback, "basket_id", "left")
            .withColumn("predicted_item", coalesce("predicted_item", "fallback"))
            .drop("fallback")
        )


def _predict_with_join(weights: Lookup, baskets: DataFrame) -> DataFrame:
    basket_items = baskets.selectExpr("basket_id", "explode(items) AS held")
    candidates = weights.join_to(basket_items, ["held"]).select(
        "basket_id", "item", "weight"
    )
    # A null weight flags an item that is already in the basket.
    scores = candidates.union(basket_items.selectExpr("*", "NULL")).groupBy(
        "basket_id", "item"
    )
    scores = scores.agg(
        expr("sum(weight) AS score"), expr("any(weight IS NULL) AS is_held")
    )
    top_item = expr("min(struct(-score, item)).item AS predicted_item")
    predictions = scores.filter("NOT is_held").groupBy("basket_id").agg(top_item)
    return baskets.join(predictions, "basket_id", "left")


def _predict_with_udf(weights: DataFrame, result_type: str) -> Column:
    # One row per item, in ascending order. A self-weight of -inf excludes the basket's own items.
    all_items = weights.selectExpr("explode(array(held, item)) AS held").distinct()
    edges = weights.union(all_items.selectExpr("held", "held", "double('-inf')"))
    table = edges.groupBy("held").agg(
        expr("collect_list(item)"), expr("collect_list(weight)")
    )
    table = table.toDF("item", "others", "weights").toArrow().sort_by("item")
    weights_bc = weights.sparkSession.sparkContext.broadcast(table)

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(weights_bc.value)
        items, neighbours, edge_weights = (
            col.combine_chunks() for col in weights_bc.value.columns
        )
        targets = pa.ListArray.from_arrays(neighbours.offsets, index.find(neighbours))
        fan_out = np.diff(neighbours.offsets)
        for baskets in batches:
            codes = index.find(baskets)
            rows = parent_indices(baskets)
            codes, rows, best = (
                codes[codes >= 0],
                rows[codes >= 0],
                np.full(len(baskets), -1),
            )
            chunk_ids = (
                np.bincount(rows, fan_out[codes]).cumsum() // _MAX_WORKING_WEIGHTS
            )
            split_points = np.flatnonzero(np.diff(chunk_ids[rows])) + 1
            for code, row in zip(
                np.split(codes, split_points), np.split(rows, split_points)
            ):
                pair_keys = (
                    row.repeat(fan_out[code]) * len(items)
                    + targets.take(code).flatten()
                )
                pair_keys, inverse = np.unique(pair_keys, return_inverse=True)
                scores = np.bincount(inverse, edge_weights.take(code).flatten())
                row, item = np.divmod(pair_keys[scores > 0], len(items))
                order = np.lexsort([-scores[scores > 0], row])
                top_indices = order[np.flatnonzero(np.diff(row, prepend=-1))]
                best[row[top_indices]] = item[top_indices]
            yield items.take(pa.array(best, mask=best < 0))

    return arrow_udf(predict_batches, result_type)("items")
