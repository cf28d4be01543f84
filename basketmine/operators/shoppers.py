"""Shopper-level operators on baskets, keyed by ``shopper_id``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from basketmine.execution import Lookup, get_shuffle_partitions, union_all
from basketmine.functions.kernels import ItemsetMatcher, estimate_cardinality
from basketmine.operators.mining import Model
from basketmine.operators.ordering import with_row_number, top_per_group
from basketmine.operators.recommend import match_rules

# Maximum sketch memory per task in bytes, and the number of sketches packed into each row.
_SKETCH_BYTES, _BUNDLE_SETS = 128 * 2**20, 32


def purchase_histories(
    baskets: DataFrame, item_filter: DataFrame | None = None
) -> DataFrame:
    """Return the distinct ``items`` each shopper has bought.

    If ``item_filter`` is given, only items in its ``item`` column are included. Purchases are
    deduplicated before grouping by shopper, so even a shared account contributes at most one row
    per product.
    """
    shopper_baskets = baskets.filter("shopper_id IS NOT NULL")
    purchases = shopper_baskets.selectExpr("shopper_id", "explode_outer(items) AS item")
    if item_filter is not None:
        purchases = Lookup.of(item_filter.select("item")).join_to(purchases, ["item"])
    return (
        purchases.distinct()
        .repartition(get_shuffle_partitions(baskets), "shopper_id")
        .groupBy("shopper_id")
        .agg(expr("collect_list(item) AS items"))
    )


def campaign_audiences(
    baskets: DataFrame, rules: DataFrame, items: DataFrame, n: int
) -> DataFrame:
    """For each ``item``, return the top ``n`` shoppers who have not bought it, ranked (``place``)
    by the confidence of the best rule for that item that matches their purchase history.
    """
    item_rules = rules.join(
        items.selectExpr("item AS consequent"), "consequent", "left_semi"
    )
    prospects = (
        match_rules(purchase_histories(baskets), item_rules)
        .groupBy(expr("consequent AS item"), "shopper_id")
        .agg(expr("max(confidence) AS confidence"))
    )
    return top_per_group(prospects, "item", "confidence DESC, shopper_id", n)


def itemset_reach(baskets: DataFrame, model: Model, precision: int = 14) -> DataFrame:
    """Return the model's itemsets with an approximate distinct shopper count, ``n_shoppers``.

    Every basket with a shopper updates a HyperLogLog sketch (Flajolet et al., 2007) for each
    itemset it contains. This happens map-side, so shared accounts do not cause skew. A sketch uses
    ``2 ** precision`` bytes and has a standard error of about ``2 ** (-precision / 2)``. The
    baskets are scanned once for each chunk of itemsets whose sketches fit in ``_SKETCH_BYTES``.
    """
    itemsets = with_row_number(model.itemsets, ["items"], "id")
    # The shopper hash selects an HLL register, and its leading zeros determine the register value.
    hashed = baskets.filter("shopper_id IS NOT NULL").selectExpr(
        "items",
        f"int(pmod(xxhash64(shopper_id), {1 << precision})) AS register",
        "tinyint(65 - length(bin(xxhash64(shopper_id)))) AS level",
    )
    hashed, chunk_size = (
        hashed.coalesce(get_shuffle_partitions(baskets)),
        _SKETCH_BYTES >> precision,
    )
    offsets = range(0, max(itemsets.count(), 1), chunk_size)
    sketches = union_all(
        _build_hll_sketches(
            hashed, itemsets.filter(col("id").between(i, i + chunk_size - 1)), precision
        )
        for i in offsets
    )

    def estimate_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = np.int8(0)
        for batch in batches:
            for first_id, registers in zip(
                batch["first"].to_pylist(), batch["registers"]
            ):
                merged = np.maximum(
                    merged, np.frombuffer(registers.as_buffer(), np.int8)
                )
        counts = [
            estimate_cardinality(sketch)
            for sketch in merged.reshape(-1, 1 << precision)
        ]
        yield pa.record_batch(
            {"id": first_id + np.arange(len(counts)), "n_shoppers": counts}
        )

    estimates = sketches.groupBy("first").applyInArrow(
        estimate_reach, "id bigint, n_shoppers bigint"
    )
    return itemsets.join(estimates, "id", "left").selectExpr(
        "items", "freq", "least(coalesce(n_shoppers, 0), freq) AS n_shoppers"
    )


def _build_hll_sketches(
    hashed: DataFrame, itemsets: DataFrame, precision: int
) -> DataFrame:
    """Build partial HLL sketches per partition. Each row packs the ``registers`` for a block of
    consecutive itemsets, keyed by the ID of the ``first``."""
    itemsets_bc = hashed.sparkSession.sparkContext.broadcast(
        itemsets.toArrow().sort_by("id")
    )

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = ItemsetMatcher(itemsets_bc.value["items"].combine_chunks())
        registers = np.zeros((len(itemsets_bc.value), 1 << precision), np.int8)
        for batch in batches:
            register = batch["register"].to_numpy()
            level = batch["level"].to_numpy()
            for rows, itemset_idx in matcher.matches(batch["items"]):
                np.maximum.at(
                    registers.ravel(),
                    (itemset_idx << precision) + register[rows],
                    level[rows],
                )
        for start in range(0, len(registers), _BUNDLE_SETS):
            if (block := registers[start : start + _BUNDLE_SETS]).any():
                first_id = itemsets_bc.value["id"][start].as_py()
                yield pa.record_batch(
                    {"first": [first_id], "registers": [block.tobytes()]}
                )

    return hashed.mapInArrow(sketch_partition, "first bigint, registers binary")
