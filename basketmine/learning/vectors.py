"""Item embeddings learned from co-purchases."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, expr

from basketmine.execution import Lookup
from basketmine.functions.kernels import ItemIndex, parent_indices
from basketmine.operators.items import Census


def train_item_embeddings(
    baskets: DataFrame, min_count: int, dim: int = 32, n_iter: int = 2
) -> DataFrame:
    """Return ``item``, ``freq`` and a unit ``embedding`` for items in ``min_count`` or more baskets.

    Embeddings are initialised randomly. Each of the ``n_iter`` passes averages the item vectors in
    each basket, then sets each item's vector to the sum of its basket vectors minus the sum expected
    by chance (FastRP; Chen et al., 2019). Items with similar co-purchases converge, while unrelated
    items stay nearly orthogonal. No item pairs are generated, so the cost is linear in the input.
    """
    item_stats = Census.of(baskets)
    axes = [f"x{axis}" for axis in range(dim)]
    counts = item_stats.frequent(0, min_count).select("item", "freq")
    init_exprs = [f"xxhash64(item, {axis}) / {2**63}D" for axis in range(dim)]
    vectors = counts.withColumn("embedding", _l2_normalize(init_exprs))
    for _ in range(n_iter):
        # Down-weight popular items, which carry little information about a basket.
        scaled = (f"embedding[{axis}] / sqrt(freq) AS x{axis}" for axis in range(dim))
        lookup = Lookup.of(vectors.selectExpr("item", *scaled))
        sum_vectors = (
            _vector_sums_map_side if lookup.fits_broadcast else _vector_sums_with_join
        )
        sums = (
            sum_vectors(baskets, lookup, axes)
            .groupBy("item")
            .sum(*axes)
            .toDF("item", *axes)
        )
        sums = Lookup.of(
            sums, **{x: f"nvl(max(IF(item IS NULL, {x}, NULL)), 0)" for x in axes}
        )
        expected = {
            x: f"freq * {sums.metrics[x]!r}D / {item_stats.n_baskets}" for x in axes
        }
        # Add a tiny multiple of the initial vector so an item in every basket stays non-zero.
        residuals = [
            f"{x} - {expected[x]} + 1e-9 * {init}" for x, init in zip(axes, init_exprs)
        ]
        vectors = sums.join_to(counts, ["item"]).withColumn(
            "embedding", _l2_normalize(residuals)
        )
    return vectors.select("item", "freq", "embedding")


def _l2_normalize(components: list[str]) -> Column:
    norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"
    scaled = (
        f"transform(array({norm}), length -> transform(vector, x -> x / length))[0]"
    )
    return expr(
        f"transform(array(array({', '.join(components)})), vector -> {scaled})[0]"
    )


def _vector_sums_with_join(
    baskets: DataFrame, vectors: Lookup, axes: list[str]
) -> DataFrame:
    """Emit each basket's mean vector once per item, and once with a null item for the total."""
    joined = vectors.join_to(
        baskets.selectExpr("basket_id", "explode(items) AS item"), ["item"]
    )
    means = joined.groupBy("basket_id").agg(
        expr("collect_list(item) AS items"), *(avg(axis).alias(axis) for axis in axes)
    )
    return means.selectExpr("explode(concat(items, array(NULL))) AS item", *axes)


def _vector_sums_map_side(
    baskets: DataFrame, vectors: Lookup, axes: list[str]
) -> DataFrame:
    """Return the rows of :func:`_vector_sums_with_join`, summed by item within each partition."""
    vectors_bc = baskets.sparkSession.sparkContext.broadcast(vectors.rows.toArrow())

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = vectors_bc.value
        index = ItemIndex(vectors_bc.value)
        sums = np.zeros((len(axes), len(table) + 1))
        for batch in batches:
            codes = index.find(batch["items"])
            rows = parent_indices(batch["items"])[codes >= 0]
            codes = codes[codes >= 0]
            basket_sizes = np.maximum(np.bincount(rows), 1)
            for total, axis in zip(sums, axes):
                means = np.bincount(rows, table[axis].to_numpy()[codes]) / basket_sizes
                total += np.append(
                    np.bincount(codes, means[rows], len(table)), means.sum()
                )
        items = pa.concat_arrays(
            [*table["item"].chunks, pa.nulls(1, table["item"].type)]
        )
        yield pa.record_batch([items, *sums], ["item", *axes])

    return baskets.select("items").mapInArrow(
        sum_partition, vectors.rows.schema.toNullable()
    )
