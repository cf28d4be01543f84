"""Item label lookup that avoids shuffling the baskets when the lookup table can be broadcast."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, monotonically_increasing_id, struct

from basketmine.execution import Lookup, materialize
from basketmine.functions.kernels import ItemIndex, parent_indices


def with_labels(
    baskets: DataFrame, labels: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``labels`` column that concatenates the label arrays of each basket's distinct items.

    The ``labels`` DataFrame must have at most one row per ``item`` and group. All basket rows are
    preserved. Label order is not guaranteed.
    """
    lookup = Lookup.of(labels.select(*by, "item", "labels").dropna())
    if lookup.fits_broadcast:
        return baskets.withColumn("labels", _look_up_labels(lookup.rows, by))
    keyed_baskets = materialize(
        baskets.withColumn("_row", monotonically_increasing_id())
    )
    exploded = keyed_baskets.selectExpr(
        "_row", *by, "explode_outer(array_distinct(items)) AS item"
    )
    grouped = lookup.join_to(exploded, [*by, "item"], "left").groupBy("_row")
    basket_labels = grouped.agg(expr("flatten(collect_list(labels)) AS labels"))
    return keyed_baskets.join(basket_labels.hint("merge"), "_row").drop("_row")


def _look_up_labels(labels: DataFrame, by: Sequence[str]) -> Column:
    labels_bc = labels.sparkSession.sparkContext.broadcast(labels.toArrow())

    def label_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = ItemIndex(labels_bc.value, by)
        label_arrays = labels_bc.value["labels"].combine_chunks()
        for batch in batches:
            *group_keys, items = batch.flatten()
            positions = index.find(items, group_keys)
            matches = label_arrays.take(positions[positions >= 0])
            row_ids = parent_indices(items)[positions >= 0]
            offsets = matches.offsets.take(
                row_ids.searchsorted(np.arange(len(items) + 1))
            )
            yield pa.ListArray.from_arrays(offsets, matches.values)

    basket_struct = struct(
        *by, expr("coalesce(array_distinct(items), array()) AS items")
    )
    return arrow_udf(label_batches, labels.schema.toNullable()["labels"].dataType)(
        basket_struct
    )
