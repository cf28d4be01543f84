"""Row numbers, running totals, consecutive pairs and top-N without single-task group sorts."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from basketmine.execution import Lookup, materialize
from basketmine.functions.sets import array_literal

# monotonically_increasing_id() stores the row number in this many low bits, below the partition ID.
ROW_BITS = 33
# A group is hot if it exceeds this fraction of a partition. Smaller groups even out across tasks.
_HOT_SHARE = 1 / 64
# Expected number of rows sampled from the smallest hot group during skew detection.
_SAMPLED_ROWS = 20


def with_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a zero-based global row number by sorting and adding cumulative partition offsets."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id_expr = f"int(shiftright({output_col}, {ROW_BITS}))"
    sizes = dict(sorted_df.groupBy(expr(partition_id_expr)).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offset = get(array_literal(list(offsets), "bigint"), expr(partition_id_expr))
    return sorted_df.withColumn(
        output_col, offset + expr(f"{output_col} % {1 << ROW_BITS}")
    )


def top_per_group(df: DataFrame, group_col: str, order: str, n: int) -> DataFrame:
    """Return the top ``n`` rows per group by a SQL ``order``, with a one-based rank in ``place``.

    Spark also applies the limit in each task before the shuffle, so hot groups stay small.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {group_col} ORDER BY {order}) AS place"
    )
    return df.selectExpr("*", rank_expr).filter(f"place <= {n}")


def with_running_total(
    df: DataFrame, group_col: str, order: str, value_col: str
) -> DataFrame:
    """Add the running total (``so_far``) and group total (``in_all``) of ``value_col``.

    Group keys must be non-null. Range partitioning splits a large group across partitions. Each
    is summed independently and then offset by the totals of the preceding partitions.
    """
    partitioned_df = df.repartitionByRange(group_col, order).withColumn(
        "_slice", spark_partition_id()
    )
    materialized_df = materialize(partitioned_df)
    keys = [group_col, "_slice"]
    partition_sums = materialized_df.groupBy(keys).agg(F.sum(value_col).alias("_sum"))
    offsets = partition_sums.selectExpr(
        *keys,
        f"sum(_sum) OVER (PARTITION BY {group_col} ORDER BY _slice) - _sum AS _before",
        f"sum(_sum) OVER (PARTITION BY {group_col}) AS in_all",
    )
    local_sum_expr = (
        f"sum({value_col}) OVER (PARTITION BY {group_col}, _slice ORDER BY {order})"
    )
    joined_df = Lookup.of(offsets).join_to(materialized_df, keys)
    return joined_df.selectExpr(
        *df.columns, f"_before + {local_sum_expr} AS so_far", "in_all"
    )


def pair_consecutive_rows(
    df: DataFrame,
    group_col: str,
    order: Sequence[str],
    value_col: str,
    n_slices: int | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Pair the non-null ``value_col`` of consecutive rows per group as ``earlier`` and ``later``.

    Range partitioning splits a hot group into normal-sized partitions. ``order`` must have no ties.
    If the data size is known, set ``n_slices`` to the number of partitions to sort in parallel.

    Range partitioning costs a checkpoint and a second shuffle. If ``n_rows`` is also given, it is
    applied only to hot groups, and the rest are shuffled once. Hot groups are detected by sampling,
    which does not affect the result.
    """
    if not (n_slices and n_rows):
        return _pair_consecutive_by_range(df, group_col, order, value_col, n_slices)
    projected_df = df.select(group_col, *order, value_col)
    rows_per_partition = n_rows / n_slices
    fraction = min(1.0, _SAMPLED_ROWS / (_HOT_SHARE * rows_per_partition))
    sample = projected_df.select(group_col).sample(fraction, seed=0)
    group_sizes = sample.groupBy(group_col).agg(
        (count("*") / (fraction * rows_per_partition)).alias("_slices")
    )
    hot_keys = Lookup.of(
        group_sizes.filter(col("_slices") > _HOT_SHARE), n_slices="sum(_slices)"
    )
    non_skewed_df = hot_keys.join_to(
        projected_df, [group_col], "left_anti"
    ).repartition(n_slices, group_col)
    pairs = _pair_with_next(non_skewed_df, group_col, order, value_col).filter(
        "later IS NOT NULL"
    )
    if hot_keys.n_rows == 0:
        return pairs
    # Range partitioning scans its input twice, first to determine the range boundaries.
    skewed_df = materialize(hot_keys.join_to(projected_df, [group_col], "left_semi"))
    n_skewed_partitions = math.ceil(hot_keys.metrics["n_slices"])
    return pairs.union(
        _pair_consecutive_by_range(
            skewed_df, group_col, order, value_col, n_skewed_partitions
        )
    )


def _pair_with_next(
    df: DataFrame, keys: str, order: Sequence[str], value_col: str
) -> DataFrame:
    window = f"PARTITION BY {keys} ORDER BY {', '.join(order)}"
    return df.selectExpr(
        f"{value_col} AS earlier", f"lead({value_col}) OVER ({window}) AS later"
    )


def _pair_consecutive_by_range(
    df: DataFrame,
    group_col: str,
    order: Sequence[str],
    value_col: str,
    n_slices: int | None,
) -> DataFrame:
    """Pair consecutive rows within each range partition and across partition boundaries."""
    repartition_args = (
        [n_slices, group_col, *order] if n_slices else [group_col, *order]
    )
    partitioned_df = df.select(group_col, *order, value_col).repartitionByRange(
        *repartition_args
    )
    materialized_df = materialize(
        partitioned_df.withColumn("_slice", spark_partition_id())
    )
    window_input = (
        materialized_df.repartitionById(
            materialized_df.rdd.getNumPartitions() or 1, "_slice"
        )
        if n_slices
        else materialized_df
    )
    local_pairs = _pair_with_next(
        window_input, f"{group_col}, _slice", order, value_col
    )
    row = struct(group_col, *order, value_col)
    boundaries = materialized_df.groupBy("_slice").agg(
        F.min(row).alias("head"), F.max(row).alias("tail")
    )
    boundaries = boundaries.selectExpr(
        "_slice", "posexplode(array(head, tail)) AS (is_tail, edge)"
    )
    boundary_pairs = boundaries.selectExpr(
        "is_tail",
        f"edge.{value_col} AS earlier",
        f"lead(edge.{value_col}) OVER (PARTITION BY edge.{group_col} ORDER BY _slice, is_tail) AS later",
    )
    return local_pairs.union(
        boundary_pairs.filter("is_tail = 1").drop("is_tail")
    ).filter("later IS NOT NULL")
