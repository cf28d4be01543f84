"""Replay warehouse tables, unchanged, as input to file-based jobs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from basketmine.execution import (
    run_concurrently,
    new_scratch_dir,
    get_shuffle_partitions,
)
from basketmine.sources.text import write_lines
from basketmine.sources.warehouse import read_table


def export_lines(
    spark: SparkSession, folder: str, name: str, path: str | None = None
) -> str:
    """Export a table of lines as text files in ``line_id`` order and return their directory."""
    path = path or new_scratch_dir(spark)
    lines = read_table(spark, folder, name)
    partitioned = lines.repartitionByRange(get_shuffle_partitions(lines), "line_id")
    write_lines(partitioned.sortWithinPartitions("line_id"), path)
    return path


def export_all_lines(spark: SparkSession, folder: str, **names: str) -> str:
    """Export each table to a subdirectory named by its keyword; return the new parent directory."""
    path = new_scratch_dir(spark)
    exports = (
        partial(export_lines, spark, folder, n, f"{path}/{key}")
        for key, n in names.items()
    )
    run_concurrently(spark, *exports)
    return path


def split_by_arrival(df: DataFrame, arrival_expr: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into earlier and later halves at the approximate median of ``arrival_expr``,
    a non-null integer SQL expression."""
    median = df.selectExpr(f"percentile_approx({arrival_expr}, 0.5, 100)").first()[0]
    is_early = expr(arrival_expr) <= lit(median)
    return df.filter(is_early), df.filter(~is_early)
