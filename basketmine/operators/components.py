"""Connected components of an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from basketmine.execution import (
    Lookup,
    materialize,
    materialize_with_metrics,
    written_table,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge table to ``root``, its component's smallest node.

    Each node is linked to its smallest neighbor, the resulting trees are flattened by pointer
    jumping, and each tree is contracted to a single node. Both loops take O(log n) iterations for a
    component of size n. High-degree nodes are cheap because the minimum is partially aggregated.
    """
    edges = materialize(edges.toDF("a", "b"))
    components = None
    while True:
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS source", "least(a, b) AS target"
        )
        roots = _compress_paths(
            endpoints.groupBy("source").agg(expr("min(target) AS target"))
        )
        if components is None:
            components = roots.rows.selectExpr("source AS node", "target AS root")
        else:
            components = _follow_pointers(components, "root", roots)
        cross_edges = (
            _follow_pointers(_follow_pointers(edges, "a", roots), "b", roots)
            .filter("a != b")
            .distinct()
        )
        edges, metrics = materialize_with_metrics(cross_edges, n="count(*)")
        if metrics["n"] == 0:
            return materialize(components)


def _follow_pointers(df: DataFrame, column: str, pointers: Lookup) -> DataFrame:
    """Replace each node in ``column`` that matches a pointer's ``source`` with its ``target``."""
    joined = pointers.join_to(
        df.selectExpr("*", f"{column} AS source"), ["source"], "left"
    )
    return joined.withColumn(column, coalesce("target", column)).select(df.columns)


def _compress_paths(forest: DataFrame) -> Lookup:
    """Point every node directly at its root, quadrupling the distance covered in each iteration."""
    pointers = Lookup.of(forest)
    while True:
        paths = pointers.rows.selectExpr("source AS node", "target AS reached")
        for _ in range(3):
            paths = _follow_pointers(
                paths.withColumn("before", col("reached")), "reached", pointers
            )
        compressed = paths.selectExpr(
            "node AS source", "reached AS target", "before AS passed"
        )
        pointers = Lookup.of(
            compressed, written_table, n_moving="count_if(passed != target)"
        )
        if pointers.metrics["n_moving"] == 0:
            return pointers
