"""Predefined analytical queries over a warehouse directory.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Itemsets
are formatted as space-separated IDs in ascending order unless stated otherwise. Queries that run a
batch or streaming job store its files under ``spark.checkpoint.dir`` and return its output.

Where a result can be expressed in SQL, a DuckDB query named ``<QUERY>_SQL`` follows the function.
It is an independent reference implementation for small datasets, and the tests compare the two.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MODULES = (
    "items",
    "baskets",
    "itemsets",
    "rules",
    "recommendations",
    "pairs",
    "journeys",
    "text_jobs",
    "table_jobs",
    "streams",
    "learning",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
