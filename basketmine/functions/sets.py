"""Expressions that treat arrays as sets of items."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit, sort_array

_UNROLLED_ITEMS = 6


def distinct_items(column: str) -> Column:
    """Remove nulls and duplicates from an array. A null array stays null."""
    return expr(f"array_except({column}, array(NULL))")


def item_set(column: str) -> Column:
    """Return the distinct items in ascending order, so that equal sets compare equal."""
    return sort_array(distinct_items(column))


def drop_last(column: str) -> Column:
    """Drop the last element of an array. An empty array stays empty."""
    return expr(f"slice({column}, 1, greatest(size({column}) - 1, 0))")


def join_with_spaces(column: str) -> Column:
    """Join the items into a space-separated string, preserving their order."""
    return expr(f"array_join(CAST({column} AS ARRAY<STRING>), ' ')")


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array, passed to Spark as a single JSON literal regardless of length."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def subset_sql(subset: str, superset: str, skip: int = 0) -> str:
    """Return SQL to test that ``superset`` contains all ``subset`` items after the first ``skip``.

    The leading items are checked individually, which stays in generated code, allocates nothing
    and short-circuits on the first miss. Only a long set that passes all of these checks needs a
    set difference.
    """
    item_checks = [
        f"(size({subset}) <= {index} OR array_contains({superset}, {subset}[{index}]))"
        for index in range(skip, _UNROLLED_ITEMS)
    ]
    fallback_check = f"(size({subset}) <= {_UNROLLED_ITEMS} OR size(array_except({subset}, {superset})) = 0)"
    return " AND ".join([*item_checks, fallback_check])
