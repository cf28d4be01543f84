"""Helpers for comparing query results against reference SQL."""

import sys
from collections import Counter

import duckdb
import pyarrow as pa

from basketmine.sources.warehouse import SCHEMAS


def get_reference_sql(query) -> str | None:
    """Return the ``<QUERY_NAME>_SQL`` constant from the query function's module, if defined."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB with the warehouse tables registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles must match exactly."""
    assert _columns(actual) == _columns(expected)
    actual_rows = _rows(actual)
    expected_rows = _rows(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    message = f"{len(extra)} extra rows: {extra[:3]}; {len(missing)} missing rows: {missing[:3]}"
    assert len(extra) == len(missing) == 0, message


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _rows(table: pa.Table) -> Counter:
    def normalize_values(column: pa.ChunkedArray) -> list:
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.int64())
        return [
            tuple(value) if isinstance(value, list) else value
            for value in column.to_pylist()
        ]

    return Counter(zip(*map(normalize_values, table.columns)))
