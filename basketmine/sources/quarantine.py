"""Quarantine invalid input rows, or fail on them in strict mode."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketmine.execution import create_literal_table, materialize_with_metrics
from basketmine.sources.folders import exists

_log = logging.getLogger(__name__)


class BadInputError(ValueError):
    """Raised in strict mode for input that would otherwise be quarantined."""


@dataclass(frozen=True)
class Quarantine:
    """A directory of invalid rows, with one Parquet table per error type encountered."""

    folder: str
    strict: bool = False

    @classmethod
    def within(cls, output_dir: str, strict: bool = False) -> "Quarantine":
        """Return a quarantine under ``output_dir``. Spark ignores it when reading the output."""
        return cls(f"{output_dir}/_quarantine", strict)

    @classmethod
    def refusing(cls) -> "Quarantine":
        """Return a strict quarantine that stores nothing and raises on any invalid row."""
        return cls("", strict=True)

    def screen(self, df: DataFrame, invalid_condition: str, name: str) -> DataFrame:
        """Write rows matching the SQL ``invalid_condition`` to table ``name``, or raise if strict.

        Return all rows, including invalid ones, materialized so that the input is read only once.
        """
        df, metrics = materialize_with_metrics(df, n=f"count_if({invalid_condition})")
        if metrics["n"] and self.strict:
            example = df.filter(invalid_condition).first().asDict()
            raise BadInputError(
                f"{name}: {metrics['n']} faulty rows, such as {example}"
            )
        if metrics["n"]:
            _log.warning("%s: %d rows set aside", name, metrics["n"])
            df.filter(invalid_condition).write.parquet(f"{self.folder}/{name}")
        return df

    def set_aside(self, invalid_df: DataFrame, name: str) -> None:
        """Apply :meth:`screen` to prefiltered invalid rows, to avoid materializing valid ones."""
        self.screen(invalid_df, "true", name)

    def read(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """Read table ``name`` with ``schema``; return an empty DataFrame if it does not exist."""
        path = f"{self.folder}/{name}"
        if exists(spark, path):
            return spark.read.schema(schema).parquet(path)
        return create_literal_table(spark, [], schema)
