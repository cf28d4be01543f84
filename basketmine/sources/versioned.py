"""Versioned Parquet tables stored as immutable snapshot and delta directories.

``snapshot=N`` holds the full table as of version N; ``delta=N`` holds that version's changes. Each
version is committed by an atomic rename, so an interrupted write leaves the previous one readable.
Writing an existing version is a no-op, making micro-batch replays idempotent. Assumes a single
writer at a time.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from basketmine.execution import create_literal_table
from basketmine.sources.folders import list_names, publishing

_VERSION_FOLDER = re.compile(r"(snapshot|delta)=([0-9]+)")
# Minimum number of deltas required for automatic compaction.
COMPACT_AFTER = 8


class ExpiredVersionError(FileNotFoundError):
    """Raised when a snapshot or delta needed to read a version has been removed."""


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table at ``path``. A delta replaces all rows with matching ``keys``, or
    appends rows if the table has no keys."""

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()

    def latest_version(self) -> int | None:
        """Return the latest version number, or ``None`` if nothing has been written."""
        return max((number for _, number in self._folders()), default=None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). An unwritten table is empty."""
        version_dirs = self._folders()
        if not version_dirs:
            return self._merged([], [])
        version = (
            max(number for _, number in version_dirs) if version is None else version
        )
        snapshot_versions = [
            v for kind, v in version_dirs if kind == "snapshot" and v <= version
        ]
        if not snapshot_versions:
            raise ExpiredVersionError(
                f"{self.path} has no snapshot for version {version}"
            )
        delta_paths = self._delta_paths(version_dirs, max(snapshot_versions), version)
        return self._merged(
            [f"{self.path}/snapshot={max(snapshot_versions)}"], delta_paths
        )

    def difference(self, since: int, until: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows removed from and added to a keyed table by the deltas from version
        ``since`` (exclusive) to ``until`` (inclusive)."""
        base_df = self.read(since)
        key = col(self.keys[0])
        deltas = self._deltas(self._delta_paths(self._folders(), since, until))
        # When keys increase over time, the range filter lets the scan skip most files.
        in_range = base_df.filter(
            key.between(*deltas.agg(F.min(key), F.max(key)).first())
        )
        return in_range.join(deltas, list(self.keys), "left_semi"), self._surviving(
            deltas
        )

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Overwrite the table by writing ``df`` as a snapshot."""
        self._write("snapshot", version, df.select(*self._columns()))

    def update(
        self,
        df: DataFrame,
        version: int | None = None,
        deleted: DataFrame | None = None,
    ) -> None:
        """Write ``df`` as a delta, compacting the table periodically. Existing rows for the keys
        in ``deleted`` are removed even if ``df`` has no replacements for them."""
        version_dirs = self._folders()
        if not version_dirs:
            self.replace(df, version)
            return
        self._write("delta", version, self._as_delta(df, deleted))
        # Snapshot intervals grow, keeping the amortized compaction cost per update about constant.
        base_version = max(
            (v for kind, v in version_dirs if kind == "snapshot"), default=0
        )
        if sum(v > base_version for _, v in version_dirs) + 1 >= max(
            COMPACT_AFTER, base_version
        ):
            self.compact()

    def compact(self) -> None:
        """Save the latest version as a snapshot, so reading it needs no older directories."""
        version = self.latest_version()
        if version is not None:
            self.replace(self.read(version), version)

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _folders(self) -> list[tuple[str, int]]:
        matches = map(_VERSION_FOLDER.fullmatch, list_names(self.spark, self.path))
        return [(match[1], int(match[2])) for match in matches if match]

    def _delta_paths(
        self, version_dirs: list[tuple[str, int]], since: int, until: int
    ) -> list[str]:
        required = [("delta", number) for number in range(since + 1, until + 1)]
        if missing := set(required).difference(version_dirs):
            raise ExpiredVersionError(f"{self.path} has no delta {min(missing)[1]}")
        return [f"{self.path}/delta={number}" for _, number in required]

    def _deltas(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            f"{self.schema}, _deleted boolean, delta bigint"
        )
        return reader.option("basePath", self.path).parquet(*paths)

    def _as_delta(self, df: DataFrame, deleted: DataFrame | None) -> DataFrame:
        delta = df.selectExpr(*self._columns(), "false AS _deleted")
        if deleted is None:
            return delta
        tombstones = deleted.selectExpr(*self.keys, "true AS _deleted")
        return delta.unionByName(tombstones, allowMissingColumns=True)

    def _merged(
        self, snapshot_paths: Sequence[str], delta_paths: Sequence[str]
    ) -> DataFrame:
        if snapshot_paths:
            base_df = self.spark.read.schema(self.schema).parquet(*snapshot_paths)
        else:
            base_df = create_literal_table(self.spark, [], self.schema)
        base_df = base_df.select(*self._columns())
        if not delta_paths:
            return base_df
        deltas = self._deltas(delta_paths)
        unchanged_df = (
            base_df.join(deltas, list(self.keys), "left_anti") if self.keys else base_df
        )
        return unchanged_df.select(*base_df.columns).union(self._surviving(deltas))

    def _surviving(self, deltas: DataFrame) -> DataFrame:
        if self.keys:
            rank = f"rank() OVER (PARTITION BY {', '.join(self.keys)} ORDER BY delta DESC) AS _age"
            deltas = deltas.selectExpr("*", rank).filter("_age = 1")
        return deltas.filter("NOT _deleted").select(*self._columns())

    def _write(self, kind: str, version: int | None, df: DataFrame) -> None:
        version_dirs = self._folders()
        if version is None:
            version = max((number + 1 for _, number in version_dirs), default=0)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        if (kind, version) not in version_dirs:
            with publishing(self.spark, f"{self.path}/{kind}={version}") as staging_dir:
                df.write.partitionBy(*self.partition_by).parquet(staging_dir)
