"""Versioned tables partitioned by day or ID range, so a micro-batch touches few partitions."""

import re
import zlib
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from basketmine.sources.folders import (
    create_marker,
    exists,
    list_names,
    glob_paths,
    publishing,
    rename,
)
from basketmine.sources.versioned import COMPACT_AFTER, VersionedTable

_PART_FOLDER = re.compile(r".*/part=(-?[0-9]+)/(snapshot|delta)=([0-9]+)")


@dataclass(frozen=True)
class PartitionedTable(VersionedTable):
    """A versioned table partitioned by ``part``, an integer SQL expression over its keys.

    Each partition has its own snapshots and deltas under ``part=P``. Partitions that a batch does
    not touch are not listed, opened or compacted, so batch cost does not grow with table size.

    A version's directories are moved into the partitions one at a time. An empty top-level
    directory then serves as the commit marker. Until it exists, readers ignore the version, and
    retrying the write completes it.
    """

    part: str = field(kw_only=True)

    def pin_layout(self) -> None:
        """Record a checksum of the partition expression; raise if the table uses another one."""
        expected = f"_layout-{zlib.crc32(self.part.encode()):08x}"
        markers = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith("_layout-")
        ]
        if not markers:
            create_marker(self.spark, f"{self.path}/{expected}")
        elif markers != [expected]:
            raise ValueError(f"{self.path} is cut into other parts than {self.part}")

    def parts_of(self, df: DataFrame) -> list[int]:
        """Return the distinct partition values in ``df``."""
        return [part for (part,) in df.selectExpr(self.part).distinct().collect()]

    def read(
        self, version: int | None = None, parts: Collection[int] | None = None
    ) -> DataFrame:
        """Read the partitions in ``parts`` (default: all) as of ``version`` (default: latest)."""
        version = (self.latest_version() or 0) if version is None else version
        partition_paths = self._layers(version, parts).values()
        snapshots = [path for snapshot, _ in partition_paths for path in snapshot]
        return self._merged(
            snapshots, [path for _, deltas in partition_paths for path in deltas]
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite only the partitions present in ``df``."""
        self._write("snapshot", version, df.select(*self._columns()))

    def update(
        self, df: DataFrame, version: int, deleted: DataFrame | None = None
    ) -> None:
        """Write a delta and compact affected partitions that reach ``COMPACT_AFTER`` deltas."""
        parts = self._write("delta", version, self._as_delta(df, deleted))
        self._compact(version, parts, COMPACT_AFTER)

    def compact(self) -> None:
        """Write a snapshot of the latest version for each partition that has deltas."""
        self._compact(self.latest_version() or 0, None, 1)

    def _compact(
        self, version: int, parts: Collection[int] | None, min_deltas: int
    ) -> None:
        paths = self._layers(version, parts)
        if to_compact := [
            part for part, (_, deltas) in paths.items() if len(deltas) >= min_deltas
        ]:
            self.replace(self.read(version, to_compact), version)

    def _layers(
        self, version: int, parts: Collection[int] | None
    ) -> dict[int, tuple[list, list]]:
        """Map each partition to the paths of its latest snapshot, if any, and subsequent deltas."""
        partition_glob = "*" if parts is None else f"{{{','.join(map(str, parts))}}}"
        paths = glob_paths(self.spark, self.path, f"part={partition_glob}/*")
        dir_matches = filter(None, map(_PART_FOLDER.fullmatch, paths))
        paths_by_partition = defaultdict(lambda: ([], []))
        for dir_match in sorted(
            dir_matches, key=lambda match: (int(match[3]), match[2])
        ):
            if int(dir_match[3]) > version:
                break
            if dir_match[2] == "snapshot":
                paths_by_partition[int(dir_match[1])] = [dir_match[0]], []
            else:
                paths_by_partition[int(dir_match[1])][1].append(dir_match[0])
        return paths_by_partition

    def _write(self, kind: str, version: int, df: DataFrame) -> list[int]:
        """Write a version unless it is already committed, and return the affected partitions."""
        name = f"{kind}={version}"
        if exists(self.spark, f"{self.path}/{name}"):
            return []
        df = df.withColumn("part", expr(self.part)).hint("rebalance", "part")
        with publishing(self.spark, f"{self.path}/{name}") as staging_dir:
            df.write.partitionBy("part").parquet(staging_dir)
            parts = [
                part
                for part in list_names(self.spark, staging_dir)
                if part.startswith("part=")
            ]
            for part in parts:
                if not exists(self.spark, f"{self.path}/{part}/{name}"):
                    rename(
                        self.spark,
                        f"{staging_dir}/{part}",
                        f"{self.path}/{part}/{name}",
                    )
        return [int(part.removeprefix("part=")) for part in parts]
