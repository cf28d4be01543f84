"""Base class for streaming jobs: file source, checkpointing and exactly-once output."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketmine.execution import (
    create_literal_table,
    materialize,
    get_shuffle_partitions,
)
from basketmine.sources.partitioned import PartitionedTable
from basketmine.sources.versioned import VersionedTable

# Late rows are always counted, so there is no watermark to evict state. Default to RocksDB to keep
# state off-heap, with changelog checkpointing so that each batch persists only its changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily set any unset session configs so that a starting query inherits them."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def id_range_partition_expr(
    column: str, ids_per_partition: int, num_partitions: int
) -> str:
    """Return a SQL expression that maps an id to its range partition. Nearby ids are co-located,
    and ranges wrap around so that even sparse ids use at most ``num_partitions`` partitions.
    """
    return f"pmod({column} DIV {ids_per_partition}, {num_partitions})"


class StreamJob(ABC):
    """Stream files from ``source``, storing the output tables and checkpoint in ``folder``.

    Micro-batch N computes version N + 1 of each table from the batch and earlier versions.
    On restart, Spark replays an uncommitted batch with the same rows. Existing versions are left
    unchanged and only missing ones are written, so every row is counted exactly once.
    """

    source_format = "parquet"
    source_schema: str

    def __init__(self, spark: SparkSession, source: str, folder: str):
        self.spark = spark
        self.source = source
        self.folder = folder
        self._tables: list[VersionedTable] = []

    def prepare(self) -> None:
        """Write version 0 of any tables that need initial data. Called before every start."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, in update mode."""
        return stream_df

    @abstractmethod
    def write(self, batch_df: DataFrame, version: int) -> None:
        """Write ``version`` of the job's tables from one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output. Safe to read while the stream is running."""

    def start(
        self, interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering a micro-batch every ``interval`` (e.g. ``"1 minute"``).
        Without an interval, process all available files and stop."""
        self.prepare()
        reader = self.spark.readStream.format(self.source_format).schema(
            self.source_schema
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        stream_df = self.transform(reader.load(self.source))
        writer = (
            stream_df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(stream_df))
        }
        with _temporary_conf_defaults(self.spark, _STATE_STORE_CONF | shuffle_conf):
            return writer.start()

    def catch_up(self, files_per_batch: int | None = None) -> None:
        """Process every file that has arrived since the last run, then return."""
        self.start(files_per_batch=files_per_batch).awaitTermination()

    def compact(self) -> None:
        """Compact all deltas into snapshots now. A running job auto-compacts as they accumulate."""
        for table in self._tables:
            table.compact()

    def _table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> VersionedTable:
        table = VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, partition_by
        )
        self._tables.append(table)
        return table

    def _partitioned(
        self, name: str, schema: str, part: str, keys: Sequence[str] = ()
    ) -> PartitionedTable:
        table = PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, keys, part=part
        )
        table.pin_layout()
        self._tables.append(table)
        return table

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing computes the batch exactly once and commits the streaming state. The batch
        # is bound to the query's cloned session, where AQE may be disabled, so union it onto an
        # empty DataFrame to rebind it to the job's session.
        empty_df = create_literal_table(self.spark, [], batch_df.schema.simpleString())
        self.write(empty_df.union(materialize(batch_df)), batch_id + 1)
