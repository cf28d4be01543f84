"""Spark execution utilities: size thresholds, shared scratch storage and size-aware joins."""

import atexit
import logging
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructType

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PlanThreshold:
    """A session config threshold that selects between two plans without affecting results."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum size of a broadcast table.
MAX_BROADCAST_BYTES = PlanThreshold("spark.basketmine.broadcastBytes", 64 * 2**20)
# Maximum length of an item ranking that is inlined in the plan instead of joined.
MAX_INLINE_ITEMS = PlanThreshold("spark.basketmine.inlineItems", 1024)
# Maximum number of basket or itemset items that one task collects before its work is split.
MAX_TASK_ITEMS = PlanThreshold("spark.basketmine.taskItems", 16_000_000)
# Approximate maximum number of items sorted per task; larger sorts use more partitions.
MAX_SORT_ITEMS = PlanThreshold("spark.basketmine.sortItems", 16_000_000)
# Maximum rows per join key in one task, when the other side is too large to broadcast.
MAX_ROWS_PER_KEY = PlanThreshold("spark.basketmine.keyRows", 1_000_000)

# Key frequencies cannot be precomputed for a stream, so every key gets this many salt buckets.
_STREAM_SALT_BUCKETS = 16
_MIN_SLICE_BYTES = 4096


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A local session without that setting gets a temporary folder for the life of the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="basketmine-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    shared_dir = shared_dir.rstrip("/")
    if not checkpoint_dir or urlparse(shared_dir).path not in checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
        if not sc.master.startswith("local") and urlparse(shared_dir).scheme == "file":
            _log.warning(
                "%s must be mounted on every machine, or checkpoints get lost",
                shared_dir,
            )
    return shared_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def written_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    Use this instead of :func:`materialize` for iterative self-joins. A checkpoint inherits its
    plan's size estimate, which each self-join squares until the huge value stalls planning.
    Reading from Parquet resets the estimate to the actual size.
    """
    path = new_scratch_dir(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
    **aggregates: str,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate SQL aggregates over it in the same pass."""
    observation = Observation()
    metrics = [expr(f"{sql} AS {name}") for name, sql in aggregates.items()]
    return materialize_fn(df.observe(observation, *metrics)), observation.get


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results.

    This lets small stages of one step use cores that another leaves idle. Waits for all steps to
    finish before raising the first failure.
    """
    get_shared_dir(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the partition count for stages that Spark cannot resize:
    ``spark.sql.shuffle.partitions`` if explicitly set, otherwise the default parallelism.
    """
    spark = df.sparkSession
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def get_sort_partitions(df: DataFrame, n_items: float) -> int:
    """Return a partition count for sorting ``n_items`` items that keeps partition size bounded."""
    return max(get_shuffle_partitions(df), math.ceil(n_items / MAX_SORT_ITEMS.of(df)))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by ``key`` across all cores if it would use at most half of them."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, key) if df.rdd.getNumPartitions() * 2 <= n_cores else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def create_literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are inlined in the plan. Unlike one built from a plain
    list, it can be read without a Python worker, and the optimizer knows its size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size, such as products or rules, to join to a much larger table."""

    rows: DataFrame
    n_rows: int
    n_bytes: int
    metrics: Mapping[str, Any]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
        **aggregates: str,
    ) -> "Lookup":
        """Materialize ``df`` and compute its size, along with any additional SQL aggregates."""
        size_sql = f"coalesce(sum({_row_size_sql(df.schema)}), 0)"
        lookup_df, metrics = materialize_with_metrics(
            df, materialize_fn, n_rows="count(*)", n_bytes=size_sql, **aggregates
        )
        return cls(lookup_df, metrics["n_rows"], metrics["n_bytes"], metrics)

    @classmethod
    def of_constant(cls, df: DataFrame) -> "Lookup":
        """Build a lookup from a query on a literal table, without triggering a Spark job."""
        sizes = [size for (size,) in df.selectExpr(_row_size_sql(df.schema)).collect()]
        return cls(df, len(sizes), sum(sizes), {})

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.n_bytes <= MAX_BROADCAST_BYTES.of(self.rows)

    def slices(self) -> list[DataFrame]:
        """Split the table into roughly broadcast-sized slices, assigning row blocks round-robin."""
        n_slices = math.ceil(
            self.n_bytes / max(MAX_BROADCAST_BYTES.of(self.rows), _MIN_SLICE_BYTES)
        )
        if n_slices <= 1:
            return [self.rows]
        block_id = expr(
            "monotonically_increasing_id() DIV 16 + hash(spark_partition_id())"
        )
        sliced_df = materialize(
            self.rows.withColumn("_slice", pmod(block_id, n_slices))
        )
        return [
            sliced_df.where(f"_slice = {slice_id}").drop("_slice")
            for slice_id in range(n_slices)
        ]

    def join_to(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        condition: str = "true",
    ) -> DataFrame:
        """Join ``facts`` (left) to the lookup on the join keys ``on`` and a SQL condition.

        A lookup within the broadcast limit is broadcast to avoid shuffling the facts. Otherwise
        both sides are shuffled, and hot keys are salted to spread their rows across tasks.
        """
        if self.fits_broadcast:
            join_keys, lookup_df = list(on), broadcast(self.rows)
        else:
            join_keys, (facts, lookup_df) = [*on, "_salt"], _salt_join_inputs(
                facts, self.rows, list(on)
            )
        key_aliases = {key: f"_lookup_{key}" for key in join_keys}
        key_condition = " AND ".join(
            f"`{key}` = `{alias}`" for key, alias in key_aliases.items()
        )
        joined_df = facts.join(
            lookup_df.withColumnsRenamed(key_aliases),
            expr(f"{key_condition} AND ({condition})"),
            how,
        )
        return joined_df.drop("_salt", *key_aliases.values())


def _salt_join_inputs(
    facts: DataFrame, lookup_df: DataFrame, on: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign each fact row a ``_salt`` and replicate each lookup row for every salt of its key.

    An extra pass counts the fact rows per key. Each key gets one salt per ``MAX_ROWS_PER_KEY``
    rows, so the broadcast table of hot keys (those with multiple salts) has at most one row per
    ``MAX_ROWS_PER_KEY`` fact rows.
    """
    if facts.isStreaming:
        sides = [
            side.selectExpr("*", f"{_STREAM_SALT_BUCKETS} AS _salts")
            for side in (facts, lookup_df)
        ]
        sides[0] = sides[0].withColumn("_turn", xxhash64(*facts.columns))
    else:
        salt_counts = facts.groupBy(on).agg(
            expr(f"ceil(count(*) / {MAX_ROWS_PER_KEY.of(facts)}) AS _salts")
        )
        hot_keys, metrics = materialize_with_metrics(
            salt_counts.where("_salts > 1"), n="count(*)"
        )
        hot_keys = broadcast(hot_keys).withColumnsRenamed(
            {key: f"_hot_{key}" for key in on}
        )
        key_condition = expr(" AND ".join(f"`{key}` <=> `_hot_{key}`" for key in on))
        numbered_facts = (
            _with_partition_row_number(facts)
            if metrics["n"]
            else facts.withColumn("_turn", lit(0))
        )
        sides = [
            side.join(hot_keys, key_condition, "left")
            for side in (numbered_facts, lookup_df)
        ]
    fact_salt = expr("pmod(_turn, coalesce(_salts, 1L))")
    lookup_salts = expr("explode(sequence(0L, coalesce(_salts, 1L) - 1)) AS _salt")
    return (
        sides[0].select(*facts.columns, fact_salt.alias("_salt")),
        sides[1].select(*lookup_df.columns, lookup_salts).hint("merge"),
    )


def _with_partition_row_number(facts: DataFrame) -> DataFrame:
    """Add a per-partition row number, ``_turn``, so that even duplicate rows get different salts.

    Rows are sorted first to keep the numbering deterministic across task retries.
    """
    row_number = monotonically_increasing_id() + F.hash(spark_partition_id())
    sorted_facts = facts.sortWithinPartitions(xxhash64(*facts.columns), *facts.columns)
    return sorted_facts.withColumn("_turn", row_number)


def _row_size_sql(schema: StructType) -> str:
    """Return a SQL expression that estimates the size of a row in Spark's binary format."""
    terms = [f"{8 + 8 * len(schema)}L"]
    for field in schema:
        is_array = isinstance(field.dataType, ArrayType)
        value_type = field.dataType.elementType if is_array else field.dataType
        if is_array:
            terms.append(f"coalesce(16 + 8L * array_size(`{field.name}`), 0)")
        if isinstance(value_type, ArrayType | StringType | StructType):
            terms.append(f"coalesce(octet_length(string(`{field.name}`)), 0)")
    return " + ".join(terms)
