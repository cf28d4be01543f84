"""SparkSession builder with the library's default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.app.name": "basketmine",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if this adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small basket inputs can be CPU-intensive, so spread small shuffles across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Iterative jobs and streams checkpoint often; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than planning a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. Jobs produce the same results with any session."""
    builder = SparkSession.builder.config(map={**SPARK_CONF, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    if spark.conf.get(_MIN_PARTITIONS_KEY, None) is None:
        # Two-pass line numbering needs stable splits; by default they vary with the active cores.
        spark.conf.set(_MIN_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark
