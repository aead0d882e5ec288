"""Spark session setup for the CLI. The jobs themselves can run in any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# Compressed input expands severalfold in a shuffle, so this gives each task a few hundred MB.
INPUT_BYTES_PER_PARTITION = 64 * 1024 * 1024
# Above this limit, shuffle overhead costs more than letting larger partitions spill.
MAX_SHUFFLE_PARTITIONS = 100_000

# Results do not depend on any of these settings.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming queries keep one state row per booking or customer, too much for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings and any ``overrides``."""
    return (
        SparkSession.builder.appName("lodgemart")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def compute_partition_count(input_bytes: int, cores: int) -> int:
    """Return a shuffle partition count that uses every core and keeps each task within memory."""
    return min(
        max(cores, input_bytes // INPUT_BYTES_PER_PARTITION), MAX_SHUFFLE_PARTITIONS
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        cores = spark.sparkContext.defaultParallelism
        spark.conf.set(SHUFFLE_PARTITIONS, compute_partition_count(input_bytes, cores))
