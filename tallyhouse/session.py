"""Spark settings that the library depends on, and a session builder that applies them."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Required for correct results: dates are in UTC, and duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Applied only if not already set on the session.
TUNING_DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small shuffle can write hundreds of date partitions, so keep it spread across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    # An Arrow batch of 10,000 long strings would use hundreds of megabytes of Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Use the JVM's case mappings, since loading ICU's takes seconds on every executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # JSON payloads and hex ids compress to just over half their size with Snappy.
    "spark.sql.parquet.compression.codec": "zstd",
    # Unlike INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Per-order streaming state grows too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These can only be set before the session starts.
STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single micro-batch can need more generated classes than the default limit of 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# By default, Spark launches one file listing task per date partition.
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
MAX_CONCURRENT_ACTIONS = 8


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session. Every reader calls this."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in TUNING_DEFAULTS.items():
        _set_default(spark, key, value)
    if is_single_node(spark):
        _set_default(
            spark, SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism
        )
    _set_default(spark, LISTING_PARALLELISM_KEY, task_slots(spark))
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse").config(
        map=STARTUP_DEFAULTS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def is_single_node(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine and therefore share its local filesystem."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks a stage needs to fully utilize the cluster."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )


def concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle.

    Returns the results in input order. If an action fails, its exception is raised after all have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _set_default(spark: SparkSession, key: str, value: str | int) -> None:
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
