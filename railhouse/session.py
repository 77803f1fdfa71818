"""Build a Spark session with the recommended settings for the jobs.

Results never depend on these settings, so the library can be used with any other session too.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Fixed when the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Graph jobs and streams checkpoint repeatedly; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column triples the time taken to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let each micro-batch reuse the code generated for the previous one.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied unless the cluster or the caller has already set a value.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce cached plans, so a small batch is cached in few partitions.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # One row can hold megabytes of JSON, and a batch of rows must fit into memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.parquet.compression.codec": "zstd",
    # Listing a year of daily partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Streaming state never expires, so keep it on disk and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "railhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Set master and memory through ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    current_settings = spark.conf.getAll
    for name in DEFAULT_SETTINGS.keys() - current_settings.keys():
        spark.conf.set(name, DEFAULT_SETTINGS[name])
    return spark
