"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

# These settings affect performance and memory usage, but not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Response bodies decompress to 10x their size and are costly to parse, so use small partitions for parallelism.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A single response can reach 600 KB, so buffers sized by row count need lower limits than the defaults.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.windowExec.buffer.in.memory.threshold": "512",
    # Streams retain seen IDs indefinitely, so store their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Loads and micro-batches reuse the same plans; the default cache size of 100 would force recompilation each time.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tallydock", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    merged_settings = RECOMMENDED_SETTINGS | (settings or {})
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
