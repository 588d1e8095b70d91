"""SparkSession builder with the configuration the jobs are tuned for. All jobs also run on a user-supplied session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let concurrent branches of a job share cores instead of queuing.
    "spark.scheduler.mode": "FAIR",
    # Capturing the call site of every column expression doubles plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Cap the Arrow batch size: rows can be large, and both the JVM and the Python worker hold each batch in memory.
    ARROW_BATCH_BYTES_KEY: str(8 << 20),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state holds every ticker's history, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master comes from `spark-submit` unless it is set in `conf`."""
    return (
        SparkSession.builder.appName("afterbell")
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
