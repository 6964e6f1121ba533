"""SparkSession factory with default configuration tuned for these jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimise skewed joins even if this introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when runtime partition sizes fit this threshold.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Tables have few partition directories, so concurrent writers let a task skip sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # One refresh compiles more than the default 100 classes, and streaming reuses all of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming state grows with the number of figures, so keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str = "hearthstat", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Set master, memory and partition counts via ``spark-submit``.

    The jobs also run on any other session. They preserve its configuration, but set a checkpoint
    directory if it has none.
    """
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()
