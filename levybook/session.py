"""SparkSession builder with settings tuned for the jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run generates several hundred classes. A single class loader and a large codegen cache avoid recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}
# Settings from the cluster, spark-submit or the caller override these defaults.
SQL_DEFAULTS = {
    # Optimize skewed joins even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Limit coalescing: a small shuffle can still produce hundreds of files, which one task would write sequentially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32KB",
    # The JVM does not JIT-compile methods above this size, which generated code for wide tables would exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state grows with the number of keys, so store it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session, or return the active one unchanged. `master` defaults to the spark-submit setting."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("levybook").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    startup_conf = spark.sparkContext.getConf()
    # Partition discovery launches one listing task per partition by default, but one per core is enough.
    listing = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    for key, value in (SQL_DEFAULTS | listing).items():
        if not startup_conf.contains(key):
            spark.conf.set(key, value)
    return spark
