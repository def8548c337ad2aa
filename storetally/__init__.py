"""Back-office analytics for an online shop, as PySpark jobs."""

__version__ = "0.1.0"

# Spark configuration for the CLI entry points. These settings do not affect results.
SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Without this cap, partition discovery on a date-partitioned table runs one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # A job runs many short queries, so let them share compiled code under one class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
