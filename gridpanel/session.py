"""Spark session factories and default configuration tuned for the feed tables."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SCAN_DEFAULTS = {
    # Feed tables compress about 50x, so Spark's minimum split size of 4 MB would hold millions of rows.
    "spark.sql.files.openCostInBytes": "256k",
    # A landed page can reach 1 MB, so Spark's default of 4,096 rows would not fit in one columnar batch.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def get_spark_submit_session() -> SparkSession:
    """Return the session configured by ``spark-submit``, applying ``SCAN_DEFAULTS`` for any unset keys.

    The web UI is disabled because the event log is more useful for batch runs.
    """
    spark = (
        SparkSession.builder.appName("gridpanel")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    for key, value in SCAN_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_local_session(
    cores: int = 8, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session, suitable for inputs of up to a few gigabytes."""
    defaults = {
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(cores),
        # Jobs share most of their generated code; the default 100-class codegen cache evicts it between jobs.
        "spark.sql.codegen.cache.maxEntries": "4000",
        # Listing a few hundred local month partitions on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("gridpanel")
    return builder.config(
        map={**SCAN_DEFAULTS, **defaults, **(settings or {})}
    ).getOrCreate()
