"""SparkSession builders for the CLI and tests. The library works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Results do not depend on the time zone, but UTC timestamps should be displayed in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join keys and oversized date partitions in writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sketches are built per airport and month. Above this many groups a task falls back to sorting.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Jobs and micro-batches repeat their plans, and regenerated code is slow until it warms up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site costs several JVM round trips per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "tarmac", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session from ``DEFAULT_SPARK_CONF`` plus overrides. ``spark-submit`` sets resources."""
    builder = SparkSession.builder.appName(name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return builder.getOrCreate()


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session with one shuffle partition per core and the Spark UI disabled."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Small tables would otherwise be read by a single core.
        "spark.sql.files.openCostInBytes": "512k",
        # Listing a local directory on the driver is much faster than launching a job to do it.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
    }
    return build_session(settings={**local_conf, **(settings or {})})
