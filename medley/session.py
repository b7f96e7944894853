"""SparkSession builders with the configuration that the jobs are tuned for."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot keys (popular songs) rely on adaptive execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 partitions Spark reports only average block sizes, which would hide the skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a Python call site for every column expression makes building plans slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs repeat their plans, so keep compiled code cached between steps.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Size the heap and the memory for generated code up front to avoid resizing during short runs.
LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
    " -XX:InitialRAMPercentage=10 -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"
)


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; the master and cluster size come from ``spark-submit``."""
    builder = SparkSession.builder.appName("medley")
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()


def local_session(
    cores: int, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local-mode session, tuned so that small inputs still use every core."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
        # Every sort and aggregate zeroes a memory page first; the default suits far larger tasks.
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_settings, **(overrides or {})})


@contextmanager
def setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily override a session setting that Spark has no per-query option for.

    The override is visible to other threads using the session, so it must not affect query results.
    """
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
