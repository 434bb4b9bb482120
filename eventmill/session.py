"""Spark session setup and the configuration that the library depends on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

REQUIRED_SETTINGS = {
    # The default INT96 encoding has no min/max statistics, so time filters cannot skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON objects may contain duplicate keys; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Static settings that must be set before the session starts. They reduce micro-batch overhead.
STARTUP_SETTINGS = {
    # With the default of 100, concurrent queries evict generated code that the next batch needs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression costs extra calls from Python to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``REQUIRED_SETTINGS`` to an existing session."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. Master, memory and shuffle partitions are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return configure(builder.getOrCreate())


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions configured for this session."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


@contextmanager
def state_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Use ``count`` state store partitions for stateful queries first started in this block.

    Spark uses the shuffle partition count and fixes it for the lifetime of the checkpoint. Every
    store is committed in every batch, regardless of its size. ``None`` keeps the current setting.
    """
    original_count = shuffle_partitions(spark)
    spark.conf.set(SHUFFLE_PARTITIONS, count or original_count)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original_count)
