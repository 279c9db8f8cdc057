"""Spark session creation for the CLI, and temporary configuration defaults for jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Long strings would otherwise reach Python in 64 MB batches, buffered in both the JVM and Python.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

# Defaults for every write, including writes in a caller-provided session.
WRITE_DEFAULTS = SMALL_ARROW_BATCHES | {
    # Twice as fast as INT96, and it has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Optimize skewed joins even if a downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# For partitioned writes: skip the sort when a task writes to only a few output partitions.
UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "4"}

SESSION_SETTINGS = WRITE_DEFAULTS | {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression slows micro-batch planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings required for Delta tables, in addition to the Delta Lake package.
DELTA_SETTINGS = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def create_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``spark-submit`` sets the master, memory and connector packages."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=SESSION_SETTINGS | dict(settings or {})).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults to the config keys that are not already set, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def applied_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``set_defaults`` for the duration of the block."""
    applied_keys = set_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)
