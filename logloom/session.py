"""Spark session creation and configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from logloom.messages import Service

# Config key that overrides the default service name expected in the logs.
SERVICE_NAME_KEY = "spark.logloom.serviceName"

# Required for correctness: JSON objects with duplicate keys must still parse.
_REQUIRED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Tuning defaults, applied to any session unless already set.
_TUNING_CONF = {
    # Most joins here feed another join or an aggregation on the same key. Without this setting
    # Spark would leave a hot key in one task to avoid the extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Log entries compress well and are costly to parse, so small partitions are still worth a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Let AQE choose the partition count of cached data based on its size.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Tables have thousands of partition folders; by default each would get its own listing task.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

# Applied only by build_session.
_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and monitors rerun the same plans, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def get_service(spark: SparkSession) -> Service:
    """Return the service whose logs the session's views and reports read."""
    return Service(spark.conf.get(SERVICE_NAME_KEY, Service.name))


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` without overriding values set by the cluster or the user."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` to actions run inside the block, then restore the previous values."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def configure(spark: SparkSession) -> SparkSession:
    """Apply required settings and tuning defaults to an existing session. Idempotent."""
    for key, value in _REQUIRED_CONF.items():
        spark.conf.set(key, value)
    set_defaults(spark, _TUNING_CONF)
    return spark


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a configured session, with optional extra Spark ``settings``."""
    builder = SparkSession.builder.appName("logloom").config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    return configure(builder.getOrCreate())
