"""Helpers for creating and configuring Spark sessions.

Every job also runs on a caller-supplied session, regardless of its time zone or ANSI mode.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMON_CONF = {
    # Recording the Python call site of every Column operation costs more than building the plan itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Large enough for a stream to reuse all generated code across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Keep a task's per-zone, per-day sketches in a hash map. Above this, Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}

_LOCAL_CONF = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_cluster_session(app_name: str = "ridetide") -> SparkSession:
    """Return a session whose master and resources come from ``spark-submit`` or the cluster defaults."""
    return SparkSession.builder.appName(app_name).config(map=_COMMON_CONF).getOrCreate()


def get_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local-mode session for development and tests."""
    builder = SparkSession.builder.appName("ridetide").master(f"local[{cores}]")
    return builder.config(
        map={**_COMMON_CONF, **_LOCAL_CONF, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
