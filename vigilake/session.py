"""Spark configuration for these jobs, applied to a dedicated or caller-provided session."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Performance tuning only; none of these settings affects results.
JOB_SETTINGS = {
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike legacy INT96, this type has statistics that let timestamp filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The JVM does not JIT-compile methods above this size, which a long chain of rules can exceed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Appends produce many small files, so let each task read up to 256 of them instead of 32.
    "spark.sql.files.openCostInBytes": "512k",
}

# A record takes 10 bytes in Parquet but 20x that in memory during a shuffle, sort or aggregation.
SMALL_SCAN_SETTINGS = {
    # About a million records per partition; Spark's 128 MB default would expand to gigabytes.
    "spark.sql.files.maxPartitionBytes": "8m",
    # Keep the limit at 256 small files per task.
    "spark.sql.files.openCostInBytes": "32k",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# By default, Spark launches one listing task per directory or streamed file.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_LISTING_PARALLELISM = 16

# Shuffle bypass-merge threshold: up to this many partitions, tasks write rows directly without buffering in memory.
_MAX_STREAMED_PARTITIONS = 200

_SETTINGS_LOCK = Lock()


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, resource sizing and metastore are left to `spark-submit`."""
    spark = (
        SparkSession.builder.appName("vigilake")
        .config(map={**SESSION_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    for key, value in _filter_unset_settings(spark, _job_settings(spark)).items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def tuned(
    spark: SparkSession, extra_settings: Mapping[str, str] | None = None
) -> Iterator[None]:
    """Temporarily apply the job settings and `extra_settings`, skipping any already set on the session."""
    with ExitStack() as stack:
        # Without the lock, a thread could capture another thread's temporary override as the value to restore.
        with _SETTINGS_LOCK:
            stack.enter_context(
                overriding(
                    spark,
                    _filter_unset_settings(
                        spark, {**_job_settings(spark), **(extra_settings or {})}
                    ),
                )
            )
        yield


def partitioned_write_settings(spark: SparkSession) -> dict[str, str]:
    """Return extra AQE settings that balance tasks when writing many unevenly sized partitions."""
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {
        # With few studies per shuffle partition, splitting a large study does not fragment the small ones.
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(shuffle_partitions, _MAX_STREAMED_PARTITIONS)
        ),
        # File creation dominates when writing many tiny partitions, so spread that work across all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        # Small clusters need small tasks to stay busy. Large clusters handle large loads, which need large files.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{min(max(2 * cores, 16), 256)}m",
    }


def run_concurrently(spark: SparkSession, steps: Sequence[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with tuned(spark), ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


def _job_settings(spark: SparkSession) -> dict[str, str]:
    return {
        **JOB_SETTINGS,
        _LISTING_PARALLELISM_KEY: str(
            max(spark.sparkContext.defaultParallelism, _MIN_LISTING_PARALLELISM)
        ),
    }


def _filter_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }
