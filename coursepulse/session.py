"""Spark session configuration, scoped caching and concurrent job execution."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

# Prevents a thread from saving another thread's temporary override as the value to restore.
_CONF_OVERRIDE_LOCK = RLock()

DEFAULTS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep small loads parallel: file creation dominates when they span many date partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Unlike Spark's default, this type has the statistics that let time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Accept JSON objects with duplicate keys, keeping the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Merge session windows locally before a high-volume user's events are shuffled to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Keep streaming state off-heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of partitions to use for JSON parsing. If unset or 0, records are not repartitioned.
PARSING_TASKS_SETTING = "coursepulse.parsing.tasks"

# The defaults for these are meant for clusters. A single machine needs one task per core.
_PARALLELISM_SETTINGS = (
    PARSING_TASKS_SETTING,
    "spark.sql.shuffle.partitions",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism",
)

# On a local disk, Spark's default checkpoint file manager spawns several processes per file.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across micro-batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply the library's default settings without overriding explicitly configured values."""
    cores = spark.sparkContext.defaultParallelism
    local_defaults = (
        LOCAL_DISK_DEFAULTS | dict.fromkeys(_PARALLELISM_SETTINGS, cores)
        if is_local(spark)
        else {}
    )
    for key, value in (DEFAULTS | local_defaults).items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(app_name: str) -> SparkSession:
    """Build the session for a command-line job. Master and resources come from spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return apply_defaults(
        builder.config("spark.sql.session.timeZone", "UTC").getOrCreate()
    )


@contextmanager
def overridden(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Override session settings for a short block. Affects all threads sharing the session."""
    with _CONF_OVERRIDE_LOCK:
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


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently and return their results in submission order.

    All jobs finish before the first failure is raised, so none is still writing
    when the caller retries.
    """
    with_thread_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(with_thread_context(job)) for job in jobs]
    return [future.result() for future in futures]
