"""Helpers for starting streaming queries and awaiting their termination."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coursepulse.session import LOCAL_DISK_DEFAULTS, overridden
from coursepulse.sources.folders import Folder, create_scratch_folder
from coursepulse.sources.tables import Tables

TRIGGER_INTERVAL = "5 seconds"

# Sentinel interval for the availableNow trigger: process all available data, then stop.
CATCH_UP = "catch up"

_POLL_INTERVAL_S = 1

_FILE_NOT_FOUND_ERROR = "FAILED_READ_FILE.FILE_NOT_EXIST"
_MAX_BATCH_ATTEMPTS = 4

_CORES_PER_SMALL_STATE_PARTITION = 32
_MIN_SMALL_STATE_PARTITIONS = 4


def start_query(
    writer: DataStreamWriter, folder: Folder, interval: str
) -> StreamingQuery:
    """Start a query, or resume it from its checkpoint in `folder`."""
    trigger = (
        {"availableNow": True} if interval == CATCH_UP else {"processingTime": interval}
    )
    checkpoint = folder / "checkpoint"
    defaults = LOCAL_DISK_DEFAULTS if checkpoint.path.startswith("file:") else {}
    settings = {
        key: folder.spark.conf.get(key, value) for key, value in defaults.items()
    }
    with overridden(folder.spark, settings):
        return (
            writer.option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .start()
        )


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    folder: Folder,
    interval: str,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch's new or updated rows and its batch ID.

    After a crash, the last batch is replayed with the same ID. A batch is also retried immediately
    if a new snapshot replaced its lookup files before it could read them.
    """

    def process_with_retry(batch_df: DataFrame, batch_id: int) -> None:
        for attempt in range(1, _MAX_BATCH_ATTEMPTS + 1):
            try:
                return process_batch(batch_df, batch_id)
            except Exception as error:
                if (
                    _FILE_NOT_FOUND_ERROR not in str(error)
                    or attempt == _MAX_BATCH_ATTEMPTS
                ):
                    raise

    writer = df.writeStream.outputMode("update").foreachBatch(process_with_retry)
    return start_query(writer, folder, interval)


@contextmanager
def small_state(spark: SparkSession) -> Iterator[None]:
    """Use a small number of shuffle partitions for queries started in this context.

    Intended for state keyed by time window rather than by user. Every trigger commits one state
    store per shuffle partition, even if it is empty. With the thousands of partitions used on a
    large cluster, those commits alone would exceed the trigger interval.
    """
    num_partitions = (
        spark.sparkContext.defaultParallelism // _CORES_PER_SMALL_STATE_PARTITION
    )
    with overridden(
        spark,
        {
            "spark.sql.shuffle.partitions": max(
                num_partitions, _MIN_SMALL_STATE_PARTITIONS
            )
        },
    ):
        yield


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. On failure or interrupt, stop the remaining queries."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_INTERVAL_S)
            ]
    finally:
        for query in active_queries:
            query.stop()


class TableStream(ABC):
    """A streaming job over the raw tables, with its checkpoint, state and output in one folder."""

    def __init__(self, tables: Tables, folder: Folder):
        self._tables = tables
        self._folder = folder

    @abstractmethod
    def start(self, interval: str = TRIGGER_INTERVAL) -> list[StreamingQuery]:
        """Start or resume the job's queries."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the result."""
        await_queries(*self.start(CATCH_UP))
        return self.read()

    @classmethod
    def run_once(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Run a new job over all available data and return its result."""
        return cls(
            Tables(spark, data_dir), create_scratch_folder(spark, cls.__name__)
        ).catch_up()
