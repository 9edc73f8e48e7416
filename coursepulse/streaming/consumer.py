"""Streaming topic consumer that parses records, quarantines invalid ones and tracks progress."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.domain import LEARNING_TOPIC
from coursepulse.functions.numbers import WIDE_SUM_TYPE, whole_number
from coursepulse.functions.payloads import field
from coursepulse.plans.ingest.parsing import with_event_time
from coursepulse.session import cached, run_in_parallel
from coursepulse.sources.folders import Folder
from coursepulse.sources.topics import Offsets, Topics
from coursepulse.streaming import small
from coursepulse.streaming.running import TRIGGER_INTERVAL, start_foreach_batch
from coursepulse.streaming.tables import BatchTable

# The subset of payload fields that the streaming jobs need from either topic.
_LIVE_EVENT_SCHEMA = """
    eventname string, userid bigint, courseid string, objectid string,
    data struct<object struct<amount string, metadata struct<userid string, itemid string>>>
"""


def _parse_records(df: DataFrame, topic: str) -> DataFrame:
    """Parse payloads and flag valid records as `usable`.

    A valid record has an event time and, on the learning topic, a user ID.
    """
    columns = {"amount": whole_number(field("data.object.amount"))}
    if topic == LEARNING_TOPIC:
        columns |= {key: field(key) for key in ("eventname", "userid")}
        columns |= {key: whole_number(field(key)) for key in ("courseid", "objectid")}
    else:
        metadata = field("data.object.metadata")
        columns |= {f"metadata_{key}": metadata[key] for key in ("userid", "itemid")}
    parsed_df = (
        with_event_time(df, topic, _LIVE_EVENT_SCHEMA)
        .withColumns(columns)
        .select("partition_id", "record_offset", "payload", "event_time", *columns)
    )
    is_valid = F.col("event_time").isNotNull()
    if topic == LEARNING_TOPIC:
        is_valid &= F.col("userid").isNotNull()
    return parsed_df.withColumns(
        {"usable": is_valid, "payload": F.when(~is_valid, F.col("payload"))}
    )


def _aggregate_progress(progress: DataFrame) -> DataFrame:
    return progress.groupBy("topic", "partition_id").agg(
        *[F.sum(name).alias(name) for name in ("records", "timed", "amount")],
        F.max("next_offset").alias("next_offset"),
    )


class Consumer:
    """Passes the valid events of each micro-batch to `handler`, which must be idempotent.

    Batches with no records for the topic are skipped, except for the first batch or when
    `also_empty` is set. Each consumer writes only to its own folder, so consumers cannot affect
    each other's offsets.
    """

    def __init__(
        self,
        topic: str,
        folder: Folder,
        handler: Callable[[DataFrame, int], None] | None = None,
        also_empty: bool = False,
    ):
        self.topic = topic
        self._progress = BatchTable(
            folder / "progress",
            f"topic string, partition_id bigint, records bigint, timed bigint, amount {WIDE_SUM_TYPE},"
            " next_offset bigint",
            _aggregate_progress,
        )
        self.quarantine = BatchTable(
            folder / "quarantine",
            "partition_id bigint, record_offset bigint, payload string",
        )
        self._folder = folder
        self._handle = handler
        self._also_empty = also_empty

    def start(
        self, source: Topics, start_offsets: Offsets, interval: str = TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start from `start_offsets` on the first run and resume from the checkpoint afterwards."""
        parsed_df = _parse_records(source.stream(self.topic, start_offsets), self.topic)
        return start_foreach_batch(parsed_df, self._process, self._folder, interval)

    def progress(self) -> DataFrame:
        """Return the consumer's metrics and `next_offset` for each partition.

        `records` counts all consumed records, `timed` counts those with an event time, and
        `amount` is summed over the latter.
        """
        return self._progress.read().withColumn(
            "amount", F.col("amount").try_cast("bigint")
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            record_count, valid_count = batch_df.select(
                F.count("*"), F.count_if("usable")
            ).first()
            batch_df, jobs = small.coalesce_if_small(batch_df), []
            if record_count:
                jobs.append(
                    partial(self._progress.add, self._progress_of(batch_df), batch_id)
                )
            if valid_count < record_count:
                invalid_df = batch_df.where("not usable").select(
                    "partition_id", "record_offset", "payload"
                )
                jobs.append(partial(self.quarantine.add, invalid_df, batch_id))
            # Handle the first batch even if empty, so a new dashboard is initialized with zeros.
            if self._handle and (record_count or batch_id == 0 or self._also_empty):
                jobs.append(partial(self._handle, batch_df.where("usable"), batch_id))
            run_in_parallel(batch_df.sparkSession, jobs)

    def _progress_of(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.withColumn("topic", F.lit(self.topic)).selectExpr(
            "topic",
            "partition_id",
            "1L as records",
            "if(event_time is null, 0L, 1L) as timed",
            f"cast(if(event_time is null, 0L, coalesce(amount, 0L)) as {WIDE_SUM_TYPE}) as amount",
            "record_offset + 1 as next_offset",
        )
