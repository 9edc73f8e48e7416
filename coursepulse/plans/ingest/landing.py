"""Landing job: writes each topic's unread records to date-partitioned Parquet folders.

A run records its offset range and output folder, writes the data, then commits the offsets. If it
is interrupted, the next run resumes the same plan, so each record is landed exactly once.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta, timezone
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.domain import ERRORS_TOPIC, LEARNING_TOPIC, PAYMENTS_TOPIC
from coursepulse.functions.times import LOCAL_OFFSET_HOURS
from coursepulse.plans.ingest import parsing
from coursepulse.plans.ingest.parsing import READABLE_COLUMN
from coursepulse.session import cached, run_in_parallel
from coursepulse.sources.folders import SUCCESS_MARKER, Folder, create_scratch_folder
from coursepulse.sources.lake import Lake
from coursepulse.sources.offsets import Run
from coursepulse.sources.tables import Tables, read_parts
from coursepulse.sources.topics import ParquetTopics, Topics

RECORDS_PER_FILE = 2_000_000

_POSITION_SCHEMA = (
    "landing_run int, partition_id bigint, record_offset bigint, arrived_at timestamp"
)


@dataclass(frozen=True)
class _TopicFormat:
    parse: Callable[[DataFrame], DataFrame]
    schema: str


_TOPIC_FORMATS = {
    LEARNING_TOPIC: _TopicFormat(parsing.learning_events, schemas.LEARNING_EVENT),
    PAYMENTS_TOPIC: _TopicFormat(parsing.charge_events, schemas.CHARGE_EVENT),
    ERRORS_TOPIC: _TopicFormat(
        parsing.error_records,
        "kind string, error string, eventname string, payload string",
    ),
}
LANDED_TOPICS = tuple(_TOPIC_FORMATS)


@dataclass(frozen=True)
class Landing:
    """Lands topics under `<topic>/date=<date>/hour=<hour>/run=<n>`, using the run's local time.

    Each run writes to its own folder, so its success marker covers only that run's files.
    """

    source: Topics
    lake: Lake
    records_per_file: int = RECORDS_PER_FILE

    def land_all(
        self, topics: Iterable[str] = LANDED_TOPICS, now: datetime | None = None
    ) -> None:
        run_in_parallel(
            self.lake.spark, [partial(self.land, topic, now) for topic in topics]
        )

    def land(self, topic: str, now: datetime | None = None) -> None:
        """Land the topic's unread records. Nothing is written if there are none."""
        offset_store = self.lake.offsets
        if unfinished_run := offset_store.unfinished_run(topic):
            self._carry_out(unfinished_run)
        start_offsets = offset_store.offsets(topic)
        end_offsets = self.source.end(topic, start_offsets)
        if not end_offsets:
            return
        last_run = offset_store.last_run(topic)
        run_number = last_run.number + 1 if last_run else 1
        local_time = (now or datetime.now(UTC)).astimezone(
            timezone(timedelta(hours=LOCAL_OFFSET_HOURS))
        )
        run = Run(
            topic,
            run_number,
            f"{local_time:date=%Y-%m-%d/hour=%H}/run={run_number}",
            start_offsets,
            end_offsets,
        )
        offset_store.plan(run)
        self._carry_out(run)

    def preview(self, topic: str) -> DataFrame:
        """Return the rows the next run would land, without writing data or committing offsets."""
        unread_records = self.source.read(topic, self.lake.offsets.offsets(topic))
        return _prepare_for_landing(_TOPIC_FORMATS[topic].parse(unread_records))

    def landed(self, topic: str) -> DataFrame:
        """Read the rows in completed landing folders that have not been archived yet."""
        return _read_completed_runs(
            self.lake.landing / topic,
            f"{_POSITION_SCHEMA}, {_TOPIC_FORMATS[topic].schema}",
        )

    def quarantined(self, topic: str) -> DataFrame:
        """Read the records that were quarantined because they are not JSON objects."""
        return _read_completed_runs(
            self.lake.quarantine / topic, f"{_POSITION_SCHEMA}, payload string"
        )

    def record_counts(self) -> DataFrame:
        """Count the `records` in landing and quarantine per topic, partition and run."""
        topic_dfs = [
            _read_completed_runs(base_dir / topic, _POSITION_SCHEMA).withColumn(
                "topic", F.lit(topic)
            )
            for base_dir in (self.lake.landing, self.lake.quarantine)
            for topic in LANDED_TOPICS
        ]
        grouped = reduce(DataFrame.union, topic_dfs).groupBy(
            "topic", "partition_id", "landing_run"
        )
        return grouped.agg(F.count("*").alias("records"))

    def _carry_out(self, run: Run) -> None:
        if not (self.lake.landing / run.topic / run.folder).is_complete():
            self._write(run)
        self.lake.offsets.commit(run)

    def _write(self, run: Run) -> None:
        records = self.source.read(run.topic, run.start, run.end).select(
            F.lit(run.number).alias("landing_run"),
            "partition_id",
            "record_offset",
            F.col("received_at").alias("arrived_at"),
            "payload",
        )
        parsed_df = _TOPIC_FORMATS[run.topic].parse(records)
        if READABLE_COLUMN not in parsed_df.columns:
            self._write_folder(parsed_df, self.lake.landing, run)
            return
        # Cache so both outputs share one parse. Only quarantined rows still need the raw payload.
        is_malformed = ~F.col(READABLE_COLUMN)
        with cached(
            parsed_df.withColumn("payload", F.when(is_malformed, F.col("payload")))
        ) as cached_df:
            malformed_df = cached_df.where(is_malformed).select(records.columns)
            self._write_folder(malformed_df, self.lake.quarantine, run)
            self._write_folder(_prepare_for_landing(cached_df), self.lake.landing, run)

    def _write_folder(self, df: DataFrame, base_dir: Folder, run: Run) -> None:
        writer = df.write.mode("overwrite").option(
            "maxRecordsPerFile", self.records_per_file
        )
        writer.parquet((base_dir / run.topic / run.folder).path)


def _prepare_for_landing(df: DataFrame) -> DataFrame:
    """Filter out malformed events and drop the raw payload. Error records pass through as is."""
    return (
        df.where(READABLE_COLUMN).drop(READABLE_COLUMN, "payload")
        if READABLE_COLUMN in df.columns
        else df
    )


def _read_completed_runs(topic_dir: Folder, schema: str) -> DataFrame:
    markers = topic_dir.find(f"date=*/hour=*/run=*/{SUCCESS_MARKER}")
    return read_parts(
        topic_dir, [marker.rpartition("/")[0] for marker in markers], schema
    )


def create_scratch_lander(tables: Tables) -> Landing:
    """Create a lander that writes `topic_records` to a scratch lake, starting at the stored offsets."""
    lake = Lake(create_scratch_folder(tables.spark, "lake"))
    lake.offsets.adopt(tables.read("stored_offsets"))
    return Landing(ParquetTopics(tables.location("topic_records")), lake)


def _land_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    lander = create_scratch_lander(Tables(spark, data_dir))
    lander.land(topic)
    return lander.landed(topic).drop("landing_run", "arrived_at")


def land_learning_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the unread learning records and return the landed events, with `other` flattened."""
    landed = _land_topic(spark, data_dir, LEARNING_TOPIC)
    return landed.select(
        ["other.*" if name == "other" else name for name in landed.columns]
    )


def land_charge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the unread payment records and return the main fields of the landed charges."""
    return _land_topic(spark, data_dir, PAYMENTS_TOPIC).selectExpr(
        "partition_id",
        "record_offset",
        "id",
        "created",
        "type as event_type",
        "data.object.amount",
        "data.object.currency",
        "data.object.paid",
        "data.object._order as order_ref",
        "data.object.billing_details.name as billing_name",
        "data.object.metadata.itemid",
        "data.object.metadata.userid",
        "data.object.outcome.risk_score",
        "data.object.payment_method_details.card.checks.cvc_check",
    )


def land_error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the unread error records with their raw payloads, for inspection and replay."""
    return _land_topic(spark, data_dir, ERRORS_TOPIC)
