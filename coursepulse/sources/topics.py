"""Kafka- and Parquet-backed message topics, exposed as `schemas.TOPIC_RECORD` records."""

import json
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from coursepulse import schemas
from coursepulse.session import PARSING_TASKS_SETTING
from coursepulse.sources.folders import Folder
from coursepulse.sources.tables import Tables, stream_parquet

# Maps each partition of a topic to the next offset to read.
Offsets = Mapping[int, int]

# Kafka's sentinel value for the earliest offset of a partition.
_EARLIEST_OFFSET = -2

_POSTS_TABLE = "inbound_messages"

# A file sink keeps a metadata log in its output folder, so the two writers need separate folders.
_LIVE, _REPLAYED = "live", "replayed"


class Topics(Protocol):
    """Topic source and sink. Partitions missing from `start` are read from the earliest offset."""

    def read(self, topic: str, start: Offsets, end: Offsets | None = None) -> DataFrame:
        """Read the offset range [`start`, `end`), limited to the partitions in `end` if given."""

    def end(self, topic: str, start: Offsets) -> Offsets:
        """Return the exclusive end offset of each partition with records at or after `start`."""

    def stream(self, topic: str, start: Offsets) -> DataFrame:
        """Stream the topic's records from the `start` offsets."""

    def writer(self, df: DataFrame, replayed: bool = False) -> DataStreamWriter:
        """Return a stream writer that sends each record's `payload` to its `topic`.

        One live stream and one `replayed` stream may write concurrently.
        """


@dataclass(frozen=True)
class ParquetTopics:
    """Topics stored in a single Parquet table, with an exactly-once sink.

    `options` are passed to Spark's file stream source; `maxBytesPerTrigger` splits a backlog
    across micro-batches.
    """

    location: Folder
    options: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    def read(self, topic: str, start: Offsets, end: Offsets | None = None) -> DataFrame:
        df = self._records(topic, start)
        if end is not None:
            df = df.where(F.col("record_offset") < _lookup_partition_offset(end))
        return _repartition_for_parsing(df)

    def read_all(self, schema: StructType | str = schemas.TOPIC_RECORD) -> DataFrame:
        """Read all topics. Pass a wider `schema` to include extra columns stored by the writer."""
        reader = self.location.spark.read.schema(schema)
        return reduce(
            DataFrame.unionByName,
            [reader.parquet(loc.literal) for loc in self._places()],
        )

    def end(self, topic: str, start: Offsets) -> Offsets:
        return _get_end_offsets(self._records(topic, start))

    def stream(self, topic: str, start: Offsets) -> DataFrame:
        streams = [
            stream_parquet(loc, schemas.TOPIC_RECORD, **self.options)
            for loc in self._places()
        ]
        return _repartition_for_parsing(
            reduce(DataFrame.union, streams).where(_is_unread(topic, start))
        )

    def writer(self, df: DataFrame, replayed: bool = False) -> DataStreamWriter:
        for name in (_REPLAYED, _LIVE):
            (self.location / name).create()
        writer = df.writeStream.format("parquet").partitionBy("topic")
        return writer.option(
            "path", (self.location / (_REPLAYED if replayed else _LIVE)).path
        )

    def _places(self) -> list[Folder]:
        if self.location.is_file() or not self.location.exists(_LIVE):
            return [self.location]
        return [self.location / _LIVE, self.location / _REPLAYED]

    def _records(self, topic: str, start: Offsets) -> DataFrame:
        return self.read_all().where(_is_unread(topic, start))


def read_posts(tables: Tables) -> DataFrame:
    """Read the raw webhook messages, before validation and routing."""
    return _repartition_for_parsing(tables.read(_POSTS_TABLE))


def stream_posts(tables: Tables) -> DataFrame:
    return _repartition_for_parsing(tables.stream(_POSTS_TABLE))


def _repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition to the configured parsing parallelism, if set.

    JSON compresses so well that a single row group can take minutes to parse.
    """
    num_tasks = int(df.sparkSession.conf.get(PARSING_TASKS_SETTING, "0"))
    return (
        df.repartition(num_tasks, "partition_id", "record_offset") if num_tasks else df
    )


def _get_end_offsets(df: DataFrame) -> Offsets:
    return dict(df.groupBy("partition_id").agg(F.max("record_offset") + 1).collect())


def _lookup_partition_offset(offsets: Offsets) -> Column:
    pairs = ", ".join(
        f"{partition:d}L, {offset:d}L" for partition, offset in offsets.items()
    )
    return F.try_element_at(
        F.expr(f"map({pairs})").cast("map<bigint, bigint>"), "partition_id"
    )


def _is_unread(topic: str, start: Offsets) -> Column:
    at_or_after_start = F.col("record_offset") >= _lookup_partition_offset(start)
    return (F.col("topic") == topic) & F.coalesce(at_or_after_start, F.lit(True))


@dataclass(frozen=True)
class KafkaTopics:
    """Topics in a Kafka cluster, with an at-least-once sink. Requires Spark's Kafka connector.

    `options` (servers, SASL settings, `minPartitions`, etc.) are passed through to the connector.
    It requires starting offsets for all partitions or none, so `partition_counts` must include
    each topic that has partitions beyond the highest one with a stored offset.
    """

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)
    partition_counts: Mapping[str, int] = field(default_factory=dict)

    def read(self, topic: str, start: Offsets, end: Offsets | None = None) -> DataFrame:
        options = self.read_options(topic, start, end)
        return _from_kafka(self.spark.read.format("kafka").options(**options).load())

    def end(self, topic: str, start: Offsets) -> Offsets:
        """Query the brokers for end offsets via the connector's client, fetching no records."""
        kafka = self.spark._jvm.org.apache.kafka
        kafka_keys = [key for key in self.options if key.startswith("kafka.")]
        config = {key.removeprefix("kafka."): self.options[key] for key in kafka_keys}
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        with closing(
            kafka.clients.consumer.KafkaConsumer(config, deserializer, deserializer)
        ) as client:
            partition_ids = [info.partition() for info in client.partitionsFor(topic)]
            partitions = [
                kafka.common.TopicPartition(topic, partition_id)
                for partition_id in partition_ids
            ]
            earliest = client.beginningOffsets(partitions)
            latest = client.endOffsets(partitions)
        return {
            partition_id: latest[partition]
            for partition_id, partition in zip(partition_ids, partitions)
            if latest[partition] > max(earliest[partition], start.get(partition_id, 0))
        }

    def stream(self, topic: str, start: Offsets) -> DataFrame:
        options = self.read_options(topic, start)
        return _from_kafka(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def writer(self, df: DataFrame, replayed: bool = False) -> DataStreamWriter:
        messages_df = df.select("topic", F.col("payload").alias("value"))
        return messages_df.writeStream.format("kafka").options(**self.options)

    def read_options(
        self, topic: str, start: Offsets, end: Offsets | None = None
    ) -> dict[str, str]:
        if end is None:
            num_partitions = max(
                self.partition_counts.get(topic, 0), max(start, default=-1) + 1
            )
            partitions = range(num_partitions) if start else []
            topic_options = {"subscribe": topic}
        else:
            partitions = sorted(end)
            topic_options = {
                "assign": json.dumps({topic: partitions}),
                "endingOffsets": json.dumps({topic: dict(end)}),
            }
        offsets = {
            partition: start.get(partition, _EARLIEST_OFFSET)
            for partition in partitions
        }
        starting_offsets = json.dumps({topic: offsets}) if offsets else "earliest"
        return {**self.options, **topic_options, "startingOffsets": starting_offsets}


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("payload"),
        "topic",
    )
