"""Streaming authentication and routing of webhook posts to topics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from coursepulse.domain import ERRORS_TOPIC
from coursepulse.functions.payloads import field, with_document
from coursepulse.plans.ingest.gate import authenticate_posts
from coursepulse.plans.ingest.routing import ROUTES, reroute_error_records, route
from coursepulse.sources.folders import Folder, create_scratch_folder
from coursepulse.sources.tables import Tables
from coursepulse.sources.topics import ParquetTopics, Topics, stream_posts
from coursepulse.streaming.running import (
    CATCH_UP,
    TRIGGER_INTERVAL,
    start_query,
    await_queries,
)


def start_webhook_ingest(
    tables: Tables,
    token: str,
    target: Topics,
    folder: Folder,
    interval: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Start a query that writes authenticated webhook posts to the source topic."""
    return start_query(
        target.writer(authenticate_posts(stream_posts(tables), token)), folder, interval
    )


def start_router(
    messages: DataFrame,
    target: Topics,
    folder: Folder,
    interval: str = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Normalise a mixed stream of messages and route each one to its topic."""
    return start_query(target.writer(route(messages)), folder, interval)


def start_replay(
    source: Topics,
    target: Topics,
    folder: Folder,
    routes: Mapping[str, str] = ROUTES,
    interval: str = CATCH_UP,
) -> StreamingQuery:
    """Replay each recoverable event from the error topic to its target topic once."""
    recovered_df = reroute_error_records(source.stream(ERRORS_TOPIC, {}), routes)
    return start_query(target.writer(recovered_df, replayed=True), folder, interval)


def route_messages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all inbound messages through the router and return the records written to the topics."""
    work_dir = create_scratch_folder(spark, "router")
    routed_df = route(stream_posts(Tables(spark, data_dir)))
    topics = ParquetTopics(work_dir / "topics")
    await_queries(start_query(topics.writer(routed_df), work_dir, CATCH_UP))
    published_df = topics.read_all(routed_df.schema).select(routed_df.columns)
    return published_df.drop("received_at", "sender").withColumnRenamed(
        "payload", "message"
    )


def replay_unrouted_events(
    spark: SparkSession, data_dir: str, routes: Mapping[str, str] = ROUTES
) -> DataFrame:
    """Replay events from the error topic that had a misspelt name or now have a route."""
    source = ParquetTopics(Tables(spark, data_dir).location("topic_records"))
    work_dir = create_scratch_folder(spark, "replay")
    target = ParquetTopics(work_dir / "topics")
    await_queries(start_replay(source, target, work_dir, routes))
    replayed_df = with_document(target.read_all(), "eventname string")
    return replayed_df.select(
        "partition_id", "record_offset", "topic", field("eventname")
    )
