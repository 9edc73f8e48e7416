"""Webhook message audits: schema drift, id conversion, and authentication and routing outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.domain import ERRORS_TOPIC, LEARNING_SENDER, REFUSED_TOPIC
from coursepulse.functions.payloads import (
    as_string,
    as_whole_number,
    entries,
    is_integer,
    json_type,
    with_document,
)
from coursepulse.functions.times import utc_date
from coursepulse.plans.ingest.gate import DEMO_TOKEN, authenticate_posts
from coursepulse.plans.ingest.routing import ID_KEYS, route
from coursepulse.sources.tables import Tables
from coursepulse.sources.topics import read_posts


def _explode_json_keys(posts: DataFrame) -> DataFrame:
    """Explode each JSON object payload into one row per top-level `json_key` and its `value`."""
    return with_document(posts).select(
        "*", F.explode(entries()).alias("json_key", "value")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each webhook's top-level keys and JSON types, with counts and first/last seen times."""
    return (
        _explode_json_keys(read_posts(Tables(spark, data_dir)))
        .groupBy("sender", "json_key", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("messages"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def id_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the router's conversion outcomes for each id key in the learning posts.

    A value is already an 'integer', 'converted' from a string, intentionally 'blank', or
    'unreadable'. The router maps the last two to null, so only this audit reveals the data loss.
    """
    posts = read_posts(Tables(spark, data_dir)).where(
        F.col("sender") == LEARNING_SENDER
    )
    outcome = (
        F.when(is_integer(F.col("value")), "integer")
        .when(as_whole_number(F.col("value")).isNotNull(), "converted")
        .when(F.is_variant_null("value") | F.col("text").isin("", "null"), "blank")
        .otherwise("unreadable")
    )
    return (
        _explode_json_keys(posts)
        .where(F.col("json_key").isin(*ID_KEYS))
        .withColumn("text", as_string(F.col("value")))
        .groupBy("json_key", outcome.alias("outcome"))
        .agg(F.count("*").alias("messages"), F.max("received_at").alias("last_seen"))
    )


def message_flow_daily(
    spark: SparkSession, data_dir: str, token: str = DEMO_TOKEN
) -> DataFrame:
    """Count daily posts by authentication and routing outcome. Each post is counted exactly once.

    The `fate` column is 'refused', 'dead_letter', 'unrouted', or the destination topic.
    """
    records = authenticate_posts(read_posts(Tables(spark, data_dir)), token)
    routed = route(records.withColumn("refused", F.col("topic") == REFUSED_TOPIC))
    outcome = (
        F.when(F.col("refused"), "refused")
        .when(F.col("dead_letter"), "dead_letter")
        .when(F.col("topic") == ERRORS_TOPIC, "unrouted")
        .otherwise(F.col("topic"))
    )
    group_keys = [
        utc_date("received_at").alias("date_key"),
        "sender",
        outcome.alias("fate"),
    ]
    return routed.groupBy(*group_keys).agg(F.count("*").alias("posts"))
