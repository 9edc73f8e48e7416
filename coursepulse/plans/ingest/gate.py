"""Token authentication that keeps forged learning webhook posts out of the source topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.domain import LEARNING_SENDER, REFUSED_TOPIC, SOURCE_TOPIC
from coursepulse.functions.payloads import as_string, field, is_object, with_document
from coursepulse.sources.folders import create_scratch_folder
from coursepulse.sources.tables import Tables, write_new_table
from coursepulse.sources.topics import read_posts

# Token for the demo site. Production deployments pass their own.
DEMO_TOKEN = "demo-hook-token"


def gate(messages: DataFrame, token: str) -> DataFrame:
    """Classify each learning post as 'malformed' (not a JSON object), 'accepted' or 'rejected'.

    Returns topic records. Accepted posts are assigned to the source topic and all others to the
    refused topic for inspection.
    """
    posts = messages.where(F.col("sender") == LEARNING_SENDER)
    verdict = (
        F.when(~is_object(), "malformed")
        .when(as_string(field("token")) == token, "accepted")
        .otherwise("rejected")
    )
    classified = with_document(posts, "token variant, eventname variant").select(
        *posts.columns,
        verdict.alias("verdict"),
        as_string(field("eventname")).alias("eventname")
    )
    topic = F.when(F.col("verdict") == "accepted", SOURCE_TOPIC).otherwise(
        REFUSED_TOPIC
    )
    return classified.withColumn("topic", topic)


def authenticate_posts(messages: DataFrame, token: str) -> DataFrame:
    """Return all posts as topic records. Only learning webhook posts have a token to validate."""
    topic = F.lit(SOURCE_TOPIC)
    other_posts = messages.where(F.col("sender") != LEARNING_SENDER).withColumn(
        "topic", topic
    )
    return gate(messages, token).drop("verdict", "eventname").unionByName(other_posts)


def webhook_token_gate(
    spark: SparkSession, data_dir: str, token: str = DEMO_TOKEN
) -> DataFrame:
    """Write learning posts with a valid token to the source topic and return all verdicts."""
    records = gate(read_posts(Tables(spark, data_dir)), token)
    written = write_new_table(
        records, create_scratch_folder(spark, "gate"), partition_by=["topic"]
    )
    return written.select("partition_id", "record_offset", "verdict", "eventname")
