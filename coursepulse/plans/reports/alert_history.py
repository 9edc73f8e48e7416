"""Compute sliding-window alerts in batch over historical data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.domain import LEARNING_TOPIC, PAYMENTS_TOPIC
from coursepulse.functions.times import HOUR, period_start
from coursepulse.plans.alert_rule import SOURCE_NAMES, AlertRule, alert_message
from coursepulse.sources.tables import Tables


def build_hourly_digest(
    event_times: DataFrame, topic: str, rule: AlertRule
) -> DataFrame:
    """Aggregate event timestamps into one message per hour in which an alerting window starts."""
    # Pre-aggregate by slide interval to avoid duplicating every event for each overlapping window.
    slide_counts = event_times.groupBy(
        period_start(event_times.columns[0], rule.slide_s).alias("slide")
    ).count()
    window_counts = slide_counts.groupBy(rule.window("slide")).agg(
        F.sum("count").alias("event_count")
    )
    source = F.lit(SOURCE_NAMES[topic]).alias("source")
    return (
        rule.alerts(window_counts)
        .groupBy(source, period_start("window_start", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("alerts"),
            F.max("event_count").alias("peak_count"),
            alert_message(topic).alias("message"),
        )
    )


def alert_digest_hourly(
    spark: SparkSession, data_dir: str, rule: AlertRule = AlertRule()
) -> DataFrame:
    """Replay learning and payment alerts over the raw tables as one digest per source and hour."""
    tables = Tables(spark, data_dir)
    learning_times = tables.read("learning_events").select("timecreated")
    charge_times = tables.read("charge_events").select("created")
    return build_hourly_digest(learning_times, LEARNING_TOPIC, rule).union(
        build_hourly_digest(charge_times, PAYMENTS_TOPIC, rule)
    )
