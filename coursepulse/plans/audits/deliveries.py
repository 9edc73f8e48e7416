"""Delivery audits: consumer lag, late events and offset gaps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.times import utc_date
from coursepulse.operators.ordered import (
    sliced_by_range,
    with_preceding_max,
    with_previous,
)
from coursepulse.plans.alert_rule import AlertRule
from coursepulse.sources.tables import Tables


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag of the stored offset for each topic partition, in records, bytes and time."""
    tables = Tables(spark, data_dir)
    partition_keys = ["topic", "partition_id"]
    stored_offsets = tables.read("stored_offsets").withColumnRenamed(
        "next_offset", "stored_offset"
    )
    is_unread = F.expr("stored_offset is null or record_offset >= stored_offset")
    backlog = (
        tables.read("topic_records")
        .join(stored_offsets, partition_keys, "left")
        .groupBy(*partition_keys)
        .agg(
            (F.max("record_offset") + 1).alias("end_offset"),
            F.count_if(is_unread).alias("unread"),
            F.sum(F.when(is_unread, F.octet_length("payload"))).alias("unread_bytes"),
            F.min(F.when(is_unread, F.col("received_at"))).alias("oldest_unread"),
        )
    )
    return stored_offsets.join(backlog, partition_keys, "full").fillna(
        0, ["unread", "unread_bytes"]
    )


def late_event_audit(
    spark: SparkSession, data_dir: str, allowance_s: int = AlertRule.lateness_s
) -> DataFrame:
    """Count out-of-order learning events per arrival date and report their maximum lag.

    Out-of-order events can fall below a fact table's high-water mark and be missed. Those more
    than `allowance_s` seconds late can also be dropped by the streaming alerts.
    """
    # Pre-aggregate so each arrival timestamp has at most one row per second of event time.
    arrivals = (
        Tables(spark, data_dir)
        .read("learning_events")
        .where("timecreated is not null")
        .groupBy("arrived_at", F.unix_seconds("timecreated").alias("second"))
        .count()
    )
    # A slice boundary may split rows with the same arrival timestamp. This adds no lag, because
    # those before the boundary never have a later event time.
    sliced = sliced_by_range(arrivals, ["arrived_at", "second"])
    lag = F.greatest(F.col("mark") - F.col("second"), F.lit(0))

    def count_late_events(threshold_s: int) -> Column:
        return F.sum(F.when(lag > threshold_s, F.col("count")).otherwise(0))

    return (
        with_preceding_max(sliced, "arrived_at", "second", "mark")
        .groupBy(utc_date("arrived_at").alias("arrival_date"))
        .agg(
            F.sum("count").alias("events"),
            count_late_events(0).alias("out_of_order"),
            count_late_events(allowance_s).alias("too_late"),
            F.max(lag).alias("max_lag_s"),
        )
    )


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps per topic partition, such as those caused by compaction or data loss."""
    partition_keys = ["topic", "partition_id"]
    records = (
        Tables(spark, data_dir)
        .read("topic_records")
        .select(*partition_keys, "record_offset")
    )
    lagged = with_previous(
        sliced_by_range(records, records.columns), partition_keys, ["record_offset"]
    )
    gap_size = F.expr("coalesce(record_offset - previous.record_offset - 1, 0)")
    return lagged.groupBy(*partition_keys).agg(
        F.count("*").alias("records"),
        F.count_if(gap_size > 0).alias("gaps"),
        F.sum(gap_size).alias("missing_offsets"),
        F.max(gap_size).alias("longest_gap"),
    )
