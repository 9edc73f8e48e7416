"""Sessionise each user's events into visits by inactivity gap, since many learners never log out."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.domain import COURSE_VIEW
from coursepulse.functions.times import period, add_seconds
from coursepulse.plans.activity import (
    VISIT_GAP,
    has_event_name,
    filter_valid_user_events,
)
from coursepulse.sources.folders import Folder
from coursepulse.sources.tables import Tables
from coursepulse.streaming.running import (
    TRIGGER_INTERVAL,
    TableStream,
    start_foreach_batch,
)
from coursepulse.streaming.tables import BatchTable

_SCHEMA = """
    user_id bigint, first_event timestamp, last_event timestamp, events bigint, course_views bigint
"""


def merged_visits(parts: DataFrame) -> DataFrame:
    """Merge partial visits that overlap or are at most `VISIT_GAP` apart.

    Partial visits starting in the same `VISIT_GAP`-sized bucket always belong to the same visit.
    They are pre-aggregated before the shuffle, so even the most active user has only one row per
    bucket to sort.
    """
    user_window = Window.partitionBy("user_id").orderBy("first_event")
    prev_max_end = F.max("last_event").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionised_df = (
        _merge_visits_by(parts, period("first_event", VISIT_GAP))
        .withColumn(
            "after_gap", F.col("first_event") > add_seconds(prev_max_end, VISIT_GAP)
        )
        .withColumn("visit", F.count_if("after_gap").over(user_window))
    )
    return _merge_visits_by(sessionised_df, F.col("visit"))


def _merge_visits_by(parts: DataFrame, key: Column) -> DataFrame:
    merged_df = parts.groupBy("user_id", key.alias("key")).agg(
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        F.sum("events").alias("events"),
        F.sum("course_views").alias("course_views"),
    )
    return merged_df.drop("key")


class Visits(TableStream):
    """A streaming job that stores each batch's partial visits and merges them on read.

    Late events are never dropped: they can extend a visit or merge two visits of any age.
    """

    def __init__(self, tables: Tables, folder: Folder):
        super().__init__(tables, folder)
        self._visits = BatchTable(folder / "visits", _SCHEMA, merged_visits)

    def start(self, interval: str = TRIGGER_INTERVAL) -> list[StreamingQuery]:
        partial_visits_df = filter_valid_user_events(
            self._tables.stream("learning_events")
        ).select(
            F.col("userid").alias("user_id"),
            F.col("timecreated").alias("first_event"),
            F.col("timecreated").alias("last_event"),
            F.lit(1).alias("events"),
            F.when(has_event_name(COURSE_VIEW), 1).otherwise(0).alias("course_views"),
        )
        return [
            start_foreach_batch(
                partial_visits_df, self._visits.add, self._folder, interval
            )
        ]

    def read(self) -> DataFrame:
        return self._visits.read()


def visit_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the learning events and return all visits, including those that are still open."""
    return Visits.run_once(spark, data_dir)
