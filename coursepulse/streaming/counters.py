"""Running counts over the stream of learning events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.domain import COURSE_VIEW
from coursepulse.functions.labels import hour_label
from coursepulse.functions.times import DAY, HOUR, period, period_start, add_seconds
from coursepulse.operators.joins import anti_join_distinct
from coursepulse.operators.recency import lookback_cutoff
from coursepulse.plans.activity import has_event_name, filter_valid_user_events
from coursepulse.plans.lookups import read_course_names, select_rankable_items
from coursepulse.plans.reports.sketches import SKETCH_BITS
from coursepulse.session import cached
from coursepulse.sources.folders import Folder
from coursepulse.sources.tables import Tables
from coursepulse.streaming.running import (
    TRIGGER_INTERVAL,
    TableStream,
    start_foreach_batch,
)
from coursepulse.streaming.spans import spans_of, within_spans
from coursepulse.streaming.tables import BatchTable


def _aggregate_views_by_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour", "course_id").agg(F.sum("views").alias("views"))


class ViewTrend(TableStream):
    """Counts views per course and hour.

    Each batch appends partial counts, so there is no streaming state and late events are never
    dropped.
    """

    def __init__(self, tables: Tables, folder: Folder):
        super().__init__(tables, folder)
        self._counts = BatchTable(
            folder / "counts",
            "hour timestamp, course_id bigint, views bigint",
            _aggregate_views_by_hour,
        )

    def start(self, interval: str = TRIGGER_INTERVAL) -> list[StreamingQuery]:
        events = self._tables.stream("learning_events")
        views = events.where(has_event_name(COURSE_VIEW)).select(
            period_start("timecreated", HOUR).alias("hour"),
            F.col("courseid").alias("course_id"),
            F.lit(1).alias("views"),
        )
        return [
            start_foreach_batch(
                views.dropna(), self._counts.add, self._folder, interval
            )
        ]

    def read(self) -> DataFrame:
        hour_key = hour_label("hour").alias("hour_key")
        return self._counts.read().select(hour_key, "course_id", "views")


def _aggregate_views_by_day(views: DataFrame) -> DataFrame:
    return views.groupBy("course_id", "day").agg(*_view_aggregates())


def _view_aggregates() -> list[Column]:
    return [
        F.min("first_view").alias("first_view"),
        F.max("last_view").alias("last_view"),
        F.sum("views").alias("views"),
    ]


class RenewedViewCounters(TableStream):
    """Maintains per-course view counters with a 24-hour TTL that every view refreshes.

    Views are deduplicated against a time-sorted log, which each batch reads only for the time
    ranges of its own views. Counts are stored per course and day. A single day cannot contain a
    24-hour gap, so sessions can be derived from the daily aggregates, even when a late view merges
    two sessions.
    """

    def __init__(self, tables: Tables, folder: Folder):
        super().__init__(tables, folder)
        self._days = BatchTable(
            folder / "days",
            "course_id bigint, day bigint, first_view timestamp, last_view timestamp, views bigint",
            _aggregate_views_by_day,
        )
        self._counted = BatchTable(
            folder / "counted",
            "course_id bigint, user_id bigint, second bigint",
            sort_by="second",
        )

    def start(self, interval: str = TRIGGER_INTERVAL) -> list[StreamingQuery]:
        # Keep all other events with a null course_id so that they still advance event time.
        is_view = has_event_name(COURSE_VIEW) & F.col("userid").isNotNull()
        events = self._tables.stream("learning_events").where("timecreated is not null")
        projected = events.select(
            F.when(is_view, F.col("courseid")), "userid", "timecreated"
        )
        observations = projected.toDF("course_id", "user_id", "time")
        return [
            start_foreach_batch(observations, self._process, self._folder, interval)
        ]

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            epoch_second = F.unix_seconds("time").alias("second")
            views = batch.dropna().select("course_id", "user_id", epoch_second)
            counted_views = self._counted.read(before=batch_id).where(
                within_spans(spans_of(views))
            )
            with cached(anti_join_distinct(views, counted_views)) as new_views:
                self._counted.add(new_views, batch_id)
                # Duplicate views are not counted, but still refresh the counter's TTL.
                refreshes = batch.selectExpr(
                    "course_id", "time as first_view", "time as last_view"
                )
                refreshes = refreshes.withColumn("day", period("first_view", DAY))
                counts = new_views.selectExpr(
                    "course_id", f"floor(second / {DAY}) as day", "1 as views"
                )
                self._days.add(
                    refreshes.unionByName(counts, allowMissingColumns=True), batch_id
                )

    def read(self) -> DataFrame:
        """Return unexpired counters with the first and last view times of their current session."""
        daily_counts = self._days.read()
        courses = select_rankable_items(read_course_names(self._tables))
        course_window = Window.partitionBy("course_id").orderBy("first_view")
        is_new_session = F.col("first_view") >= add_seconds(
            F.lag("last_view").over(course_window), DAY
        )
        return (
            daily_counts.join(courses, F.col("course_id") == F.col("item_id"), "semi")
            .withColumn("after_gap", is_new_session)
            .withColumn("run", F.count_if("after_gap").over(course_window))
            .groupBy("course_id", "run")
            .agg(*_view_aggregates())
            .where(F.col("last_view") > lookback_cutoff(daily_counts, "last_view", DAY))
            .drop("run")
        )


def _merge_sketches_by_hour(hours: DataFrame) -> DataFrame:
    sketch = F.hll_union_agg("sketch").alias("sketch")
    return hours.groupBy("hour").agg(F.sum("events").alias("events"), sketch)


class ActiveUsers(TableStream):
    """Estimates distinct users for each sliding 24-hour window.

    Each batch appends an event count and a fixed-size HyperLogLog sketch for every hour it
    contains. Both are mergeable, so late events are never dropped and each window is computed by
    merging its hourly aggregates.
    """

    def __init__(self, tables: Tables, folder: Folder):
        super().__init__(tables, folder)
        self._hours = BatchTable(
            folder / "hours",
            "hour timestamp, events bigint, sketch binary",
            _merge_sketches_by_hour,
        )

    def start(self, interval: str = TRIGGER_INTERVAL) -> list[StreamingQuery]:
        events = self._tables.stream("learning_events").select("userid", "timecreated")
        return [
            start_foreach_batch(
                filter_valid_user_events(events), self._process, self._folder, interval
            )
        ]

    def _process(self, events: DataFrame, batch_id: int) -> None:
        sketch = F.hll_sketch_agg("userid", SKETCH_BITS).alias("sketch")
        events_by_hour = events.groupBy(period_start("timecreated", HOUR).alias("hour"))
        self._hours.add(
            events_by_hour.agg(F.count("*").alias("events"), sketch), batch_id
        )

    def read(self) -> DataFrame:
        approx_users = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
        return (
            self._hours.read()
            .groupBy(F.window("hour", "24 hours", "1 hour"))
            .agg(F.sum("events").alias("events"), approx_users.alias("users"))
            .select("window.*", "events", "users")
            .toDF("window_start", "window_end", "events", "users")
        )


def course_view_trend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the learning events into hourly view counts per course, for trend charts."""
    return ViewTrend.run_once(spark, data_dir)


def course_views_refreshed_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the learning events into view counters that reset only after 24 idle hours."""
    return RenewedViewCounters.run_once(spark, data_dir)


def approx_active_users_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the learning events into exact event and estimated user counts per 24-hour window."""
    return ActiveUsers.run_once(spark, data_dir)
