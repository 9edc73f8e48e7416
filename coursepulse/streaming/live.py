"""Deployed streaming jobs: a dashboard and a sliding-window alert for each topic."""

import time
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.functions.times import HOUR
from coursepulse.plans.alert_rule import AlertRule
from coursepulse.sources.database import Database
from coursepulse.sources.folders import Folder, create_scratch_folder
from coursepulse.sources.tables import Tables
from coursepulse.sources.topics import Offsets, ParquetTopics, Topics
from coursepulse.streaming.alerts import (
    ALERT_INTERVAL,
    Notifier,
    SlidingWindowAlert,
    log_message,
)
from coursepulse.streaming.consumer import Consumer
from coursepulse.streaming.dashboards import (
    Dashboard,
    LearningDashboard,
    PaymentDashboard,
)
from coursepulse.streaming.running import CATCH_UP, TRIGGER_INTERVAL, await_queries
from coursepulse.streaming.tables import Clock

DASHBOARDS = {cls.topic: cls for cls in (LearningDashboard, PaymentDashboard)}


def create_dashboard(topic: str, database: Database, folder: Folder) -> Dashboard:
    """Create the topic's dashboard under the live jobs' root `folder`."""
    return DASHBOARDS[topic](database, folder / topic / "dashboard")


def create_alert(
    topic: str,
    folder: Folder,
    rule: AlertRule = AlertRule(),
    notify: Notifier = log_message,
) -> SlidingWindowAlert:
    """Create the topic's alert under the live jobs' root `folder`."""
    return SlidingWindowAlert(topic, folder / topic / "alert", rule, notify)


def start_live(
    topic: str,
    source: Topics,
    database: Database,
    folder: Folder,
    *,
    start: Offsets | None = None,
    rule: AlertRule = AlertRule(),
    notify: Notifier = log_message,
    interval: str = TRIGGER_INTERVAL,
    alert_interval: str = ALERT_INTERVAL,
    keep_history: bool = False,
) -> list[StreamingQuery]:
    """Start a topic's dashboard and alert, each with its own checkpoint under `folder`.

    Every batch reads names from `database`: either the platform database or its data lake
    snapshots. With `keep_history`, every trigger refreshes the dashboard and records the served
    metrics.
    """
    start = start or {}
    dashboard = create_dashboard(topic, database, folder)
    batch_handler = dashboard.update_and_record if keep_history else dashboard.update
    consumer = Consumer(
        topic, folder / topic / "dashboard", batch_handler, also_empty=keep_history
    )
    return [
        consumer.start(source, start, interval),
        create_alert(topic, folder, rule, notify).start(source, start, alert_interval),
    ]


def _backfill_dashboards(
    tables: Tables,
    dashboard_classes: Sequence[type[Dashboard]],
    clock: Clock = time.time,
) -> list[Dashboard]:
    """Create new dashboards and backfill them from all topic records in `tables`."""
    source = ParquetTopics(tables.location("topic_records"))
    scratch_folder = create_scratch_folder(tables.spark, "dashboards")
    dashboards = [
        cls(tables, scratch_folder / cls.topic, clock) for cls in dashboard_classes
    ]
    consumers = [
        Consumer(dashboard.topic, scratch_folder / dashboard.topic, dashboard.update)
        for dashboard in dashboards
    ]
    await_queries(*[consumer.start(source, {}, CATCH_UP) for consumer in consumers])
    return dashboards


def learning_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the learning topic into its dashboard and return the final served metrics."""
    (dashboard,) = _backfill_dashboards(Tables(spark, data_dir), [LearningDashboard])
    return dashboard.metrics()


def payment_metrics_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment topic into its dashboard and return the final served metrics."""
    (dashboard,) = _backfill_dashboards(Tables(spark, data_dir), [PaymentDashboard])
    return dashboard.metrics().withColumnRenamed("item_id", "course_id")


def serving_expiry_wall_clock(
    spark: SparkSession, data_dir: str, idle_hours: Sequence[int] = (0, 23, 24)
) -> DataFrame:
    """Backfill both dashboards and count unexpired rows per serving table after each idle period."""
    write_time = time.time()
    dashboards = _backfill_dashboards(
        Tables(spark, data_dir), list(DASHBOARDS.values()), lambda: write_time
    )
    counts = [
        table.read(now=write_time + hours * HOUR).select(
            F.lit(dashboard.topic), F.lit(name), F.lit(hours), F.count("*")
        )
        for dashboard in dashboards
        for name, table in dashboard.served.items()
        for hours in idle_hours
    ]
    return reduce(DataFrame.union, counts).toDF(
        "topic", "served_table", "idle_hours", "entries"
    )
