"""Streaming alerts on spikes in a topic's event volume."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.domain import LEARNING_TOPIC, PAYMENTS_TOPIC
from coursepulse.plans.alert_rule import AlertRule, alert_message
from coursepulse.plans.ingest.parsing import with_event_time
from coursepulse.session import cached
from coursepulse.sources.folders import Folder, create_scratch_folder
from coursepulse.sources.tables import Tables, read_log
from coursepulse.sources.topics import Offsets, ParquetTopics, Topics
from coursepulse.streaming import small
from coursepulse.streaming.running import (
    CATCH_UP,
    small_state,
    start_foreach_batch,
    await_queries,
)
from coursepulse.streaming.tables import BatchTable
from coursepulse.streaming.watermarks import STREAM_TIME, unshift_window, with_watermark

log = logging.getLogger(__name__)

# Callback that delivers one message, e.g. to a chat channel or a pager.
Notifier = Callable[[str], None]

ALERT_INTERVAL = "10 seconds"

_MESSAGE_SCHEMA = "batch_id bigint, alerts bigint, message string, delivered boolean"


def log_message(message: str) -> None:
    log.info("%s", message)


def _get_latest_alerts(alerts: DataFrame) -> DataFrame:
    """Return the latest alert per window. Counts only increase, so the highest is the latest."""
    latest_alert = F.max(F.struct("event_count", "line")).alias("newest")
    latest_df = alerts.groupBy("window_start", "window_end").agg(latest_alert)
    return latest_df.select("window_start", "window_end", "newest.*")


class SlidingWindowAlert:
    """Counts a topic's events per sliding window and alerts on updated windows above the threshold.

    A watermark lets Spark evict each window's state once it is past the allowed lateness.
    """

    def __init__(
        self,
        topic: str,
        folder: Folder,
        rule: AlertRule = AlertRule(),
        notify: Notifier = log_message,
    ):
        self.topic = topic
        self.alerts = BatchTable(
            folder / "alerts",
            "window_start timestamp, window_end timestamp, event_count bigint, line string",
            _get_latest_alerts,
        )
        self._sent = folder / "messages"
        self._folder = folder
        self._rule = rule
        self._notify = notify

    def start(
        self, source: Topics, start_offsets: Offsets, interval: str = ALERT_INTERVAL
    ) -> StreamingQuery:
        counts_df = (
            with_event_time(source.stream(self.topic, start_offsets), self.topic)
            .select("event_time")
            .transform(with_watermark, "event_time", f"{self._rule.lateness_s} seconds")
            .groupBy(self._rule.window(STREAM_TIME))
            .agg(F.count("*").alias("event_count"))
            .withColumn("window", unshift_window())
        )
        with small_state(counts_df.sparkSession):
            return start_foreach_batch(counts_df, self._process, self._folder, interval)

    def messages(self) -> DataFrame:
        """Read the notification log, which has one entry per micro-batch that raised alerts."""
        return read_log(self._sent, _MESSAGE_SCHEMA)

    def _process(self, counts_df: DataFrame, batch_id: int) -> None:
        with cached(self._rule.alerts(counts_df)) as alerts_df:
            alert_count, message = alerts_df.select(
                F.count("*"), alert_message(self.topic)
            ).first()
            if alert_count:
                self.alerts.add(small.coalesce_if_small(alerts_df), batch_id)
                self._send(message, alert_count, batch_id)

    def _send(self, message: str, alerts: int, batch_id: int) -> None:
        """Send a notification unless one is already recorded for this batch.

        Notifier failures are logged and marked as undelivered, not raised or retried.
        """
        file_name = f"{batch_id:012d}.json"
        if self._sent.exists(file_name):
            return
        entry = {
            "batch_id": batch_id,
            "alerts": alerts,
            "message": message,
            "delivered": True,
        }
        try:
            self._notify(message)
        except Exception:
            log.exception(
                "the %s alert of batch %d was not delivered", self.topic, batch_id
            )
            entry["delivered"] = False
        self._sent.write_text(file_name, json.dumps(entry))


def _run_alert_stream(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    source = ParquetTopics(Tables(spark, data_dir).location("topic_records"))
    alert = SlidingWindowAlert(topic, create_scratch_folder(spark, "alert"))
    await_queries(alert.start(source, {}, CATCH_UP))
    return alert.alerts.read()


def learning_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the learning topic and return the five-minute windows that raised an alert."""
    return _run_alert_stream(spark, data_dir, LEARNING_TOPIC)


def payment_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payment topic and return the five-minute windows that raised an alert."""
    return _run_alert_stream(spark, data_dir, PAYMENTS_TOPIC)
