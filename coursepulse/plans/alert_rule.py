"""Sliding-window alert rule for event spikes, and alert message formatting."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.domain import LEARNING_TOPIC, PAYMENTS_TOPIC
from coursepulse.functions.labels import local_time_label
from coursepulse.functions.times import MINUTE

# Display name of each topic in alert headings.
SOURCE_NAMES = {LEARNING_TOPIC: "Learning", PAYMENTS_TOPIC: "Payment"}


@dataclass(frozen=True)
class AlertRule:
    """Alert on every sliding window that contains more than `threshold` events."""

    threshold: int = 1
    length_s: int = 5 * MINUTE
    slide_s: int = MINUTE
    lateness_s: int = 2 * MINUTE

    def window(self, time_col: Column | str) -> Column:
        return F.window(time_col, f"{self.length_s} seconds", f"{self.slide_s} seconds")

    def alerts(self, window_counts: DataFrame) -> DataFrame:
        """Return windows whose `event_count` exceeds the threshold, with bounds and alert `line`."""
        start = F.col("window.start")
        end = F.col("window.end")
        bounds = (local_time_label(start), local_time_label(end))
        line = F.format_string("• %d events from %s to %s", "event_count", *bounds)
        return window_counts.where(F.col("event_count") > self.threshold).select(
            start.alias("window_start"),
            end.alias("window_end"),
            *[name for name in window_counts.columns if name != "window"],
            line.alias("line"),
        )


def alert_message(topic: str) -> Column:
    """Aggregate alerts into one message: a heading followed by the alert lines in time order.

    There is one line per window, so message size scales with the time range, not event volume.
    """
    lines = F.sort_array(F.collect_list(F.struct("window_start", "line")))["line"]
    return F.concat_ws("\n", F.lit(f"[Sliding {SOURCE_NAMES[topic]} Alert]"), lines)
