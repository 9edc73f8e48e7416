"""Watermark helpers that prevent events in the first batch from being dropped as late.

Spark's initial watermark is the Unix epoch, which would silently drop pre-1970 events. Event time
is therefore shifted 2,000 years forward for stateful operators, and query progress reports show
the shifted time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.times import DAY, add_seconds

STREAM_TIME = "stream_time"

_TIME_SHIFT_S = 730_485 * DAY


def with_watermark(rows: DataFrame, time: str, lateness: str) -> DataFrame:
    """Add the shifted, watermarked event-time column `STREAM_TIME` for windowing."""
    shifted_df = rows.withColumn(STREAM_TIME, add_seconds(time, _TIME_SHIFT_S))
    return shifted_df.withWatermark(STREAM_TIME, lateness)


def unshift_window() -> Column:
    """Convert a `window` over `STREAM_TIME` back to the original event time."""
    start, end = (
        add_seconds(f"window.{bound}", -_TIME_SHIFT_S) for bound in ("start", "end")
    )
    return F.struct(start.alias("start"), end.alias("end"))
