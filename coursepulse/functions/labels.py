"""Display labels for dashboards and notifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursepulse.functions.times import (
    LOCAL_OFFSET_HOURS,
    to_local_time,
    utc_date,
    utc_hour,
)


def month_label(date: Column | str) -> Column:
    """Format a date as its year and month, e.g. 2025-03."""
    return F.date_format(date, "yyyy-MM")


def quarter_label(date: Column | str) -> Column:
    """Format a date as its year and quarter, e.g. 2025-Q2."""
    return F.date_format(date, "yyyy-'Q'Q")


def hour_label(timestamp: Column | str) -> Column:
    """Format a timestamp as its UTC date and hour, e.g. 2025-03-04-09."""
    return F.format_string(
        "%s-%02d", utc_date(timestamp).cast("string"), utc_hour(timestamp)
    )


def local_time_label(timestamp: Column | str) -> Column:
    """Format a timestamp in the platform's local time, e.g. 2025-03-04 09:05:00+07:00."""
    epoch = F.expr("timestamp_ntz '1970-01-01 00:00:00'")
    local_time = F.timestamp_add(
        "second", F.unix_seconds(to_local_time(timestamp)), epoch
    )
    return F.concat(local_time.cast("string"), F.lit(f"{LOCAL_OFFSET_HOURS:+03d}:00"))


def ranking_label(name_col: str, score_col: str, unit: str) -> Column:
    """Format a ranking entry, e.g. 'Algebra (12 views)'."""
    return F.format_string(f"%s (%d {unit})", name_col, score_col)


def or_unknown(text: Column) -> Column:
    """Replace null or empty strings with 'unknown'."""
    return F.when(text != "", text).otherwise("unknown")
