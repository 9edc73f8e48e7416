"""Lookback windows anchored to the latest event, so results do not depend on wall-clock time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.times import add_seconds


def lookback_cutoff(df: DataFrame, time_col: str, seconds: int) -> Column:
    """Return the latest timestamp minus `seconds`, as a scalar subquery usable in scan filters."""
    return df.select(add_seconds(F.max(time_col), -seconds)).scalar()
