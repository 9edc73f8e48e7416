"""Forecast hourly event volume."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.times import HOUR, period
from coursepulse.sources.folders import checkpoint_to_shared_storage
from coursepulse.sources.tables import Tables

LEVEL_DAYS = 14
FORECAST_DAYS = 7

_WEEK_HOURS = 7 * 24


def aggregate_hourly_traffic(events: DataFrame) -> DataFrame:
    """Count `actual` events per hour for the level and forecast windows and the preceding week.

    Older history is summed into that week by hour of week; `weeks` is the number of hourly
    observations in a row, counting from the day of the first event. The forecast window covers the
    last complete UTC days; `day` starts at 0 there and is negative for earlier days.
    """
    valid_events = events.where("timecreated is not null")
    counts = checkpoint_to_shared_storage(
        valid_events.groupBy(period("timecreated", HOUR).alias("hour")).count()
    )
    bounds = counts.selectExpr(
        "floor(min(hour) / 24) * 24 as first_hour",
        f"(floor(max(hour) / 24) - {FORECAST_DAYS}) * 24 as forecast_hour",
    )
    level_start = -LEVEL_DAYS * 24
    min_index = -LEVEL_DAYS * 24 - _WEEK_HOURS
    offset = F.col("hour") - bounds.select("forecast_hour").scalar()
    index = F.when(offset >= level_start, offset).otherwise(
        min_index + F.pmod(offset - min_index, _WEEK_HOURS)
    )
    actuals = (
        counts.withColumn("index", index)
        .groupBy("index")
        .agg(F.sum("count").alias("actual"))
    )
    indexes = F.explode(F.sequence(F.lit(min_index), F.lit(FORECAST_DAYS * 24 - 1)))
    weeks_expr = (
        f"greatest(floor((forecast_hour + index - first_hour) / {_WEEK_HOURS}) + 1, 0)"
    )
    return (
        bounds.dropna()
        .withColumn("index", indexes)
        .join(actuals, "index", "left")
        .selectExpr(
            f"timestamp_seconds((forecast_hour + index) * {HOUR}) as hour_start",
            "floor(index / 24) as day",
            "pmod(index, 24) as hour_of_day",
            f"if(index < {level_start}, {weeks_expr}, least({weeks_expr}, 1)) as weeks",
            "coalesce(actual, 0) as actual",
        )
    )


def with_forecast(hourly_traffic: DataFrame) -> DataFrame:
    """Forecast each hour as recent level x weekday factor x hour-of-day factor.

    Both seasonal factors use the full history. The level is a median over days, so a campaign
    spike is not mistaken for a trend. The row count is fixed regardless of event volume.
    """
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.pmod("day", F.lit(7)))
    is_training = (F.col("day") < 0) & (F.col("weeks") > 0)
    train_events, train_days = (
        F.when(is_training, x) for x in (F.col("actual"), F.col("weeks") / 24)
    )
    factors = hourly_traffic.withColumns(
        {
            "known_day": F.sum(train_events).over(Window.partitionBy("day")),
            "hour_share": F.try_divide(
                F.sum(train_events).over(Window.partitionBy("hour_of_day")),
                F.sum(train_events).over(global_window),
            ),
            "usual_day": F.try_divide(
                F.sum(train_events).over(weekday_window),
                F.sum(train_days).over(weekday_window),
            ),
        }
    )
    recent_level = F.when(
        F.col("day") >= -LEVEL_DAYS, F.try_divide("known_day", "usual_day")
    )
    forecast = (
        F.median(recent_level).over(global_window)
        * F.col("usual_day")
        * F.col("hour_share")
    )
    return factors.select(
        *hourly_traffic.columns, F.coalesce(forecast, F.lit(0.0)).alias("forecast")
    )


def traffic_forecast_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the hourly forecast on the last full week, returning actual and forecast counts."""
    forecasts = with_forecast(
        aggregate_hourly_traffic(Tables(spark, data_dir).read("learning_events"))
    )
    return forecasts.where("day >= 0").select("hour_start", "actual", "forecast")
