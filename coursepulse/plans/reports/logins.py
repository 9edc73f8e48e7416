"""Login session and concurrent user reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.labels import month_label
from coursepulse.functions.times import (
    DAY,
    HOUR,
    period_start,
    add_seconds,
    utc_date,
    utc_start_of,
)
from coursepulse.operators.groups import first_per_group
from coursepulse.operators.ordered import slice_by_time, with_running_sums
from coursepulse.plans.activity import (
    latest_presence,
    presence_changes,
    presence_history,
)
from coursepulse.sources.tables import Tables

# A login that is never followed by a logout stops counting as online after this many seconds.
ONLINE_TIMEOUT_S = DAY

QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# Number of bits in a Spark bitmap.
USERS_PER_BITMAP = 32_768


def user_login_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last login, session count and total session duration.

    A session is a login directly followed by a logout; unpaired events add no duration.
    """
    history = presence_history(Tables(spark, data_dir).read("learning_events"))
    return history.groupBy("user_id").agg(
        F.max(F.when(~F.col("is_logout"), F.col("changed_at"))).alias("last_login"),
        F.count("session_s").alias("session_count"),
        F.coalesce(F.sum("session_s"), F.lit(0)).alias("total_duration_s"),
    )


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 session lengths by login month."""
    history = presence_history(Tables(spark, data_dir).read("learning_events"))
    quantiles = F.percentile_approx(
        "session_s", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    monthly_stats = (
        history.where("session_s is not null")
        .groupBy(utc_start_of("month", "previous.changed_at").alias("month"))
        .agg(F.count("*").alias("sessions"), quantiles.alias("lengths"))
    )
    quantile_columns = [
        F.col("lengths")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return monthly_stats.select(
        month_label("month").alias("year_month"), "sessions", *quantile_columns
    )


def count_online_users(events: DataFrame) -> DataFrame:
    """Return the `online` user count at each `instant` where it may change, and at midnights."""
    changed_at = F.col("changed_at")
    prev_changed_at = F.col("previous.changed_at")
    is_login = ~F.col("is_logout")
    was_online = ~F.col("previous.is_logout") & (
        changed_at < add_seconds(prev_changed_at, ONLINE_TIMEOUT_S)
    )

    def build_delta(condition: Column, instant: Column, delta: int) -> Column:
        return F.when(
            condition, F.struct(instant.alias("instant"), F.lit(delta).alias("change"))
        )

    # A login counts until it times out. If the user's next presence change comes first, decrement
    # the count there and cancel out the decrement at the timeout.
    deltas = F.array(
        build_delta(is_login, changed_at, +1),
        build_delta(is_login, period_start(add_seconds(changed_at, DAY), DAY), 0),
        build_delta(is_login, add_seconds(changed_at, ONLINE_TIMEOUT_S), -1),
        build_delta(was_online, changed_at, -1),
        build_delta(was_online, add_seconds(prev_changed_at, ONLINE_TIMEOUT_S), +1),
    )
    net_changes = (
        presence_history(events)
        .select(F.inline(deltas))
        .where("instant is not null")
        .groupBy("instant")
        .agg(F.sum("change").alias("change"))
    )
    sliced_changes = slice_by_time(net_changes, "instant", HOUR)
    online_counts = with_running_sums(
        sliced_changes, [], ["instant"], online=F.col("change")
    )
    return online_counts.select("instant", "online")


def peak_online_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's peak concurrent user count and the time it was first reached."""
    online_counts = count_online_users(Tables(spark, data_dir).read("learning_events"))
    nonzero_counts = online_counts.where("online > 0").withColumn(
        "date_key", utc_date("instant")
    )
    peaks = first_per_group(nonzero_counts, ["date_key"], [F.desc("online"), "instant"])
    return peaks.selectExpr("date_key", "online as peak_online", "instant as peak_at")


def online_user_bitmaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the online flags into one bit per user, small enough for an application cache.

    Each `bitmap` is 4 KB, hex-encoded. Its lowest bit represents `first_user_id`.
    """
    changes = presence_changes(Tables(spark, data_dir).read("learning_events"))
    bit_position = F.pmod("user_id", F.lit(USERS_PER_BITMAP))
    bitmap = F.bitmap_construct_agg(bit_position)
    return (
        latest_presence(changes)
        .where("not is_logout")
        .groupBy((F.col("user_id") - bit_position).alias("first_user_id"))
        .agg(
            F.bitmap_count(bitmap).alias("online_users"), F.hex(bitmap).alias("bitmap")
        )
    )
