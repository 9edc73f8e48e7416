"""User activity, engagement and retention reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.domain import COURSE_VIEW, DISCUSSION_VIEW, LOGIN
from coursepulse.functions.labels import or_unknown
from coursepulse.functions.times import (
    to_local_time,
    from_epoch,
    utc_date,
    utc_hour,
    utc_midnight,
    utc_start_of,
)
from coursepulse.operators.groups import first_per_group
from coursepulse.plans.activity import has_event_name, filter_valid_user_events
from coursepulse.plans.lookups import exclude_deleted_users
from coursepulse.plans.warehouse.dimensions import FIRST_DAY, LAST_DAY, build_calendar
from coursepulse.plans.warehouse.marts import read_payments
from coursepulse.sources.tables import Tables

ACTIVE_WINDOW_DAYS = (1, 7, 30)


def daily_activity_report(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Count events, logins, views and exact 1-, 7- and 30-day active users per calendar day.

    Each active day is carried forward until the user's next one, so a user is counted once per
    date, by their most recent activity. Once that gap is known, no further shuffle by user is
    needed.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS)
    event_time = F.col("timecreated")
    events = Tables(spark, data_dir).read("learning_events")
    events = events.where(
        event_time >= utc_midnight(F.date_sub(F.lit(start_date), max_window_days - 1))
    )
    events = events.where(event_time < utc_midnight(F.date_add(F.lit(end_date), 1)))
    count_exprs = {
        "events": F.count("*"),
        "logins": F.count_if(has_event_name(LOGIN)),
        "course_views": F.count_if(has_event_name(COURSE_VIEW)),
        "discussion_views": F.count_if(has_event_name(DISCUSSION_VIEW)),
    }
    user_days = events.groupBy("userid", utc_date(event_time).alias("day")).agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    next_active_day = F.lead("day").over(Window.partitionBy("userid").orderBy("day"))
    counts_by_gap = (
        user_days.withColumn(
            "gap", F.least(F.datediff(next_active_day, "day"), F.lit(max_window_days))
        )
        .groupBy("day", "gap")
        .agg(
            F.count("userid").alias("users"),
            *[F.sum(name).alias(name) for name in count_exprs],
        )
    )
    counts_by_age = counts_by_gap.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("gap") - 1))
    )
    metrics = {name: (name, 1) for name in count_exprs}
    metrics |= {f"active_{days}d": ("users", days) for days in ACTIVE_WINDOW_DAYS}
    daily_metrics = counts_by_age.groupBy(
        F.date_add("day", "age").alias("date_key")
    ).agg(
        *[
            F.sum(F.when(F.col("age") < days, F.col(column))).alias(name)
            for name, (column, days) in metrics.items()
        ]
    )
    days = build_calendar(spark, start_date, end_date).selectExpr(
        "date_key", "is_weekday_or_weekend as day_type"
    )
    return days.join(daily_metrics, "date_key", "left").fillna(0)


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and users by country, local weekday and hour, with per-country event shares."""
    tables = Tables(spark, data_dir)
    local_time = to_local_time("timecreated")
    time_keys = [
        F.dayname(utc_date(local_time)).alias("day_of_week"),
        utc_hour(local_time).alias("local_hour"),
    ]
    user_counts = (
        filter_valid_user_events(tables.read("learning_events"))
        .groupBy("userid", *time_keys)
        .count()
    )
    user_countries = exclude_deleted_users(tables.read("platform_users")).select(
        F.col("id").alias("userid"),
        or_unknown(F.upper(F.trim("country"))).alias("country"),
    )
    heatmap = (
        user_counts.join(user_countries, "userid")
        .groupBy("country", "day_of_week", "local_hour")
        .agg(F.sum("count").alias("events"), F.count("*").alias("users"))
    )
    country_total = F.sum("events").over(Window.partitionBy("country"))
    return heatmap.withColumn("share", F.col("events") / country_total)


def cohort_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly signup cohort active in each week from signup onward."""
    tables = Tables(spark, data_dir)
    signup_week = utc_start_of("week", from_epoch(F.col("timecreated")))
    user_cohorts = (
        exclude_deleted_users(tables.read("platform_users"))
        .where("timecreated > 0")
        .select(F.col("id").alias("userid"), signup_week.alias("cohort_week"))
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        F.count("*").alias("cohort_size")
    )
    user_weeks = (
        filter_valid_user_events(tables.read("learning_events"))
        .select("userid", utc_start_of("week", "timecreated").alias("week"))
        .distinct()
    )
    weeks_since_signup = (F.datediff("week", "cohort_week") / 7).cast("int")
    active_counts = (
        user_weeks.join(user_cohorts, "userid")
        .where("week >= cohort_week")
        .groupBy("cohort_week", weeks_since_signup.alias("weeks_later"))
        .agg(F.count("*").alias("active_users"))
    )
    return active_counts.join(cohort_sizes, "cohort_week").selectExpr(
        "cohort_week",
        "weeks_later",
        "cohort_size",
        "active_users",
        "active_users / cohort_size as retention",
    )


def learner_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each non-deleted user's activity, longest daily streak, top course and payments."""
    tables = Tables(spark, data_dir)
    events = filter_valid_user_events(tables.read("learning_events"))
    events = events.withColumnRenamed("userid", "user_id")
    course_counts = events.where("courseid != 0").groupBy("user_id", "courseid").count()
    top_courses = first_per_group(
        course_counts, ["user_id"], [F.desc("count"), "courseid"]
    )
    payment_summary = (
        read_payments(tables)
        .groupBy("user_id")
        .agg(F.count("*").alias("payments"), F.min("created_at").alias("first_paid_at"))
    )
    return (
        exclude_deleted_users(tables.read("platform_users"))
        .selectExpr("id as user_id")
        .join(_summarize_user_activity(events), "user_id", "left")
        .join(
            top_courses.selectExpr("user_id", "courseid as top_course_id"),
            "user_id",
            "left",
        )
        .join(payment_summary, "user_id", "left")
        .fillna(0, ["events", "active_days", "longest_streak", "payments"])
    )


def _summarize_user_activity(events: DataFrame) -> DataFrame:
    user_days = events.groupBy("user_id", utc_date("timecreated").alias("day")).agg(
        F.count("*").alias("events"), F.max("timecreated").alias("last_seen")
    )
    # Gaps and islands: the date minus the row number is constant within a streak.
    row_number = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    streaks = (
        user_days.withColumn("streak", F.unix_date("day") - row_number)
        .groupBy("user_id", "streak")
        .agg(
            F.sum("events").alias("events"),
            F.count("*").alias("days"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return streaks.groupBy("user_id").agg(
        F.sum("events").alias("events"),
        F.sum("days").alias("active_days"),
        F.max("days").alias("longest_streak"),
        F.max("last_seen").alias("last_seen"),
    )
