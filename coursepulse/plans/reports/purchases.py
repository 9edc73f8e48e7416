"""Purchase reports: conversion funnel, post-purchase inactivity and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.times import DAY, MICROS_PER_SECOND, period, add_seconds
from coursepulse.operators.baskets import find_cooccurring_pairs
from coursepulse.operators.groups import aggregate_by_group, with_keys_of
from coursepulse.operators.recency import lookback_cutoff
from coursepulse.plans.activity import course_views
from coursepulse.plans.warehouse.marts import read_course_payments
from coursepulse.sources.folders import checkpoint_to_shared_storage
from coursepulse.sources.tables import Tables

_USER_COURSE_KEYS = ["user_id", "course_id"]


def view_to_purchase_funnel(
    spark: SparkSession, data_dir: str, window_days: int = 7
) -> DataFrame:
    """Count viewers, buyers and returning buyers per course.

    A viewer converts by purchasing within `window_days` of their first view.
    """
    tables = Tables(spark, data_dir)
    views = course_views(tables.read("learning_events"))
    view_time_aggs = {"first_view": F.min("viewed_at"), "last_view": F.max("viewed_at")}
    viewers = aggregate_by_group(views, _USER_COURSE_KEYS, **view_time_aggs)
    purchases = read_course_payments(tables).select(*_USER_COURSE_KEYS, "created_at")
    in_window = F.col("created_at").between(
        F.col("first_view"), add_seconds("first_view", window_days * DAY)
    )
    # Use an inner join plus a union: with an outer join from viewers, Spark could not split the
    # skewed partition of a buyer with very many payments.
    user_funnel = (
        purchases.join(viewers, _USER_COURSE_KEYS)
        .unionByName(viewers, allowMissingColumns=True)
        .groupBy(*viewers.columns)
        .agg(F.min(F.when(in_window, F.col("created_at"))).alias("bought_at"))
    )
    seconds_to_purchase = (
        F.unix_micros("bought_at") - F.unix_micros("first_view")
    ) / MICROS_PER_SECOND
    return user_funnel.groupBy("course_id").agg(
        F.count("*").alias("viewers"),
        F.count("bought_at").alias("buyers"),
        F.count_if(F.col("last_view") > F.col("bought_at")).alias("returners"),
        (F.count("bought_at") / F.count("*")).alias("conversion"),
        F.avg(seconds_to_purchase).alias("mean_wait_s"),
    )


def paid_but_inactive(
    spark: SparkSession, data_dir: str, window_days: int = 14
) -> DataFrame:
    """Find payments after which the buyer was inactive in the course for `window_days`.

    Each row includes the time of the buyer's first activity after the payment, if any.

    Activity is pre-aggregated to its first and last timestamp per day. Buyers active later on the
    payment date are excluded; for the rest, the next activity is the first event of their next
    active day.
    """
    tables = Tables(spark, data_dir)
    events = tables.read("learning_events")
    payments = checkpoint_to_shared_storage(
        read_course_payments(tables)
        .where(
            F.col("created_at")
            <= lookback_cutoff(events, "timecreated", window_days * DAY)
        )
        .select(
            "payment_id",
            *_USER_COURSE_KEYS,
            "created_at",
            period("created_at", DAY).alias("day")
        )
    )
    activity = (
        events.where("timecreated is not null")
        .select("userid", "courseid", period("timecreated", DAY), "timecreated")
        .toDF(*_USER_COURSE_KEYS, "day", "time")
    )
    later_days_window = (
        Window.partitionBy(*_USER_COURSE_KEYS)
        .orderBy(F.desc("day"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_activity = (
        activity.unionByName(
            payments.select(*_USER_COURSE_KEYS, "day"), allowMissingColumns=True
        )
        .groupBy(*_USER_COURSE_KEYS, "day")
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        .transform(with_keys_of, payments, _USER_COURSE_KEYS)
        .withColumn("next_time", F.min("first_time").over(later_days_window))
    )
    active_same_day = F.col("last_time") > F.col("created_at")
    active_in_window = F.col("next_time") <= add_seconds(
        "created_at", window_days * DAY
    )
    return (
        payments.join(daily_activity, [*_USER_COURSE_KEYS, "day"])
        .where(~F.coalesce(active_same_day | active_in_window, F.lit(False)))
        .selectExpr(
            "payment_id",
            *_USER_COURSE_KEYS,
            "created_at as paid_at",
            "next_time as first_activity_at"
        )
    )


def courses_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find course pairs with at least two common buyers and compute their lift."""
    user_courses = checkpoint_to_shared_storage(
        read_course_payments(Tables(spark, data_dir))
        .select(*_USER_COURSE_KEYS)
        .distinct()
    )
    pairs = find_cooccurring_pairs(user_courses.toDF("owner", "item")).toDF(
        "course_a", "course_b", "both_buyers"
    )
    buyer_counts = aggregate_by_group(user_courses, ["course_id"], buyers=F.count("*"))
    total_buyers = user_courses.select(F.count_distinct("user_id")).scalar()
    lift = F.col("both_buyers") / F.col("buyers_a") * total_buyers / F.col("buyers_b")
    return (
        pairs.join(buyer_counts.toDF("course_a", "buyers_a"), "course_a")
        .join(buyer_counts.toDF("course_b", "buyers_b"), "course_b")
        .select(*pairs.columns, "buyers_a", "buyers_b", lift.alias("lift"))
    )
