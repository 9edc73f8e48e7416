"""Shared definitions of views, logins and course transitions for jobs on learning events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.domain import COURSE_VIEW, DISCUSSION_VIEW, LOGIN, LOGOUT
from coursepulse.functions.times import DAY, MINUTE, seconds_between
from coursepulse.operators.ordered import (
    filter_within_gap,
    slice_by_time,
    with_previous,
)

# Inactivity timeout that ends a visit.
VISIT_GAP = 30 * MINUTE


def has_event_name(*event_names: str) -> Column:
    return F.col("eventname").isin(*event_names)


def filter_valid_user_events(events_df: DataFrame) -> DataFrame:
    """Keep events with a non-null user ID and timestamp."""
    return events_df.where("userid is not null and timecreated is not null")


def course_views(events_df: DataFrame) -> DataFrame:
    """Return course views with non-null `user_id`, `course_id` and `viewed_at`."""
    views_df = (
        filter_valid_user_events(events_df)
        .where(has_event_name(COURSE_VIEW))
        .where("courseid is not null")
    )
    return views_df.selectExpr(
        "userid as user_id", "courseid as course_id", "timecreated as viewed_at"
    )


def discussion_views(events_df: DataFrame) -> DataFrame:
    """Return discussion views with non-null `user_id`, `discussion_id` and `viewed_at`."""
    views_df = (
        filter_valid_user_events(events_df)
        .where(has_event_name(DISCUSSION_VIEW))
        .where("objectid is not null")
    )
    return views_df.selectExpr(
        "userid as user_id", "objectid as discussion_id", "timecreated as viewed_at"
    )


def presence_changes(events_df: DataFrame) -> DataFrame:
    """Return `user_id`, `changed_at` and `is_logout` for each login and logout."""
    changes_df = filter_valid_user_events(events_df).where(
        has_event_name(LOGIN, LOGOUT)
    )
    return changes_df.select("userid", "timecreated", has_event_name(LOGOUT)).toDF(
        "user_id", "changed_at", "is_logout"
    )


def latest_presence(changes: DataFrame) -> DataFrame:
    """Return each user's latest presence change by event time, preferring logouts on ties."""
    last_logout = F.max(F.when(F.col("is_logout"), F.col("changed_at")))
    return changes.groupBy("user_id").agg(
        F.max("changed_at").alias("changed_at"),
        last_logout.eqNullSafe(F.max("changed_at")).alias("is_logout"),
    )


def presence_history(events_df: DataFrame) -> DataFrame:
    """Return each user's deduplicated presence changes, each with its `previous` change.

    Logins sort first on ties. `session_s` is the session duration on logouts directly after a login.
    """
    changes_df = slice_by_time(
        presence_changes(events_df).distinct(), "changed_at", DAY
    )
    history_df = with_previous(changes_df, ["user_id"], ["changed_at", "is_logout"])
    closes_session = F.col("is_logout") & ~F.col("previous.is_logout")
    duration = seconds_between("previous.changed_at", "changed_at")
    return history_df.withColumn("session_s", F.when(closes_session, duration))


def course_moves(views_df: DataFrame) -> DataFrame:
    """Return `user_id`, `from_course` and `to_course` for each course transition within a visit."""
    deduped_df = views_df.select("user_id", "viewed_at", "course_id").distinct()
    consecutive_df = filter_within_gap(
        deduped_df, ["user_id"], ["viewed_at", "course_id"], VISIT_GAP
    )
    return consecutive_df.where("course_id != previous.course_id").selectExpr(
        "user_id", "previous.course_id as from_course", "course_id as to_course"
    )
