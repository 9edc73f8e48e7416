"""Dimension tables of the star schema, fully rebuilt from staging."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.labels import month_label
from coursepulse.functions.times import utc_date
from coursepulse.plans.lookups import filter_listed_courses, exclude_deleted_users
from coursepulse.plans.warehouse.staging import EVENT_TABLES, staged
from coursepulse.session import run_in_parallel
from coursepulse.sources.dated import DATE_KEY
from coursepulse.sources.folders import Folder, create_scratch_folder
from coursepulse.sources.partitions import replace_table
from coursepulse.sources.tables import Tables, create_literal_df

# Default date range of the calendar, inclusive at both ends.
FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2026, 1, 1)


def user_dimension(users: DataFrame) -> DataFrame:
    current_users = exclude_deleted_users(users).drop(
        "auth", "deleted", "emailstop", "phone2"
    )
    return current_users.withColumnRenamed("id", "user_id").withColumn(
        "lastlogin_date", utc_date("lastlogin")
    )


def course_dimension(courses: DataFrame) -> DataFrame:
    return filter_listed_courses(courses).selectExpr(
        "id as course_id",
        "shortname",
        "fullname",
        "format",
        "startdate",
        "enddate",
        "visible",
    )


def category_dimension(categories: DataFrame) -> DataFrame:
    return categories.selectExpr(
        "id as category_id", "name as category_name", "parent", "coursecount", "visible"
    )


def discussion_dimension(discussions: DataFrame) -> DataFrame:
    return discussions.selectExpr(
        "id as discussion_id",
        "course as course_id",
        "name as discussion_name",
        "userid as creator_user_id",
        "usermodified as last_modified_by",
        "timemodified as last_modified_at",
    )


def build_calendar(
    spark: SparkSession, start_date: date = FIRST_DAY, end_date: date = LAST_DAY
) -> DataFrame:
    """Return one row per day, with the date attributes that reports group by."""
    day_offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return _with_date_attributes(
        day_offsets.select(F.date_add(F.lit(start_date), F.col("id").cast("int")))
    )


def build_calendar_for_dates(dates: DataFrame) -> DataFrame:
    """Build the default calendar, extended to cover every year that appears in `dates`.

    Adding individual years instead of the full min-to-max range keeps an outlier date from
    inflating the calendar.
    """
    year_starts = (
        dates.toDF("day").select(F.trunc("day", "year").alias("first")).distinct()
    )
    days = year_starts.select(
        F.explode(F.sequence("first", F.last_day(F.add_months("first", 11))))
    )
    return _with_date_attributes(
        days.union(build_calendar(dates.sparkSession).select(DATE_KEY)).distinct()
    )


def _with_date_attributes(dates: DataFrame) -> DataFrame:
    is_weekday = F.weekday(DATE_KEY) < 5
    return dates.toDF(DATE_KEY).withColumns(
        {
            "full_date": F.col(DATE_KEY).cast("string"),
            "day_of_week": F.date_format(DATE_KEY, "EEEE"),
            "day_of_week_short": F.dayname(DATE_KEY),
            "year_month": month_label(DATE_KEY),
            "month": F.date_format(DATE_KEY, "MMMM"),
            "year": F.date_format(DATE_KEY, "yyyy"),
            "year_number": F.year(DATE_KEY).cast("bigint"),
            "is_weekday_or_weekend": F.when(is_weekday, "Weekday").otherwise("Weekend"),
        }
    )


# Maps each dimension to its source staging table and builder function.
DIMENSIONS = {
    "dim_user": ("platform_users", user_dimension),
    "dim_course": ("courses", course_dimension),
    "dim_course_categories": ("course_categories", category_dimension),
    "dim_discussions": ("forum_discussions", discussion_dimension),
}


def rebuild_dimensions(
    read_staged: Callable[[str], DataFrame], fact_dates: Iterable[date], marts: Folder
) -> None:
    """Rebuild the four dimensions and the calendar, replacing each table atomically."""
    year_starts = [
        {"day": date(year, 1, 1)} for year in {day.year for day in fact_dates}
    ]
    dimensions = {
        name: build(read_staged(source)) for name, (source, build) in DIMENSIONS.items()
    }
    dimensions["dim_date"] = build_calendar_for_dates(
        create_literal_df(marts.spark, year_starts, "day date")
    )
    jobs = [partial(replace_table, df, marts / name) for name, df in dimensions.items()]
    run_in_parallel(marts.spark, jobs)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, covering all event and charge dates."""
    tables = Tables(spark, data_dir)
    event_dates, charge_dates = (
        staged(tables, name).select(DATE_KEY) for name in EVENT_TABLES
    )
    calendar = build_calendar_for_dates(event_dates.union(charge_dates))
    return replace_table(calendar, create_scratch_folder(spark, "dim_date"))


def dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension from non-deleted accounts, with their last login date."""
    users = staged(Tables(spark, data_dir), "platform_users")
    return replace_table(
        user_dimension(users), create_scratch_folder(spark, "dim_user")
    )


def dim_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the course dimension from listed courses, including hidden ones."""
    courses = staged(Tables(spark, data_dir), "courses")
    return replace_table(
        course_dimension(courses), create_scratch_folder(spark, "dim_course")
    )


def dim_course_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension shared by both fact tables."""
    categories = staged(Tables(spark, data_dir), "course_categories")
    return replace_table(
        category_dimension(categories), create_scratch_folder(spark, "dim_categories")
    )


def dim_discussions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the discussion dimension, with each thread's course, creator and last modification."""
    discussions = staged(Tables(spark, data_dir), "forum_discussions")
    return replace_table(
        discussion_dimension(discussions),
        create_scratch_folder(spark, "dim_discussions"),
    )
