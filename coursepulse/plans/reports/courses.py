"""Course and discussion engagement reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.domain import COURSE_VIEW, DISCUSSION_VIEW
from coursepulse.functions.labels import month_label
from coursepulse.functions.times import utc_start_of
from coursepulse.operators.groups import with_group_aggregates
from coursepulse.operators.ordered import sliced_by_range, with_running_sums
from coursepulse.plans.activity import discussion_views, has_event_name
from coursepulse.plans.lookups import filter_listed_courses
from coursepulse.sources.tables import Tables


def course_engagement_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly views, learners, new learners and change in learners per listed course."""
    tables = Tables(spark, data_dir)
    learner_months = (
        tables.read("learning_events")
        .where("timecreated is not null")
        .groupBy(
            F.col("courseid").alias("course_id"),
            "userid",
            utc_start_of("month", "timecreated").alias("month"),
        )
        .agg(
            F.count_if(has_event_name(COURSE_VIEW)).alias("course_views"),
            F.count_if(has_event_name(DISCUSSION_VIEW)).alias("discussion_views"),
        )
        .withColumn(
            "first_month",
            F.min("month").over(Window.partitionBy("course_id", "userid")),
        )
    )
    is_new = F.col("userid").isNotNull() & (F.col("month") == F.col("first_month"))
    monthly_stats = learner_months.groupBy("course_id", "month").agg(
        F.sum("course_views").alias("course_views"),
        F.sum("discussion_views").alias("discussion_views"),
        F.count("userid").alias("learners"),
        F.count_if(is_new).alias("new_learners"),
    )
    course_window = Window.partitionBy("course_id").orderBy("month")
    is_consecutive = F.lag("month").over(course_window) == F.add_months("month", -1)
    previous_learners = F.when(
        is_consecutive, F.lag("learners").over(course_window)
    ).otherwise(0)
    courses = filter_listed_courses(tables.read("courses")).selectExpr(
        "id as course_id", "category"
    )
    category_names = tables.read("course_categories").selectExpr(
        "id as category", "name as category_name"
    )
    return (
        monthly_stats.withColumn(
            "learner_change", F.col("learners") - previous_learners
        )
        .join(courses.join(category_names, "category", "left"), "course_id")
        .select(
            "course_id",
            month_label("month").alias("year_month"),
            "category_name",
            "course_views",
            "discussion_views",
            "learners",
            "new_learners",
            "learner_change",
        )
    )


def discussion_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discussion's views, non-creator readers and share of views within its course."""
    tables = Tables(spark, data_dir)
    discussions = tables.read("forum_discussions").selectExpr(
        "id as discussion_id", "course as course_id", "userid as creator"
    )
    viewers = (
        discussion_views(tables.read("learning_events"))
        .distinct()
        .groupBy("discussion_id", "user_id")
        .agg(F.count("*").alias("views"), F.max("viewed_at").alias("last_viewed_at"))
    )
    # Add a zero-view row per discussion so unread discussions still appear in the report.
    zero_view_rows = discussions.withColumn("views", F.lit(0))
    is_reader = F.col("user_id").isNotNull() & ~F.col("user_id").eqNullSafe(
        F.col("creator")
    )
    discussion_stats = (
        viewers.join(discussions, "discussion_id")
        .unionByName(zero_view_rows, allowMissingColumns=True)
        .groupBy("discussion_id", "course_id")
        .agg(
            F.sum("views").alias("views"),
            F.count_if(is_reader).alias("readers"),
            F.max("last_viewed_at").alias("last_viewed_at"),
        )
    )
    return with_group_aggregates(
        discussion_stats, ["course_id"], in_course=F.sum("views")
    ).select(
        *discussion_stats.columns,
        F.try_divide("views", "in_course").alias("course_share")
    )


def view_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate course and discussion views by item and second, numbering each kind in order."""
    is_course = has_event_name(COURSE_VIEW)
    entries = (
        Tables(spark, data_dir)
        .read("learning_events")
        .where(has_event_name(COURSE_VIEW, DISCUSSION_VIEW))
        .select(
            F.when(is_course, "course").otherwise("discussion").alias("kind"),
            F.when(is_course, F.col("courseid"))
            .otherwise(F.col("objectid"))
            .alias("item_id"),
            F.unix_seconds("timecreated").alias("viewed_s"),
        )
        .where("item_id is not null and viewed_s is not null")
        .distinct()
        .withColumn("member", F.concat_ws(":", "item_id", "viewed_s"))
    )
    sliced = sliced_by_range(entries, ["kind", "viewed_s", "member"])
    numbered = with_running_sums(sliced, ["kind"], ["viewed_s", "member"], seq=F.lit(1))
    return numbered.select(*entries.columns, "seq")
