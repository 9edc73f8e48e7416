"""Learning activity and spending by institution, read from the persisted star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.labels import or_unknown, quarter_label
from coursepulse.operators.joins import with_lookup
from coursepulse.plans.warehouse.marts import Marts
from coursepulse.sources.folders import create_scratch_folder
from coursepulse.sources.tables import Tables

_GROUP_KEYS = ["institution", "year_quarter"]
_SUM_COLUMNS = ["events", "weekend_events", "payments", "usd_revenue"]
_DISTINCT_COUNT_EXPRS = {
    "learners": "if(events > 0, user_id, null)",
    "courses": "if(is_listed, course_id, null)",
    "categories": "if(is_listed, category_id, null)",
    "discussions": "if(is_known, discussion_id, null)",
    "buyers": "if(payments > 0, user_id, null)",
}


def build_institution_report(marts: Marts) -> DataFrame:
    """Aggregate activity and payments by quarter and each user's current institution.

    Facts are pre-aggregated by user, quarter and item before joining the dimensions that can grow.
    """
    learning = marts.learning.read().selectExpr(
        "date_key",
        "user_id",
        "course_id",
        "category_id",
        "discussion_id",
        "1L as events",
    )
    payments = marts.payments.read().selectExpr(
        "date_key",
        "user_id",
        "1L as payments",
        "if(lower(currency) = 'usd', amount, 0) as usd_revenue",
    )
    dates = marts.dimension("dim_date").select(
        "date_key",
        quarter_label("date_key").alias("year_quarter"),
        "is_weekday_or_weekend",
    )
    users = marts.dimension("dim_user").select(
        "user_id", or_unknown(F.trim("institution")).alias("institution")
    )
    courses = marts.dimension("dim_course").selectExpr("course_id", "true as is_listed")
    discussions = marts.dimension("dim_discussions").selectExpr(
        "discussion_id", "true as is_known"
    )
    activity = (
        learning.unionByName(payments, allowMissingColumns=True)
        .join(dates, "date_key")
        .withColumn(
            "weekend_events", F.expr("if(is_weekday_or_weekend = 'Weekend', events, 0)")
        )
        .groupBy("year_quarter", "user_id", "course_id", "category_id", "discussion_id")
        .agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])
        .join(users, "user_id")
        .transform(with_lookup, courses, "course_id")
        .transform(with_lookup, discussions, "discussion_id")
    )
    totals = activity.groupBy(*_GROUP_KEYS).agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _SUM_COLUMNS],
        *[
            F.count_distinct(F.expr(expr)).alias(name)
            for name, expr in _DISTINCT_COUNT_EXPRS.items()
        ],
    )
    learning_columns = (
        "events",
        "learners",
        "weekend_events",
        "courses",
        "categories",
        "discussions",
    )
    return totals.select(
        *_GROUP_KEYS, *learning_columns, "payments", "buyers", "usd_revenue"
    )


def institution_report_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and use it to report learning activity and spending per institution."""
    marts = Marts(create_scratch_folder(spark, "marts"))
    marts.rebuild(Tables(spark, data_dir))
    return build_institution_report(marts)
