"""Learning activity and sales reports by course category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.labels import quarter_label
from coursepulse.functions.times import utc_start_of
from coursepulse.operators.graphs import find_ancestors
from coursepulse.operators.groups import top_per_group
from coursepulse.plans.activity import course_views
from coursepulse.plans.lookups import get_valid_course_categories, filter_listed_courses
from coursepulse.plans.payments import with_course
from coursepulse.plans.warehouse.marts import read_payments
from coursepulse.sources.tables import Tables

# Sentinel id for rows whose course or category is null or unknown.
NO_CATEGORY = -1


def top_courses_per_category(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the top listed courses by learner count per category and quarter; views break ties."""
    tables = Tables(spark, data_dir)
    course_stats = (
        course_views(tables.read("learning_events"))
        .groupBy(
            utc_start_of("quarter", "viewed_at").alias("quarter"),
            "course_id",
            "user_id",
        )
        .agg(F.count_distinct(F.unix_seconds("viewed_at")).alias("views"))
        .groupBy("quarter", "course_id")
        .agg(F.count("*").alias("learners"), F.sum("views").alias("views"))
    )
    courses = (
        filter_listed_courses(tables.read("courses"))
        .selectExpr(
            "id as course_id", "category as category_id", "fullname as course_name"
        )
        .join(
            tables.read("course_categories").selectExpr("id as category_id"),
            "category_id",
        )
    )
    top_courses = top_per_group(
        course_stats.join(courses, "course_id"),
        ["quarter", "category_id"],
        [F.desc("learners"), F.desc("views"), "course_id"],
        top_n,
    )
    return top_courses.withColumn("year_quarter", quarter_label("quarter")).select(
        "year_quarter",
        "category_id",
        "place",
        "course_id",
        "course_name",
        "learners",
        "views",
    )


def quarterly_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate learning activity and sales by category and quarter."""
    tables = Tables(spark, data_dir)
    categories = tables.read("course_categories")
    learning = tables.read("learning_events").selectExpr(
        "timecreated", "courseid", "userid", "false", "0L"
    )
    sales = with_course(
        read_payments(tables, "currency"), tables.read("enrol_methods")
    ).selectExpr(
        "created_at",
        "course_id",
        "user_id",
        "true",
        "if(lower(currency) = 'usd', amount, 0)",
    )
    activity = learning.union(sales).toDF(
        "time", "course_id", "user_id", "is_sale", "usd"
    )
    user_totals = (
        activity.where("time is not null")
        .join(
            get_valid_course_categories(tables.read("courses"), categories),
            "course_id",
            "left",
        )
        .fillna({"category_id": NO_CATEGORY, "usd": 0})
        .groupBy(
            utc_start_of("quarter", "time").alias("quarter"), "category_id", "user_id"
        )
        .agg(
            F.count_if(~F.col("is_sale")).alias("events"),
            F.count_if("is_sale").alias("payments"),
            F.sum("usd").alias("usd"),
        )
    )
    totals = user_totals.groupBy("quarter", "category_id").agg(
        F.sum("events").alias("events"),
        F.count(F.when(F.col("events") > 0, F.col("user_id"))).alias("learners"),
        F.sum("payments").alias("payments"),
        F.count(F.when(F.col("payments") > 0, F.col("user_id"))).alias("buyers"),
        F.sum("usd").alias("usd_revenue"),
    )
    category_names = categories.where(F.col("id") != NO_CATEGORY).selectExpr(
        "id as category_id", "name as category_name"
    )
    return totals.join(category_names, "category_id", "left").select(
        quarter_label("quarter").alias("year_quarter"),
        "category_id",
        "category_name",
        *totals.columns[2:],
    )


def category_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's root, depth, and subtree totals of courses, events and learners.

    The hierarchy is built from parent links only. Categories that lead into a cycle have no root.
    """
    tables = Tables(spark, data_dir)
    edges = tables.read("course_categories").selectExpr("id as node", "parent")
    ancestors = find_ancestors(edges)
    roots = edges.join(edges.selectExpr("node as parent"), "parent", "anti")
    tree_positions = ancestors.join(
        roots.selectExpr("node as ancestor"), "ancestor"
    ).selectExpr(
        "node as category_id", "ancestor as root_id", "distance + 1 as tree_depth"
    )
    subtrees = ancestors.selectExpr("node as category", "ancestor as category_id")
    courses = tables.read("courses").selectExpr("id as courseid", "category")
    subtree_counts = (
        subtrees.join(courses.groupBy("category").count(), "category", "left")
        .groupBy("category_id")
        .agg(F.count("*").alias("categories"), F.sum("count").alias("courses"))
    )
    usage = (
        tables.read("learning_events")
        .join(courses, "courseid")
        .groupBy("category", "userid")
        .count()
        .join(subtrees, "category")
        .groupBy("category_id")
        .agg(
            F.sum("count").alias("events"), F.count_distinct("userid").alias("learners")
        )
    )
    return (
        tree_positions.join(subtree_counts, "category_id", "right")
        .join(usage, "category_id", "left")
        .fillna(0, ["courses", "events", "learners"])
    )
