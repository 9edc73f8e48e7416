"""Rankings and audience segments for the last 24 hours."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.domain import COURSE_VIEW
from coursepulse.functions.labels import ranking_label
from coursepulse.functions.numbers import whole_number
from coursepulse.operators.groups import with_rank
from coursepulse.plans.activity import course_views, discussion_views, has_event_name
from coursepulse.plans.lookups import (
    read_course_names,
    read_discussion_titles,
    select_rankable_items,
)
from coursepulse.plans.payments import course_purchases
from coursepulse.plans.warehouse.marts import read_last_24_hours
from coursepulse.sources.tables import Tables


def score_items(interactions: DataFrame, item_names: DataFrame, unit: str) -> DataFrame:
    """Return `item_id`, `name`, `score` and `label` per rankable item from (user, item, time) rows.

    Interactions are deduplicated by user, item and second, so redelivered events do not inflate
    a score.
    """
    scores = (
        interactions.toDF("user", "item_id", "time")
        .groupBy("item_id")
        .agg(F.count_distinct("user", F.unix_seconds("time")).alias("score"))
    )
    scored_items = scores.join(select_rankable_items(item_names), "item_id")
    return scored_items.withColumn("label", ranking_label("name", "score", unit))


def _rank_by_views(views: DataFrame, item_names: DataFrame) -> DataFrame:
    ranking = with_rank(score_items(views, item_names, "views"), "score")
    return ranking.selectExpr(
        f"item_id as {item_names.columns[0]}", "score as views", "label", "place"
    )


def top_courses_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the listed courses by their views in the last 24 hours; ties share a rank."""
    tables = Tables(spark, data_dir)
    (recent_events,) = read_last_24_hours(tables, "learning_events")
    return _rank_by_views(course_views(recent_events), read_course_names(tables))


def top_discussions_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the discussions by their views in the last 24 hours; ties share a rank."""
    tables = Tables(spark, data_dir)
    (recent_events,) = read_last_24_hours(tables, "learning_events")
    return _rank_by_views(
        discussion_views(recent_events), read_discussion_titles(tables)
    )


def top_purchased_courses_24h(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the most purchased courses in the last 24 hours, breaking ties by name, then id."""
    tables = Tables(spark, data_dir)
    (recent_charges,) = read_last_24_hours(tables, "charge_events")
    purchases = course_purchases(recent_charges, tables.read("enrol_methods"))
    interactions = purchases.select("metadata_userid", "course_id", "created")
    order_by = (F.desc("score"), "name", "item_id")
    top_courses = (
        score_items(interactions, read_course_names(tables), "purchases")
        .orderBy(*order_by)
        .limit(top_n)
    )
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return top_courses.select(rank, "item_id", "score", "label").toDF(
        "place", "course_id", "purchases", "label"
    )


def viewers_and_buyers_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users from the last 24 hours into 'viewer_only', 'buyer_only' and 'both'."""
    events, charges = read_last_24_hours(
        Tables(spark, data_dir), "learning_events", "charge_events"
    )
    viewers = events.where(has_event_name(COURSE_VIEW)).select("userid", F.lit(False))
    buyers = charges.where("paid").select(whole_number("metadata_userid"), F.lit(True))
    interactions = viewers.union(buyers).toDF("user_id", "bought")
    audience = (
        F.when(F.bool_and("bought"), "buyer_only")
        .when(F.bool_or("bought"), "both")
        .otherwise("viewer_only")
    )
    return (
        interactions.where("user_id is not null")
        .groupBy("user_id")
        .agg(audience.alias("audience"))
    )
