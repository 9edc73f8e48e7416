"""Approximate reports built from mergeable, bounded-size sketches."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.domain import DISCUSSION_VIEW
from coursepulse.functions.labels import month_label
from coursepulse.functions.times import utc_date
from coursepulse.plans.activity import course_views, has_event_name
from coursepulse.sources.folders import create_scratch_folder
from coursepulse.sources.tables import Tables, write_new_table

# HyperLogLog with 2^14 registers: at most 16 KB, and a standard error of 0.8%.
SKETCH_BITS = 14

_MERGE_GROUPS = 1024


def build_daily_viewer_sketches(events: DataFrame) -> DataFrame:
    """Build one HLL sketch of viewers per course and day; new days can simply be appended."""
    views = course_views(events).select(
        "course_id", utc_date("viewed_at").alias("day"), "user_id"
    )
    return views.groupBy("course_id", "day").agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch")
    )


def estimate_monthly_viewers(sketches: DataFrame) -> DataFrame:
    return sketches.groupBy("course_id", month_label("day").alias("year_month")).agg(
        F.count("*").alias("active_days"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("viewers"),
    )


def approx_course_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily viewer sketches and merge them to estimate monthly unique viewers per course."""
    sketches = build_daily_viewer_sketches(
        Tables(spark, data_dir).read("learning_events")
    )
    return estimate_monthly_viewers(
        write_new_table(sketches, create_scratch_folder(spark, "viewer_sketches"))
    )


def approx_hot_discussions(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the discussions with at least `min_share` of all forum views, in one pass.

    A frequent-items sketch with m counters has an error of at most 3.5/m of the total views. It is
    sized for an error of `min_share` / 4, so a threshold of 0.75 * `min_share` keeps every heavy
    hitter and no discussion below `min_share` / 2.
    """
    events = Tables(spark, data_dir).read("learning_events")
    views = events.where(has_event_name(DISCUSSION_VIEW)).where("objectid is not null")
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(14 / min_share)
    # Merge the per-partition sketches in two stages so that no single task receives them all.
    partial_sketches = views.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.expr(f"approx_top_k_accumulate(objectid, {num_counters}) as sketch"),
        F.count("*").alias("views"),
    )
    combine_expr = f"approx_top_k_combine(sketch, {num_counters})"
    # Group by a constant so that empty input yields no row; Spark cannot combine zero sketches.
    summary = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_estimate({combine_expr}, {top_k}) as frequent"),
        F.sum("views").alias("total_views"),
    )
    estimates = summary.select(F.inline("frequent"), "total_views")
    return estimates.toDF("discussion_id", "views", "total_views").where(
        F.col("views") >= 0.75 * min_share * F.col("total_views")
    )
