"""Referential integrity checks between the learning fact table and its dimensions."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.domain import DISCUSSION_TABLE
from coursepulse.functions.times import DAY, period
from coursepulse.plans.lookups import filter_listed_courses, exclude_deleted_users
from coursepulse.plans.warehouse.dimensions import build_calendar
from coursepulse.sources.tables import Tables


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphaned foreign keys per dimension. Dashboards would drop these events.

    All four keys are extracted in a single scan and aggregated before the join to the dimensions.
    """
    tables = Tables(spark, data_dir)
    dimension_ids = {
        "user": exclude_deleted_users(tables.read("platform_users")).select("id"),
        "course": filter_listed_courses(tables.read("courses")).select("id"),
        "discussion": tables.read("forum_discussions").select("id"),
        "date": build_calendar(spark).select(F.unix_date("date_key").cast("bigint")),
    }
    # Course id 0 means the event has no course (e.g. a login).
    checks = {
        "user": (F.lit(True), F.col("userid")),
        "course": (~F.col("courseid").eqNullSafe(0), F.col("courseid")),
        "discussion": (F.col("objecttable") == DISCUSSION_TABLE, F.col("objectid")),
        "date": (F.lit(True), period("timecreated", DAY)),
    }
    foreign_keys = [
        F.when(condition, F.struct(F.lit(name).alias("dimension"), key.alias("key")))
        for name, (condition, key) in checks.items()
    ]
    key_counts = (
        tables.read("learning_events")
        .select(F.inline(F.array(*foreign_keys)))
        .where("dimension is not null")
        .groupBy("dimension", "key")
        .count()
    )
    tagged_ids = [
        ids.select(F.lit(name), "*", F.lit(True)) for name, ids in dimension_ids.items()
    ]
    known_keys = reduce(DataFrame.union, tagged_ids).toDF("dimension", "key", "known")
    is_orphan = F.col("key").isNotNull() & F.col("known").isNull()
    findings = (
        key_counts.join(known_keys, ["dimension", "key"], "left")
        .groupBy("dimension")
        .agg(
            F.sum("count").alias("checked"),
            F.sum(F.when(F.col("key").isNull(), F.col("count"))).alias("null_keys"),
            F.sum(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )
    dimensions = spark.tvf.explode(F.lit(list(checks))).toDF("dimension")
    return dimensions.join(findings, "dimension", "left").fillna(0)
