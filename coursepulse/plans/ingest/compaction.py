"""Compaction of append-only raw tables, removing duplicates from redeliveries or repeated loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.times import utc_date
from coursepulse.sources.dated import DATE_KEY, DatePartitionedTable
from coursepulse.sources.folders import Folder, create_scratch_folder
from coursepulse.sources.tables import Tables


def compact(events: DataFrame, time_col: str, target: Folder) -> DataFrame:
    """Deduplicate on all columns except `arrived_at` and write a table partitioned by event date.

    Each row keeps the earliest arrival time and the number of `copies`. Returns the new table.
    """
    if target.exists():
        raise FileExistsError(target.path)
    dedup_cols = [name for name in events.columns if name != "arrived_at"]
    deduplicated = (
        events.groupBy(*dedup_cols)
        .agg(F.min("arrived_at").alias("arrived_at"), F.count("*").alias("copies"))
        .withColumn(DATE_KEY, utc_date(time_col))
    )
    table = DatePartitionedTable(
        target, deduplicated.schema.toNullable().toDDL(), cluster_by=[time_col]
    )
    table.overwrite(deduplicated)
    return table.read()


def compact_raw_learning_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw learning table into a new table with a few large files per date."""
    events = Tables(spark, data_dir).read("learning_events")
    compacted = compact(
        events, "timecreated", create_scratch_folder(spark, "compacted")
    )
    return compacted.select(
        "eventname",
        "userid",
        "courseid",
        "objectid",
        "timecreated",
        "arrived_at",
        "copies",
    )
