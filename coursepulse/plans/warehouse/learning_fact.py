"""Learning fact table: one row per learning event, with foreign keys to its dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.domain import DISCUSSION_TABLE
from coursepulse.operators.groups import repeat_rows
from coursepulse.operators.joins import with_lookup
from coursepulse.plans.lookups import get_valid_course_categories
from coursepulse.plans.warehouse.staging import staged
from coursepulse.sources.dated import (
    DATE_KEY,
    DatePartitionedTable,
    collect_distinct_dates,
    later_than,
    on_dates,
)
from coursepulse.sources.folders import Folder, create_scratch_folder
from coursepulse.sources.tables import LOAD_RUN, Tables

SCHEMA = """
    event_id string, date_key date, user_id bigint, course_id bigint, discussion_id bigint,
    category_id bigint, eventname string, created_at timestamp, load_run int
"""

# Source events have no unique ID, so they can only be matched on their content.
_CONTENT_COLUMNS = (
    DATE_KEY,
    "user_id",
    "course_id",
    "discussion_id",
    "eventname",
    "created_at",
)


def learning_table(folder: Folder) -> DatePartitionedTable:
    return DatePartitionedTable(
        folder, SCHEMA, ("eventname", "user_id", "course_id"), "event_id"
    )


class LearningFact:
    """Loads the fact table from staged events. Each row records its `run` as `load_run`."""

    def __init__(self, folder: Folder, courses: DataFrame, categories: DataFrame):
        self.table = learning_table(folder)
        self._categories = get_valid_course_categories(courses, categories)

    def rebuild(self, events: DataFrame, run: int = 1) -> None:
        self.table.overwrite(self._fact_rows(_select_content_columns(events), run))

    def append(self, events: DataFrame, run: int) -> None:
        """Append events that are known to be new."""
        self.table.append(self._fact_rows(_select_content_columns(events), run))

    def append_newer(self, events: DataFrame, run: int) -> None:
        """Append events after the high-water mark. Cheap, but misses late-arriving events."""
        high_water_mark = self.table.high_water_mark("created_at")
        if high_water_mark is None:
            self.rebuild(events, run)
        else:
            self.append(events.where(later_than("timecreated", high_water_mark)), run)

    def add_missing(self, events: DataFrame, run: int) -> None:
        """Backfill events missing from the fact table, preserving duplicate counts.

        `events` must contain every event ever loaded. A date partition is then complete if its
        row counts match, so only the remaining partitions are compared row by row.
        """
        if not self.table.folder.exists():
            self.rebuild(events, run)
            return
        source_df = _select_content_columns(events)
        target_df = self.table.read()
        incomplete_dates = collect_distinct_dates(
            _count_missing_rows(source_df, target_df, [DATE_KEY])
        )
        if incomplete_dates:
            missing_counts = _count_missing_rows(
                source_df, target_df, _CONTENT_COLUMNS
            ).where(on_dates(incomplete_dates))
            missing_df = repeat_rows(missing_counts, "missing", "_copy").select(
                *_CONTENT_COLUMNS
            )
            self.table.append(self._fact_rows(missing_df, run))

    def restate(self) -> None:
        """Recompute each row's category and overwrite the date partitions that changed."""
        target_df = self.table.read_for_update()
        previous_df = target_df.withColumnRenamed("category_id", "old_category")
        restated_df = with_lookup(previous_df, self._categories, "course_id")
        distinct_keys_df = previous_df.select(
            DATE_KEY, "course_id", "old_category"
        ).distinct()
        comparison_df = distinct_keys_df.join(self._categories, "course_id", "left")
        changed_dates = collect_distinct_dates(
            comparison_df.where("not category_id <=> old_category")
        )
        self.table.replace_dates(restated_df.select(target_df.columns), changed_dates)

    def _fact_rows(self, content_df: DataFrame, run: int) -> DataFrame:
        return with_lookup(content_df, self._categories, "course_id").withColumn(
            LOAD_RUN, F.lit(run)
        )


def _select_content_columns(events: DataFrame) -> DataFrame:
    discussion_id = F.when(F.col("objecttable") == DISCUSSION_TABLE, F.col("objectid"))
    content_df = events.select(
        DATE_KEY, "userid", "courseid", discussion_id, "eventname", "timecreated"
    )
    return content_df.toDF(*_CONTENT_COLUMNS)


def _count_missing_rows(
    source_df: DataFrame, target_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Return groups with fewer target rows than source rows, with the difference as `missing`."""
    signed_df = source_df.select(*by, F.lit(1).alias("sign")).union(
        target_df.select(*by, F.lit(-1))
    )
    return (
        signed_df.groupBy(*by).agg(F.sum("sign").alias("missing")).where("missing > 0")
    )


def create_scratch_learning_fact(tables: Tables) -> LearningFact:
    folder = create_scratch_folder(tables.spark, "fact_learning_events")
    return LearningFact(
        folder, tables.read("courses"), tables.read("course_categories")
    )


def fact_learning_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the learning fact table with date, user, course, discussion and category keys."""
    tables = Tables(spark, data_dir)
    fact = create_scratch_learning_fact(tables)
    fact.rebuild(staged(tables, "learning_events"))
    return fact.table.read().drop("load_run")
