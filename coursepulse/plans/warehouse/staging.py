"""Staging layer: raw tables projected to the columns that the marts need."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.times import from_epoch, utc_date
from coursepulse.plans.payments import flatten_charges
from coursepulse.schemas import PLATFORM_TABLES, TABLES
from coursepulse.session import run_in_parallel
from coursepulse.sources.dated import DATE_KEY, DatePartitionedTable
from coursepulse.sources.folders import Folder, create_scratch_folder
from coursepulse.sources.partitions import resolve_published_folder, replace_table
from coursepulse.sources.tables import LOAD_RUN, Tables, create_empty_df

# Platform table epoch columns to convert to timestamps. Enrolment dates are not converted.
_EPOCH_COLUMNS = {
    "startdate",
    "enddate",
    "firstaccess",
    "lastlogin",
    "timecreated",
    "timemodified",
}


def stage_learning_events(events: DataFrame, *also: str) -> DataFrame:
    columns = (
        "eventname",
        "objecttable",
        "objectid",
        "userid",
        "courseid",
        "timecreated",
        *also,
    )
    return events.select(*columns).withColumn(DATE_KEY, utc_date("timecreated"))


def stage_charge_events(charge_events: DataFrame, *also: str) -> DataFrame:
    return flatten_charges(charge_events, *also).withColumn(
        DATE_KEY, utc_date("created")
    )


def stage_platform_table(rows: DataFrame) -> DataFrame:
    """Convert epoch columns to timestamps. The read schemas already exclude sensitive columns."""
    epoch_columns = _EPOCH_COLUMNS.intersection(rows.columns)
    return rows.withColumns({name: from_epoch(F.col(name)) for name in epoch_columns})


_EVENT_TRANSFORMS = {
    "learning_events": stage_learning_events,
    "charge_events": stage_charge_events,
}
EVENT_TABLES = tuple(_EVENT_TRANSFORMS)
STAGED_TABLES = (*EVENT_TABLES, *PLATFORM_TABLES)


def staged(raw: Tables, name: str) -> DataFrame:
    """Apply a raw table's staging transform without writing the result."""
    return _EVENT_TRANSFORMS.get(name, stage_platform_table)(raw.read(name))


@dataclass(frozen=True)
class Staging:
    """Manages the staging tables under one folder. Event tables are partitioned by event date."""

    raw: Tables
    folder: Folder

    def rebuild(self, name: str) -> None:
        """Fully overwrite a staging table."""
        if name not in EVENT_TABLES:
            replace_table(staged(self.raw, name), self.folder / name)
            return
        table = self.events(name)
        last_raw_load = self.raw.last_load(name)
        table.overwrite(self._loads(name, F.col(LOAD_RUN) <= last_raw_load))
        table.note_load(last_raw_load)

    def refresh(self, name: str) -> None:
        """Refresh a table, incrementally where possible, with the same result as a rebuild.

        Raw events are append-only, so an event table in a consistent state only needs new loads.
        """
        if name not in EVENT_TABLES or not _matches_recorded_loads(
            table := self.events(name)
        ):
            self.rebuild(name)
            return
        last_staged_load = table.last_load()
        last_raw_load = self.raw.last_load(name)
        if last_staged_load < last_raw_load:
            table.append(
                self._loads(
                    name, F.col(LOAD_RUN).between(last_staged_load + 1, last_raw_load)
                )
            )
            table.note_load(last_raw_load)

    def refresh_all(self, full_refresh: bool = False) -> None:
        job = self.rebuild if full_refresh else self.refresh
        run_in_parallel(self.raw.spark, [partial(job, name) for name in STAGED_TABLES])

    def events(self, name: str) -> DatePartitionedTable:
        """Return an event staging table, where each row has the `load_run` that ingested it."""
        empty_raw_df = create_empty_df(
            self.raw.spark, f"{TABLES[name]}, {LOAD_RUN} int"
        )
        schema = _EVENT_TRANSFORMS[name](empty_raw_df, LOAD_RUN).schema
        return DatePartitionedTable(self.folder / name, schema.toDDL())

    def read(self, name: str) -> DataFrame:
        if name in EVENT_TABLES:
            return self.events(name).read().drop(LOAD_RUN)
        schema = stage_platform_table(
            create_empty_df(self.raw.spark, TABLES[name])
        ).schema
        published_folder = resolve_published_folder(self.folder / name)
        return self.raw.spark.read.schema(schema).parquet(published_folder.literal)

    def _loads(self, name: str, load_filter: Column) -> DataFrame:
        return _EVENT_TRANSFORMS[name](
            self.raw.read_by_load(name).where(load_filter), LOAD_RUN
        )


def _matches_recorded_loads(table: DatePartitionedTable) -> bool:
    """Check that the table contains only recorded loads. Most failed appends write no rows."""
    last_staged_load = table.last_load()
    if last_staged_load is None:
        return False
    if not table.changed_after_last_load():
        return True
    return table.read().where(F.col(LOAD_RUN) > last_staged_load).isEmpty()


def _rebuild_staging_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    staging = Staging(Tables(spark, data_dir), create_scratch_folder(spark, "staging"))
    staging.rebuild(name)
    return staging.read(name)


def stg_learning_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the learning staging table: six columns per event, partitioned by event date."""
    return _rebuild_staging_table(spark, data_dir, "learning_events").drop(DATE_KEY)


def stg_charge_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the payment staging table: 24 flat columns per charge, partitioned by event date."""
    return _rebuild_staging_table(spark, data_dir, "charge_events").drop(
        DATE_KEY, "arrived_at"
    )


def stg_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the user staging table, excluding credentials and addresses."""
    return _rebuild_staging_table(spark, data_dir, "platform_users")


def stg_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the course staging table, including all course formats."""
    return _rebuild_staging_table(spark, data_dir, "courses")


def stg_course_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the category staging table."""
    return _rebuild_staging_table(spark, data_dir, "course_categories")


def stg_enrol_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the staging table that maps paid items to courses, excluding passwords."""
    return _rebuild_staging_table(spark, data_dir, "enrol_methods")


def stg_forum_discussions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the discussion staging table."""
    return _rebuild_staging_table(spark, data_dir, "forum_discussions")
