"""The persisted star schema, and helpers that read a lake's processed tables for reports."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.times import DAY, add_seconds
from coursepulse.operators.recency import lookback_cutoff
from coursepulse.plans.payments import flatten_charges, extract_payments, with_course
from coursepulse.plans.warehouse.dimensions import rebuild_dimensions
from coursepulse.plans.warehouse.learning_fact import LearningFact, learning_table
from coursepulse.plans.warehouse.payment_fact import PaymentFact, payment_table
from coursepulse.plans.warehouse.staging import Staging, staged
from coursepulse.schemas import EVENT_TIME_COLUMNS
from coursepulse.session import run_in_parallel
from coursepulse.sources.database import Database
from coursepulse.sources.dated import DatePartitionedTable, later_than
from coursepulse.sources.folders import Folder
from coursepulse.sources.lake import find_lake
from coursepulse.sources.partitions import resolve_published_folder
from coursepulse.sources.tables import Tables


@dataclass(frozen=True)
class Marts:
    """Both fact tables, the four dimensions and the calendar, stored under one folder."""

    folder: Folder

    @property
    def learning(self) -> DatePartitionedTable:
        return learning_table(self.folder / "fact_learning_events")

    @property
    def payments(self) -> DatePartitionedTable:
        return payment_table(self.folder / "fact_payments")

    def dimension(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet(
            resolve_published_folder(self.folder / name).literal
        )

    def facts(self, catalogue: Database) -> tuple[LearningFact, PaymentFact]:
        """Return both fact table writers, using `catalogue` for course and category lookups."""
        courses = catalogue.read("courses")
        return (
            LearningFact(
                self.learning.folder, courses, catalogue.read("course_categories")
            ),
            PaymentFact(self.payments.folder, catalogue.read("enrol_methods"), courses),
        )

    def rebuild_facts(self, raw: Tables) -> None:
        """Rebuild both fact tables directly from raw tables, without writing staging tables."""
        jobs = [
            partial(fact.rebuild, staged(raw, name))
            for fact, name in zip(self.facts(raw), ("learning_events", "charge_events"))
        ]
        run_in_parallel(raw.spark, jobs)

    def rebuild(self, raw: Tables) -> None:
        """Rebuild the whole star schema from raw tables, without writing staging tables."""
        self.rebuild_facts(raw)
        dates = self.learning.dates() + self.payments.dates()
        rebuild_dimensions(partial(staged, raw), dates, self.folder)


def read_payments(raw: Tables, *extra_columns: str) -> DataFrame:
    """Read payments from the lake's fact table if current, else extract them from raw charges."""
    lake = find_lake(raw)
    fact = lake and Marts(lake.marts).payments
    if fact and fact.last_load() == raw.last_load("charge_events"):
        base_columns = (
            "payment_id",
            "arrived_at",
            "amount",
            "created_at",
            "user_id",
            "enrol_id",
        )
        return fact.read().select(*base_columns, *extra_columns)
    return extract_payments(flatten_charges(raw.read("charge_events")), *extra_columns)


def read_course_payments(raw: Tables) -> DataFrame:
    """Return payments with a non-null `user_id` and `course_id`."""
    payments = with_course(read_payments(raw), raw.read("enrol_methods"))
    return payments.where("user_id is not null and course_id is not null")


def read_last_24_hours(raw: Tables, *names: str) -> list[DataFrame]:
    """Return staged events less than 24 hours older than the latest across the given tables.

    If the lake's staging tables are up to date, only the last two date partitions are read.
    """
    lake = find_lake(raw)
    staging_tables = (
        {name: Staging(raw, lake.staging).events(name) for name in names}
        if lake
        else {}
    )
    if staging_tables and all(
        table.last_load() == raw.last_load(name)
        for name, table in staging_tables.items()
    ):
        high_water_marks = [
            table.high_water_mark(EVENT_TIME_COLUMNS[name])
            for name, table in staging_tables.items()
        ]
        cutoff = add_seconds(
            _max_timestamp([ts for ts in high_water_marks if ts is not None]), -DAY
        )
        return [
            staging_tables[name]
            .read()
            .where(later_than(EVENT_TIME_COLUMNS[name], cutoff))
            for name in names
        ]
    cutoff = _max_timestamp(
        [
            lookback_cutoff(raw.read(name), EVENT_TIME_COLUMNS[name], DAY)
            for name in names
        ]
    )
    return [
        staged(raw, name).where(F.col(EVENT_TIME_COLUMNS[name]) > cutoff)
        for name in names
    ]


def _max_timestamp(timestamps: list[Column]) -> Column:
    if len(timestamps) > 1:
        return F.greatest(*timestamps)
    return timestamps[0] if timestamps else F.lit(None).cast("timestamp")
