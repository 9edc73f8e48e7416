"""Replay raw history through the incremental loads of the fact tables.

A replay shows what a load strategy would have stored, had it run at UTC midnight on the given days
and once more now. Comparing that with a full rebuild shows how much late-arriving data it misses.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.times import utc_midnight
from coursepulse.plans.warehouse.learning_fact import (
    LearningFact,
    create_scratch_learning_fact,
)
from coursepulse.plans.warehouse.payment_fact import create_scratch_payment_fact
from coursepulse.plans.warehouse.staging import stage_learning_events, staged
from coursepulse.sources.tables import LOAD_RUN, Tables

RUN_DAYS = (date(2025, 5, 1), date(2025, 7, 1))


def _build_run_filters(run_days: Sequence[date]) -> dict[int, Column]:
    """Map each run number to a filter for the raw rows that arrived before that run."""
    arrival_filters = [
        F.col("arrived_at") < utc_midnight(F.lit(day)) for day in sorted(run_days)
    ]
    return dict(enumerate([*arrival_filters, F.lit(True)], start=1))


def replay_learning_fact(tables: Tables, run_days: Sequence[date]) -> LearningFact:
    fact = create_scratch_learning_fact(tables)
    events = tables.read("learning_events")
    for run, arrival_filter in _build_run_filters(run_days).items():
        fact.append_newer(stage_learning_events(events.where(arrival_filter)), run)
    return fact


def fact_learning_incremental(
    spark: SparkSession, data_dir: str, run_days: Sequence[date] = RUN_DAYS
) -> DataFrame:
    """Replay learning fact loads, appending events after the high-water mark on each run."""
    fact_df = replay_learning_fact(Tables(spark, data_dir), run_days).table.read()
    return fact_df.select(LOAD_RUN, *fact_df.drop("event_id", LOAD_RUN).columns)


def fact_payments_incremental(
    spark: SparkSession, data_dir: str, run_days: Sequence[date] = RUN_DAYS
) -> DataFrame:
    """Replay payment fact loads, merging charges created after the high-water mark on each run."""
    tables = Tables(spark, data_dir)
    fact = create_scratch_payment_fact(tables)
    charges = staged(tables, "charge_events")
    for run, arrival_filter in _build_run_filters(run_days).items():
        fact.merge_newer(charges.where(arrival_filter), run)
    value_columns = (
        "date_key",
        "user_id",
        "course_id",
        "category_id",
        "amount",
        "created_at",
    )
    return fact.table.read().select(
        "payment_id", F.col("last_run").alias(LOAD_RUN), *value_columns
    )


def fact_payments_upsert(
    spark: SparkSession, data_dir: str, run_days: Sequence[date] = RUN_DAYS
) -> DataFrame:
    """Replay payment fact loads, upserting all new arrivals, including late or corrected ones."""
    tables = Tables(spark, data_dir)
    fact = create_scratch_payment_fact(tables)
    charges = staged(tables, "charge_events")
    for run, arrival_filter in _build_run_filters(run_days).items():
        fact.upsert(charges.where(arrival_filter), run)
        charges = charges.where(~arrival_filter)
    value_columns = (
        "date_key",
        "user_id",
        "course_id",
        "amount",
        "amount_refunded",
        "created_at",
    )
    return fact.table.read().select(
        "payment_id", "first_run", "last_run", *value_columns
    )
