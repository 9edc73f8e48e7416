"""Daily batch load of unconsumed topic records and the platform database into the star schema."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.plans.ingest.landing import Landing, create_scratch_lander
from coursepulse.plans.ingest.raw_load import RAW_TABLES, RawLoader
from coursepulse.plans.ingest.snapshots import take_all_snapshots
from coursepulse.plans.warehouse.dimensions import rebuild_dimensions
from coursepulse.plans.warehouse.learning_fact import LearningFact
from coursepulse.plans.warehouse.marts import Marts
from coursepulse.plans.warehouse.payment_fact import PaymentFact
from coursepulse.plans.warehouse.staging import Staging
from coursepulse.session import run_in_parallel
from coursepulse.sources.database import Database, ParquetDatabase
from coursepulse.sources.dated import DatePartitionedTable
from coursepulse.sources.folders import checkpoint_to_shared_storage
from coursepulse.sources.lake import Lake
from coursepulse.sources.tables import LOAD_RUN, Tables
from coursepulse.sources.topics import ParquetTopics


def run_daily_load(
    lander: Landing,
    database: Database,
    history: Tables | None = None,
    in_full: bool = False,
) -> DataFrame:
    """Run all layers in order and return the fact tables' daily control totals.

    Jobs within a layer run in parallel, and a failure stops the load before the next layer.
    Every layer is idempotent, so a failed load can simply be rerun. `history` holds the events
    that seed a new lake's raw tables.

    The first run builds staging and the facts from all raw rows. Later runs produce the same
    result incrementally from new events, unless `in_full` requests a full refresh.
    """
    lake, spark = lander.lake, lander.lake.spark
    loaders = [RawLoader(lake, topic) for topic in RAW_TABLES]
    run_in_parallel(
        spark,
        [lander.land_all, *[partial(loader.create, history) for loader in loaders]],
    )

    snapshot_job = partial(take_all_snapshots, database, lake.raw)
    run_in_parallel(spark, [*[loader.load for loader in loaders], snapshot_job])

    update_staging(lake, in_full)
    return update_marts(lake, in_full)


def update_staging(lake: Lake, in_full: bool = False) -> None:
    Staging(lake.raw, lake.staging).refresh_all(in_full)


def update_marts(lake: Lake, in_full: bool = False) -> DataFrame:
    """Rebuild the dimensions, sync both fact tables with staging, and return their control totals.

    Late-arriving rows are included, and unchanged date partitions are not rewritten. Existing rows
    keep the course and category they were loaded with until the facts are restated or fully
    refreshed with `in_full`.
    """
    staging = Staging(lake.raw, lake.staging)
    events = staging.events("learning_events")
    charges = staging.events("charge_events")
    if events.last_load() is None or charges.last_load() is None:
        raise ValueError(
            f"the staging tables under {lake.staging.path} are not complete"
        )
    learning, payments = Marts(lake.marts).facts(staging)
    jobs = [
        partial(
            _sync_fact, learning, events, in_full, learning.append, learning.add_missing
        ),
        partial(
            _sync_fact, payments, charges, in_full, payments.upsert, payments.upsert
        ),
        partial(
            rebuild_dimensions,
            staging.read,
            events.dates() + charges.dates(),
            lake.marts,
        ),
    ]
    run_in_parallel(lake.spark, jobs)
    return compute_control_totals(learning.table.read(), payments.table.read())


def _sync_fact(
    fact: LearningFact | PaymentFact,
    staged: DatePartitionedTable,
    in_full: bool,
    add: Callable[[DataFrame, int], None],
    repair: Callable[[DataFrame, int], None],
) -> None:
    """Call `add` with newly staged loads, or `repair` with all loads after an interrupted run."""
    last_fact_load = fact.table.last_load()
    last_staged_load = staged.last_load()
    staged_df = staged.read().where(F.col(LOAD_RUN) <= last_staged_load)
    if in_full or last_fact_load is None:
        fact.rebuild(staged_df, last_staged_load)
    elif fact.table.changed_after_last_load():
        repair(staged_df, last_staged_load)
    elif last_fact_load < last_staged_load:
        add(staged_df.where(F.col(LOAD_RUN) > last_fact_load), last_staged_load)
    fact.table.note_load(last_staged_load)


def compute_control_totals(
    learning_events: DataFrame, payments: DataFrame
) -> DataFrame:
    """Count rows, distinct users and categorised rows, and sum cents, per fact table and date."""
    keys = ("date_key", "user_id", "category_id")
    facts = learning_events.selectExpr(
        "'learning' as fact", *keys, "0L as amount"
    ).union(payments.selectExpr("'payments'", *keys, "coalesce(amount, 0)"))
    return facts.groupBy("fact", "date_key").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        F.count("category_id").alias("categorised"),
        F.try_sum("amount").alias("amount_total"),
    )


def daily_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load end to end into a new lake seeded with the given raw tables."""
    tables = Tables(spark, data_dir)
    return run_daily_load(
        create_scratch_lander(tables), ParquetDatabase(tables), history=tables
    )


def daily_batch_second_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load, run it again on the next batch, and compare each date's totals."""
    tables = Tables(spark, data_dir)
    lander = create_scratch_lander(tables)
    next_tables = tables.later()
    first_totals = run_daily_load(lander, ParquetDatabase(tables), history=tables)
    baseline_counts = checkpoint_to_shared_storage(
        first_totals.selectExpr("fact", "date_key", "row_count as rows_before")
    )
    next_lander = Landing(
        ParquetTopics(next_tables.location("topic_records")), lander.lake
    )
    second_totals = run_daily_load(next_lander, ParquetDatabase(next_tables))
    combined_df = baseline_counts.unionByName(
        second_totals, allowMissingColumns=True
    ).fillna(0)
    metrics = ("rows_before", "row_count", "users", "amount_total", "categorised")
    return combined_df.groupBy("fact", "date_key").agg(
        *[F.sum(name).alias(name) for name in metrics]
    )
