"""Rebuild dimensions and restate fact table keys after the platform database changes."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.plans.ingest.snapshots import take_all_snapshots
from coursepulse.plans.warehouse.dimensions import DIMENSIONS, rebuild_dimensions
from coursepulse.plans.warehouse.marts import Marts
from coursepulse.plans.warehouse.staging import Staging
from coursepulse.schemas import PLATFORM_TABLES
from coursepulse.session import run_in_parallel
from coursepulse.sources.database import Database, ParquetDatabase, TypedDatabase
from coursepulse.sources.folders import (
    checkpoint_to_shared_storage,
    create_scratch_folder,
)
from coursepulse.sources.lake import Lake
from coursepulse.sources.tables import Tables

# The display name column and active/inactive status flag of each platform table.
_DESCRIPTIVE_COLUMNS = {
    "platform_users": ("username", "deleted"),
    "courses": ("fullname", "visible"),
    "course_categories": ("name", "visible"),
    "enrol_methods": ("name", "status"),
    "forum_discussions": ("name", "bigint(null)"),
}


def reload_database(database: Database, lake: Lake) -> None:
    """Rebuild the snapshots, their staging tables and the dimensions. Events are unaffected."""
    staging = Staging(lake.raw, lake.staging)
    marts = Marts(lake.marts)
    take_all_snapshots(database, lake.raw)
    run_in_parallel(
        lake.spark, [partial(staging.rebuild, name) for name in PLATFORM_TABLES]
    )
    rebuild_dimensions(
        staging.read, marts.learning.dates() + marts.payments.dates(), lake.marts
    )


def restate(marts: Marts, catalogue: Database) -> None:
    """Update the course and category keys of both fact tables from the current catalogue."""
    run_in_parallel(
        marts.folder.spark, [fact.restate for fact in marts.facts(catalogue)]
    )


def reload_changed_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial and later platform snapshots and compare their dimension coverage."""
    tables = Tables(spark, data_dir)
    lake = Lake(create_scratch_folder(spark, "lake"))
    reload_database(ParquetDatabase(tables), lake)
    coverage_df = _get_dimension_coverage(lake).selectExpr(
        "table_name", "id", "is_listed as was_listed"
    )
    before_df = checkpoint_to_shared_storage(coverage_df)
    reload_database(ParquetDatabase(tables.later()), lake)
    comparison_df = before_df.join(
        _get_dimension_coverage(lake), ["table_name", "id"], "full"
    )
    return comparison_df.fillna(False, ["was_listed", "is_listed"])


def restate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate both facts from the later catalogue and total rows and cents by old and new keys."""
    tables = Tables(spark, data_dir)
    marts = Marts(create_scratch_folder(spark, "marts"))
    marts.rebuild_facts(tables)
    before_df = checkpoint_to_shared_storage(_aggregate_by_fact_keys(marts, "old"))
    restate(marts, TypedDatabase(ParquetDatabase(tables.later())))
    after_df = _aggregate_by_fact_keys(marts, "new").drop("row_count", "amount_total")
    keys = [
        f"{prefix}_{key}"
        for prefix in ("old", "new")
        for key in ("course_id", "category_id")
    ]
    sums = [F.sum(name).alias(name) for name in ("row_count", "amount_total")]
    return (
        before_df.join(after_df, ["fact", "origin"]).groupBy("fact", *keys).agg(*sums)
    )


def _get_dimension_coverage(lake: Lake) -> DataFrame:
    """Return all staged platform rows, flagging those present in their dimension."""
    staging = Staging(lake.raw, lake.staging)
    marts = Marts(lake.marts)
    coverage_dfs = []
    dimension_by_source = {source: name for name, (source, _) in DIMENSIONS.items()}
    for table, (name_column, flag_expr) in _DESCRIPTIVE_COLUMNS.items():
        staged_df = staging.read(table)
        dimension_df = (
            marts.dimension(dimension_by_source[table])
            if table in dimension_by_source
            else staged_df
        )
        ids_df = dimension_df.selectExpr(
            f"{dimension_df.columns[0]} as id", "true as is_listed"
        )
        descriptive_exprs = (
            f"{name_column} as name",
            f"{flag_expr} as flag",
            "timemodified as modified_at",
        )
        flagged_df = staged_df.join(ids_df, "id", "left").withColumn(
            "table_name", F.lit(table)
        )
        coverage_dfs.append(
            flagged_df.selectExpr("table_name", "id", "is_listed", *descriptive_exprs)
        )
    return reduce(DataFrame.union, coverage_dfs)


def _aggregate_by_fact_keys(marts: Marts, prefix: str) -> DataFrame:
    """Aggregate row counts and amounts in cents by dimension keys and lookup key (`origin`)."""
    key_exprs = (
        f"course_id as {prefix}_course_id",
        f"category_id as {prefix}_category_id",
    )
    # Wrap the ID in a struct to make joins on it null-safe.
    learning_exprs = (
        "'learning' as fact",
        "struct(course_id as id) as origin",
        *key_exprs,
        "0L as amount",
    )
    payment_exprs = (
        "'payments'",
        "struct(enrol_id as id)",
        *key_exprs,
        "coalesce(amount, 0)",
    )
    facts_df = marts.learning.read().selectExpr(*learning_exprs)
    facts_df = facts_df.union(marts.payments.read().selectExpr(*payment_exprs))
    return facts_df.groupBy(facts_df.columns[:-1]).agg(
        F.count("*").alias("row_count"), F.sum("amount").alias("amount_total")
    )
