"""Propagate user erasure to the staged events and both fact tables without rebuilding them.

A rebuild would rewrite all history, generate new event ids and repeat every category lookup.
Instead, only PII values are redacted, and only the affected date partitions are rewritten.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.numbers import whole_number
from coursepulse.plans.ingest.erasure import (
    PERSONAL_CHARGE_FIELDS,
    UserReference,
    make_account_marker,
    find_deleted_accounts,
    object_user_reference,
    redact_user_references,
)
from coursepulse.plans.payments import FLAT_FIELDS
from coursepulse.plans.warehouse.marts import Marts
from coursepulse.plans.warehouse.staging import EVENT_TABLES, Staging
from coursepulse.session import run_in_parallel
from coursepulse.sources.database import ParquetDatabase
from coursepulse.sources.dated import (
    DATE_KEY,
    DatePartitionedTable,
    collect_distinct_dates,
)
from coursepulse.sources.folders import (
    checkpoint_to_shared_storage,
    create_scratch_folder,
)
from coursepulse.sources.tables import Tables

_PERSONAL_COLUMNS = tuple(
    name
    for name, path in FLAT_FIELDS.items()
    if any(f"{path}.".startswith(f"{field}.") for field in PERSONAL_CHARGE_FIELDS)
)


def erase_from_warehouse(
    staging: Staging, marts: Marts, accounts: DataFrame
) -> DataFrame:
    """Redact the accounts' PII and return `changed_rows` per `table_name` and `date_key`.

    Each table is matched on its own user ids and updated atomically, so a rerun completes an
    interrupted run. Tables that have not been built yet are not created.
    """
    account_marker = make_account_marker(accounts)

    def redact_table(
        name: str, table: DatePartitionedTable, user_refs: list[UserReference]
    ) -> DataFrame:
        redacted_df = redact_user_references(
            table.read_for_update(), account_marker, user_refs
        )
        changed_by_date = redacted_df.where("changed").groupBy(
            F.lit(name).alias("table_name"), DATE_KEY
        )
        change_counts = checkpoint_to_shared_storage(
            changed_by_date.agg(F.count("*").alias("changed_rows"))
        )
        table.replace_dates(
            redacted_df.drop("changed"), collect_distinct_dates(change_counts)
        )
        return change_counts

    jobs = [
        partial(redact_table, *entry) for entry in _tables_with_users(staging, marts)
    ]
    return reduce(DataFrame.union, run_in_parallel(accounts.sparkSession, jobs))


def erasure_through_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staged events and facts, erase deleted accounts, and return row and user counts."""
    tables = Tables(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "warehouse")
    staging = Staging(tables, scratch_dir / "staging")
    marts = Marts(scratch_dir / "marts")
    staging_jobs = [partial(staging.rebuild, name) for name in EVENT_TABLES]
    run_in_parallel(spark, [*staging_jobs, partial(marts.rebuild_facts, tables)])
    deleted_accounts = find_deleted_accounts(
        ParquetDatabase(tables), ParquetDatabase(tables.later())
    )
    change_counts = erase_from_warehouse(staging, marts, deleted_accounts)

    table_dfs = [
        table.read().select(F.lit(name), DATE_KEY, actor.user)
        for name, table, (actor, *_) in _tables_with_users(staging, marts)
    ]
    redacted_rows = reduce(DataFrame.union, table_dfs).toDF(
        "table_name", DATE_KEY, "user_id"
    )
    combined_df = redacted_rows.unionByName(change_counts, allowMissingColumns=True)
    return combined_df.groupBy("table_name", DATE_KEY).agg(
        F.count_if(F.isnull("changed_rows")).alias("row_count"),
        F.coalesce(F.sum("changed_rows"), F.lit(0)).alias("changed_rows"),
        F.count_distinct("user_id").alias("users"),
    )


def _tables_with_users(
    staging: Staging, marts: Marts
) -> list[tuple[str, DatePartitionedTable, list[UserReference]]]:
    """Return (name, table, user references) for each table, with the acting user listed first."""
    learner_ref = UserReference(F.col("userid"), ["userid"])
    buyer_ref = UserReference(whole_number("metadata_userid"), _PERSONAL_COLUMNS)
    fact_user_ref = UserReference(F.col("user_id"), ["user_id", *_PERSONAL_COLUMNS])
    return [
        (
            "stg_learning_events",
            staging.events("learning_events"),
            [learner_ref, object_user_reference()],
        ),
        ("stg_charge_events", staging.events("charge_events"), [buyer_ref]),
        ("fact_learning_events", marts.learning, [fact_user_ref]),
        ("fact_payments", marts.payments, [fact_user_ref]),
    ]
