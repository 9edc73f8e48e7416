"""Erasure of deleted accounts' personal data (PII) from the raw event tables.

No rows are deleted, so counts and amounts do not change. `warehouse.anonymising` does the same for
the staged events and fact tables. The topics and the landing archive need a retention policy.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from coursepulse.domain import LEARNING_TOPIC, PAYMENTS_TOPIC, USER_TABLE
from coursepulse.functions.numbers import whole_number
from coursepulse.functions.times import utc_date
from coursepulse.operators.joins import broadcast_if_small, with_lookup
from coursepulse.plans.ingest.raw_load import RAW_TABLES, RawLoader
from coursepulse.schemas import EVENT_TIME_COLUMNS
from coursepulse.session import run_in_parallel
from coursepulse.sources.database import Database, ParquetDatabase, TypedDatabase
from coursepulse.sources.folders import (
    checkpoint_to_shared_storage,
    create_scratch_folder,
)
from coursepulse.sources.lake import Lake
from coursepulse.sources.partitions import swap_partitions
from coursepulse.sources.tables import LOAD_RUN, Tables

# Fields under a charge's `data.object` that identify the payer.
PERSONAL_CHARGE_FIELDS = (
    "billing_details",
    "customer",
    "description",
    "payment_method",
    "payment_method_details",
    "receipt_email",
    "receipt_url",
    "shipping",
    "metadata.userid",
    "metadata.username",
    "metadata.firstname",
    "metadata.lastname",
)

# Adds a boolean column with the given name, true where the given user id is to be erased.
Marker = Callable[[DataFrame, Column, str], DataFrame]


class UserReference(NamedTuple):
    """A user id expression and the columns to redact for that user, if present in the table."""

    user: Column
    columns: Sequence[str]


def object_user_reference() -> UserReference:
    """Return a reference to the user who is a learning event's object, e.g. of a profile view."""
    return UserReference(
        F.when(F.col("objecttable") == USER_TABLE, F.col("objectid")), ["objectid"]
    )


def make_account_marker(accounts: DataFrame) -> Marker:
    """Build a marker from checkpointed account ids, unaffected by later source overwrites."""
    account_ids = checkpoint_to_shared_storage(accounts.toDF("account").distinct())
    account_count = account_ids.count()

    def mark(df: DataFrame, user_id: Column, flag_col: str) -> DataFrame:
        erased_accounts = broadcast_if_small(
            account_ids.withColumn(flag_col, F.lit(True)), account_count
        )
        marked = with_lookup(
            df.withColumn("account", user_id), erased_accounts, "account"
        )
        return marked.drop("account").fillna({flag_col: False})

    return mark


def redact_user_references(
    df: DataFrame, mark: Marker, references: Sequence[UserReference]
) -> DataFrame:
    """Null out references to erased accounts and flag the affected rows as `changed`."""
    marked, changed, redactions = df, F.lit(False), {}
    for index, (user_id, columns) in enumerate(references):
        flag_col = f"erased_{index}"
        marked = mark(marked, user_id, flag_col)
        changed = changed | F.col(flag_col)
        existing_cols = set(columns).intersection(df.columns)
        redactions |= {
            name: F.when(~F.col(flag_col), F.col(name)) for name in existing_cols
        }
    return marked.withColumns(redactions).select(*df.columns, changed.alias("changed"))


def find_deleted_accounts(old_db: Database, new_db: Database) -> DataFrame:
    """Return the `id` of each account that is soft-deleted, or hard-deleted since `old_db`."""
    old_users, new_users = (
        TypedDatabase(source).read("platform_users") for source in (old_db, new_db)
    )
    return (
        new_users.where("deleted != 0")
        .select("id")
        .union(old_users.join(new_users, "id", "anti").select("id"))
    )


def erase_accounts(raw: Tables, accounts: DataFrame) -> DataFrame:
    """Redact both raw event tables and return `changed_rows` per `source` and `date_key`.

    Only affected load partitions are overwritten. Each partition is complete before and after the
    swap, so an interrupted run leaves the tables readable and the next run can finish the erasure.
    """
    for table_name in RAW_TABLES.values():
        if raw.has_history(table_name):
            raise ValueError(
                f"{table_name} begins with files outside this lake; copy them in first"
            )
    mark = make_account_marker(accounts)

    def redact_table(
        source: str, redact: Callable[[DataFrame, Marker], DataFrame]
    ) -> DataFrame:
        table_name = RAW_TABLES[source]
        redacted = redact(raw.read_by_load(table_name), mark)
        date_key = utc_date(EVENT_TIME_COLUMNS[table_name]).alias("date_key")
        change_counts = checkpoint_to_shared_storage(
            redacted.where("changed").groupBy(LOAD_RUN, date_key).count()
        )
        if affected_loads := [
            row[LOAD_RUN] for row in change_counts.select(LOAD_RUN).distinct().collect()
        ]:
            rewritten = redacted.where(F.col(LOAD_RUN).isin(affected_loads)).drop(
                "changed"
            )
            swap_partitions(rewritten, raw.location(table_name), LOAD_RUN)
        by_date = change_counts.groupBy(F.lit(source).alias("source"), "date_key")
        return by_date.agg(F.sum("count").alias("changed_rows"))

    redactors = {LEARNING_TOPIC: _redact_events, PAYMENTS_TOPIC: _redact_charges}
    jobs = [
        partial(redact_table, source, redact) for source, redact in redactors.items()
    ]
    return reduce(DataFrame.union, run_in_parallel(raw.spark, jobs))


def erase_deleted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the raw events to a scratch lake, erase deleted accounts and summarise the result."""
    tables = Tables(spark, data_dir)
    lake = Lake(create_scratch_folder(spark, "lake"))
    run_in_parallel(
        spark, [partial(RawLoader(lake, topic).copy_in, tables) for topic in RAW_TABLES]
    )
    accounts = find_deleted_accounts(
        ParquetDatabase(tables), ParquetDatabase(tables.later())
    )
    change_counts = erase_accounts(lake.raw, accounts)

    events = lake.raw.read("learning_events").select(
        F.lit(LEARNING_TOPIC),
        utc_date("timecreated"),
        "userid",
        "other.username",
        F.lit(0),
    )
    charges = lake.raw.read("charge_events").select(
        F.lit(PAYMENTS_TOPIC),
        utc_date("created"),
        whole_number("data.object.metadata.userid"),
        "data.object.billing_details.name",
        "data.object.amount",
    )
    redacted = events.union(charges).toDF(
        "source", "date_key", "user_id", "name", "amount"
    )
    return (
        redacted.unionByName(change_counts, allowMissingColumns=True)
        .groupBy("source", "date_key")
        .agg(
            F.count_if(F.isnull("changed_rows")).alias("row_count"),
            F.sum("changed_rows").alias("changed_rows"),
            F.count_distinct("user_id").alias("users"),
            F.count("name").alias("named_rows"),
            F.sum("amount").alias("amount_total"),
        )
        .fillna(0, ["changed_rows", "amount_total"])
    )


def _redact_events(events: DataFrame, mark: Marker) -> DataFrame:
    actor = UserReference(F.col("userid"), ["userid", "other", "extra"])
    related_user = UserReference(F.col("relateduserid"), ["relateduserid"])
    return redact_user_references(
        events, mark, [actor, related_user, object_user_reference()]
    )


def _redact_charges(charges: DataFrame, mark: Marker) -> DataFrame:
    pii_paths = [f"data.object.{path}" for path in PERSONAL_CHARGE_FIELDS]

    def redact_field(path: str, data_type: DataType) -> Column:
        if path in pii_paths:
            return F.lit(None).cast(data_type)
        if not any(pii_path.startswith(f"{path}.") for pii_path in pii_paths):
            return F.col(path)
        return F.struct(
            *[
                redact_field(f"{path}.{x.name}", x.dataType).alias(x.name)
                for x in data_type
            ]
        )

    marked = mark(charges, whole_number("data.object.metadata.userid"), "changed")
    redacted_data = F.when(
        F.col("changed"), redact_field("data", charges.schema["data"].dataType)
    )
    return marked.withColumn("data", redacted_data.otherwise(F.col("data")))
