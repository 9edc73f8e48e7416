"""Snapshot-based change data capture, preserving row and column changes across overwrites."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.numbers import WIDE_SUM_TYPE
from coursepulse.plans.ingest.snapshots import read_sanitized_table
from coursepulse.schemas import PLATFORM_TABLES
from coursepulse.sources.database import Database, ParquetDatabase
from coursepulse.sources.folders import (
    Folder,
    checkpoint_to_shared_storage,
    create_scratch_folder,
)
from coursepulse.sources.partitions import swap_partitions
from coursepulse.sources.tables import Tables

_COMPARISON = "comparison"


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each changed `id` with its `change` type and changed `cells` (`name`, `old`, `new`).

    Values are compared in their native types and logged as strings. A column missing from one
    snapshot is treated as null.
    """

    def build_diff_expr(name: str) -> str:
        before = f"old.`{name}`" if name in old.columns else "null"
        after = f"new.`{name}`" if name in new.columns else "null"
        diff_struct = f"named_struct('name', '{name}', 'old', string({before}), 'new', string({after}))"
        return f"if({before} <=> {after}, null, {diff_struct})"

    value_cols = sorted({*old.columns, *new.columns} - {"id"})
    change_type = F.when(F.isnull("old.id"), "inserted").when(
        F.isnull("new.id"), "deleted"
    )
    return (
        old.alias("old")
        .join(new.alias("new"), F.col("old.id") == F.col("new.id"), "full")
        .select(
            F.coalesce("old.id", "new.id").alias("id"),
            change_type.otherwise("updated").alias("change"),
            F.expr(
                f"array_compact(array({', '.join(map(build_diff_expr, value_cols))}))"
            ).alias("cells"),
        )
        .where("change != 'updated' or size(cells) > 0")
    )


def log_changes(old_db: Database, new_db: Database, log_dir: Folder) -> DataFrame:
    """Append changes in the five platform tables to the change log and return those entries.

    Credentials are neither compared nor logged. The entries are written atomically to a partition
    named after their digest, so logging the same comparison again is idempotent.
    """
    table_diffs = [
        diff_snapshots(
            read_sanitized_table(old_db, name), read_sanitized_table(new_db, name)
        ).select(F.lit(name).alias("table_name"), "*")
        for name in PLATFORM_TABLES
    ]
    changes = checkpoint_to_shared_storage(reduce(DataFrame.union, table_diffs))
    digest = changes.select(
        F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast(WIDE_SUM_TYPE))
    ).first()[0]
    if digest is None:
        return changes
    comparison_id = f"x{int(digest) % 2**64:016x}"
    partition_dir = log_dir / f"{_COMPARISON}={comparison_id}"
    if not partition_dir.exists():
        log_entries = changes.withColumns(
            {"logged_at": F.now(), _COMPARISON: F.lit(comparison_id)}
        )
        swap_partitions(log_entries, log_dir, _COMPARISON)
    return log_dir.spark.read.schema(changes.schema).parquet(partition_dir.literal)


def snapshot_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return the changes between the platform tables and their later snapshot."""
    tables = Tables(spark, data_dir)
    old_db = ParquetDatabase(tables)
    new_db = ParquetDatabase(tables.later())
    changes = log_changes(old_db, new_db, create_scratch_folder(spark, "change_log"))
    changed_cols = F.when(F.col("change") == "updated", F.array_join("cells.name", ","))
    return changes.select(
        "table_name", "id", "change", changed_cols.alias("changed_columns")
    )
