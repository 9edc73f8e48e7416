"""Full snapshots of the platform's database tables in the raw layer."""

import logging
import time
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.schemas import PLATFORM_TABLES
from coursepulse.session import run_in_parallel
from coursepulse.sources.database import Database, ParquetDatabase, normalize_types
from coursepulse.sources.folders import create_scratch_folder
from coursepulse.sources.partitions import replace_table
from coursepulse.sources.tables import Tables

log = logging.getLogger(__name__)

CREDENTIAL_COLUMNS = ("password", "secret")
MAX_ATTEMPTS = 3


def take_snapshot(
    database: Database, name: str, raw: Tables, delay_s: float = 1.0
) -> DataFrame:
    """Overwrite a table's raw snapshot, excluding credential columns, and return the new snapshot.

    Failures are retried with exponential backoff. Readers see the previous snapshot until an
    attempt succeeds.
    """
    if not name:
        raise ValueError("a snapshot needs the name of a table")
    for attempt in range(1, MAX_ATTEMPTS):
        try:
            return _copy(database, name, raw)
        except Exception:
            log.warning("attempt %d to copy %s failed", attempt, name, exc_info=True)
            time.sleep(delay_s * 2 ** (attempt - 1))
    return _copy(database, name, raw)


def take_all_snapshots(database: Database, raw: Tables) -> dict[str, DataFrame]:
    jobs = [partial(take_snapshot, database, name, raw) for name in PLATFORM_TABLES]
    return dict(zip(PLATFORM_TABLES, run_in_parallel(raw.spark, jobs)))


def read_sanitized_table(database: Database, name: str) -> DataFrame:
    """Read a table in its snapshot schema, with credentials dropped and types normalized."""
    return normalize_types(database.read(name).drop(*CREDENTIAL_COLUMNS), name)


def _copy(database: Database, name: str, raw: Tables) -> DataFrame:
    return replace_table(read_sanitized_table(database, name), raw.location(name))


def snapshot_source_tables(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Snapshot the five platform tables `num_runs` times and summarize the final snapshots."""
    database = ParquetDatabase(Tables(spark, data_dir))
    raw = Tables(spark, create_scratch_folder(spark, "raw").path)
    *_, snapshots = (take_all_snapshots(database, raw) for _ in range(num_runs))
    summaries = [
        snapshot.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(snapshot.columns)).alias("column_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            F.max("timemodified").alias("last_modified"),
        )
        for name, snapshot in snapshots.items()
    ]
    return reduce(DataFrame.union, summaries)
