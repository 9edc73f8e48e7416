"""Reading and writing Parquet tables."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.session import apply_defaults
from coursepulse.sources.folders import Folder
from coursepulse.sources.partitions import PREVIOUS_DIR

# Sequence number of a raw load. Each load has its own `load_run=<n>` partition in the raw table.
LOAD_RUN = "load_run"

# Manifest file in a table's folder that lists the paths of its historical data.
_HISTORY_DIR = "_history"

# Partition that supersedes the manifest once the historical data is copied into the table.
HISTORY_PARTITION = f"{LOAD_RUN}=-1"


class Tables:
    """The raw tables in one folder, each a file or a folder named `<table>.parquet`.

    This is the entry point for every query, so it also applies the library's session defaults.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str = ""):
        self.spark = apply_defaults(spark)
        self.folder = Folder(spark, path)
        self._prefix = prefix

    def later(self) -> Tables:
        """Return the next batch of source tables, stored alongside as `later_<table>.parquet`."""
        return Tables(self.spark, self.folder.path, "later_")

    def location(self, name: str) -> Folder:
        return self.folder / f"{self._prefix}{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the table's current contents, refreshing the file listing on every call."""
        return _read_parquet_paths(self.spark, self.places(name), schemas.TABLES[name])

    def stream(self, name: str) -> DataFrame:
        """Read the table as a stream that picks up files as they are added."""
        streams = [
            stream_parquet(location, schemas.TABLES[name], recursiveFileLookup=True)
            for location in self.places(name)
        ]
        return reduce(DataFrame.union, streams)

    def last_load(self, name: str) -> int:
        """Return the table's latest load number, or 0 if it has no loads."""
        folders = self.location(name).find(f"{LOAD_RUN}=*")
        return max([0, *[int(folder.partition("=")[2]) for folder in folders]])

    def read_by_load(self, name: str) -> DataFrame:
        """Read the table with `load_run` and `source_file`. Historical rows have `load_run` < 1."""
        schema = f"{schemas.TABLES[name]}, source_file string"
        root, *history = self.places(name)
        if not root.find(f"{LOAD_RUN}=*"):
            return _read_parquet_paths(self.spark, [root, *history], schema).withColumn(
                LOAD_RUN, F.lit(0)
            )
        loads_df = self.spark.read.schema(f"{schema}, {LOAD_RUN} int").parquet(
            root.literal
        )
        return loads_df.union(
            _read_parquet_paths(self.spark, history, schema).withColumn(
                LOAD_RUN, F.lit(0)
            )
        )

    def continue_from(self, history: Tables, name: str) -> None:
        """Register an existing table, which must no longer change, as a new table's history.

        The historical data is read in place to avoid copying years of events.
        """
        if not self.location(name).exists(_HISTORY_DIR):
            paths = [location.path for location in history.places(name)]
            self.location(name).write_text(_HISTORY_DIR, "\n".join(paths))

    def has_history(self, name: str) -> bool:
        """Return whether the table references external history that has not been copied in."""
        root = self.location(name)
        return (
            not root.is_file()
            and root.exists(_HISTORY_DIR)
            and not root.exists(HISTORY_PARTITION)
        )

    def places(self, name: str) -> list[Folder]:
        """Return the table's own data location, followed by any external history locations."""
        root = self.location(name)
        if not self.has_history(name):
            return [
                (
                    root / PREVIOUS_DIR
                    if not root.is_file() and root.exists(PREVIOUS_DIR)
                    else root
                )
            ]
        return [
            root,
            *[
                Folder(self.spark, path)
                for path in root.read_text(_HISTORY_DIR).splitlines()
            ],
        ]


def stream_parquet(location: Folder, schema: str, **options: str | bool) -> DataFrame:
    # The file stream source only accepts a single file if its path is a glob pattern.
    path = f"{location.literal}{{,}}" if location.is_file() else location.literal
    return location.spark.readStream.schema(schema).options(**options).parquet(path)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Build a small metadata DataFrame. Unlike `createDataFrame`, this starts no Python workers."""
    rows_json = json.dumps(rows, default=str)
    return spark.tvf.inline(F.from_json(F.lit(rows_json), f"array<struct<{schema}>>"))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return create_literal_df(spark, [], schema).limit(0)


def read_parts(folder: Folder, names: Sequence[str], schema: str) -> DataFrame:
    """Read the named files or subfolders, returning an empty DataFrame if `names` is empty."""
    return _read_parquet_paths(folder.spark, [folder / name for name in names], schema)


def read_log(folder: Folder, schema: str) -> DataFrame:
    """Read a JSON Lines log folder, returning an empty DataFrame if it does not exist yet."""
    if not folder.exists():
        return create_empty_df(folder.spark, schema)
    return folder.spark.read.schema(schema).json(folder.literal)


def _read_parquet_paths(
    spark: SparkSession, locations: Sequence[Folder], schema: str
) -> DataFrame:
    if not locations:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*[location.literal for location in locations])


def write_new_table(
    df: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a table that must not exist yet and return its contents."""
    df.write.partitionBy(*partition_by).parquet(folder.path)
    return folder.spark.read.schema(df.schema).parquet(folder.literal)
