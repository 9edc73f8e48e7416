"""Atomic overwrite of multiple partitions in a Parquet table.

Spark commits partitions one at a time, so the existing ones are first backed up to `_previous`.
Readers use that backup while it exists, and renaming it commits the change. After a failure at
any earlier point, readers still see the original table and the next writer rolls back to it.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.sources.folders import Folder, ManagedFolders

# Spark's placeholder for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PREVIOUS_DIR = "_previous"
_AFFECTED = "_affected"
_SNAPSHOT, _CURRENT = "snapshot", "current"


def write_whole(
    rows: DataFrame, folder: Folder, partition_by: Sequence[str] = ()
) -> None:
    """Overwrite the entire folder, even if the session uses dynamic partition overwrite."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(folder.path)


def swap_partitions(rows: DataFrame, folder: Folder, column: str) -> None:
    """Overwrite only the partitions present in `rows`, using dynamic partition overwrite.

    Spark stages the new files and commits them only after every task has succeeded, so a
    failed job leaves the table unchanged and `rows` may be derived from the same table.
    """
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(folder.path)


@dataclass(frozen=True)
class Partitions:
    """A table's Hive-style `<column>=<value>` partitions. Supports only one writer at a time."""

    folder: Folder
    column: str

    def values(self) -> set[str]:
        """Return the partition values visible to readers."""
        backup_values = self._values_in(self.folder / PREVIOUS_DIR)
        return self._values_in(self.folder) - self._affected() | backup_values

    def place_of(self, value: str) -> Folder:
        root = self.folder / PREVIOUS_DIR if value in self._affected() else self.folder
        return root / f"{self.column}={value}"

    def read(self, schema: str) -> DataFrame:
        reader = self.folder.spark.read.schema(schema)
        df = reader.parquet(self.folder.literal)
        affected = self._affected()
        if not affected:
            return df
        backup_df = reader.parquet((self.folder / PREVIOUS_DIR).literal)
        return df.where(~self._is_among(affected)).unionByName(backup_df)

    def replace(self, rows: DataFrame, values: Collection[str]) -> None:
        """Atomically overwrite the partitions in `values` with `rows`.

        `rows` must not contain other partition values. If it is derived from this table, call
        `restore` before reading the table.
        """
        self.restore()
        managed_folders = ManagedFolders(self.folder)
        backup_name = f"_copy-{uuid.uuid4().hex}"
        backup = managed_folders.claim(backup_name)
        if existing := set(map(_parse_partition_value, self._files())) & set(values):
            write_whole(self._stored(self.folder, existing), backup, [self.column])
        backup.write_text(_AFFECTED, json.dumps(sorted(values)))
        self.folder.move(backup_name, self.folder / PREVIOUS_DIR)
        self._swap(rows, values)
        self.folder.move(PREVIOUS_DIR, backup)
        managed_folders.keep_only(set())

    def restore(self) -> None:
        """Roll back an interrupted overwrite. The backup is retained as `_restored-<uuid>`."""
        if not self.folder.exists(PREVIOUS_DIR):
            return
        backup = self.folder / PREVIOUS_DIR
        if backup_values := self._values_in(backup):
            self._swap(self._stored(backup, backup_values), self._affected())
        elif (
            added_values := set(map(_parse_partition_value, self._files()))
            & self._affected()
        ):
            self._swap(self._stored(self.folder, added_values).limit(0), added_values)
        self.folder.move(PREVIOUS_DIR, self.folder / f"_restored-{uuid.uuid4().hex}")

    def _swap(self, rows: DataFrame, values: Collection[str]) -> None:
        """Overwrite partitions with `rows`, truncating any in `values` that got no new files."""
        old_files = self._files()
        swap_partitions(rows, self.folder, self.column)
        for value in set(values) - set(
            map(_parse_partition_value, self._files() - old_files)
        ):
            write_whole(
                rows.drop(self.column).limit(0), self.folder / f"{self.column}={value}"
            )

    def _files(self) -> set[str]:
        return set(self.folder.find(f"{self.column}=*/part-*"))

    def _stored(self, root: Folder, values: Collection[str]) -> DataFrame:
        """Read the given partitions under `root`, inferring the schema from their files."""
        paths = [(root / f"{self.column}={value}").literal for value in values]
        df = root.spark.read.option("basePath", root.path).parquet(*paths)
        return df.withColumn(self.column, F.col(self.column).cast("string"))

    def _is_among(self, values: Collection[str]) -> Column:
        return F.coalesce(
            F.col(self.column).cast("string"), F.lit(NULL_PARTITION)
        ).isin(*values)

    def _values_in(self, root: Folder) -> set[str]:
        return set(map(_parse_partition_value, root.find(f"{self.column}=*")))

    def _affected(self) -> set[str]:
        manifest = f"{PREVIOUS_DIR}/{_AFFECTED}"
        return (
            set(json.loads(self.folder.read_text(manifest)))
            if self.folder.exists(manifest)
            else set()
        )


def _parse_partition_value(path: str) -> str:
    return path.partition("/")[0].partition("=")[2]


def replace_table(rows: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite a logically unpartitioned table and return its new contents."""
    table = Partitions(folder, _SNAPSHOT)
    if table.values():
        table.replace(rows.withColumn(_SNAPSHOT, F.lit(_CURRENT)), [_CURRENT])
    else:
        write_whole(rows, table.place_of(_CURRENT))
    return folder.spark.read.schema(rows.schema).parquet(
        resolve_published_folder(folder).literal
    )


def resolve_published_folder(folder: Folder) -> Folder:
    """Return the folder of the latest snapshot published by `replace_table`."""
    return Partitions(folder, _SNAPSHOT).place_of(_CURRENT)
