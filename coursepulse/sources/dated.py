"""Parquet tables partitioned by UTC event date."""

import secrets
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.times import utc_date
from coursepulse.sources.folders import Folder
from coursepulse.sources.partitions import NULL_PARTITION, Partitions, write_whole
from coursepulse.sources.tables import create_empty_df

DATE_KEY = "date_key"

# Markers are empty files whose names end in a raw load number.
_COMPLETE_MARKER_PREFIX = "_complete_through_load_"
_CHANGED_MARKER_PREFIX = "_changed_after_load_"

# Names the temporary subdirectory that holds task output until the job commits.
_WRITE_ATTEMPT_SETTING = "mapreduce.job.application.attempt.id"


def on_dates(dates: Collection[date | None]) -> Column:
    """Build a partition filter for the given dates. None matches rows with a null date."""
    date_literals = ", ".join(f"date '{day}'" for day in dates if day is not None)
    date_filter = (
        F.expr(f"{DATE_KEY} in ({date_literals})") if date_literals else F.lit(False)
    )
    return date_filter | F.col(DATE_KEY).isNull() if None in dates else date_filter


def later_than(time_column: str, cutoff: Column) -> Column:
    """Build a filter for rows strictly after `cutoff` that also prunes earlier date partitions."""
    return (F.col(time_column) > cutoff) & (F.col(DATE_KEY) >= utc_date(cutoff))


def collect_distinct_dates(df: DataFrame) -> set[date | None]:
    """Collect distinct dates to the driver: one value per day, regardless of row count."""
    return {row[DATE_KEY] for row in df.select(DATE_KEY).distinct().collect()}


def _to_partition_values(dates: Collection[date | None]) -> set[str]:
    return {str(day or NULL_PARTITION) for day in dates}


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by `date_key` whose files are sorted by `cluster_by`.

    `generated_key` optionally names a surrogate key column, filled with UUIDs if absent on write.
    """

    folder: Folder
    schema: str
    cluster_by: Sequence[str] = ()
    generated_key: str | None = None

    def read(self) -> DataFrame:
        """Read all rows in schema column order. The result is empty before the first write."""
        empty_df = create_empty_df(self.folder.spark, self.schema)
        if not self.folder.exists():
            return empty_df
        return self._partitions.read(self.schema).select(empty_df.columns)

    def read_for_update(self) -> DataFrame:
        """Read all rows from files that stay in place until the next overwrite completes."""
        self._partitions.restore()
        return self.read()

    def dates(self) -> list[date]:
        """Return the non-null partition dates in ascending order."""
        return sorted(
            map(date.fromisoformat, self._partitions.values() - {NULL_PARTITION})
        )

    def high_water_mark(self, time_column: str) -> Column | None:
        """Return the max event time as a literal, scanning only the latest non-empty partition."""
        for day in reversed(self.dates()):
            reader = self.folder.spark.read.schema(f"{time_column} timestamp")
            partition_df = reader.parquet(self._partitions.place_of(str(day)).literal)
            max_micros = partition_df.select(F.unix_micros(F.max(time_column))).first()[
                0
            ]
            if max_micros is not None:
                return F.timestamp_micros(F.lit(max_micros))
        return None

    def last_load(self) -> int | None:
        """Return the latest raw load number with a completion marker, or None if there is none."""
        markers = self.folder.find(f"{_COMPLETE_MARKER_PREFIX}*")
        return max(
            (int(marker.removeprefix(_COMPLETE_MARKER_PREFIX)) for marker in markers),
            default=None,
        )

    def note_load(self, load_run: int) -> None:
        if not self.folder.exists(f"{_COMPLETE_MARKER_PREFIX}{load_run}"):
            self.folder.write_text(f"{_COMPLETE_MARKER_PREFIX}{load_run}", "")

    def changed_after_last_load(self) -> bool:
        """Check if a write began after the last completion marker, e.g. in an interrupted run."""
        return self.folder.exists(f"{_CHANGED_MARKER_PREFIX}{self.last_load()}")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table. Readers see the old data until the new data is fully committed."""
        self._note_change()
        if old_partitions := self._partitions.values():
            self._partitions.replace(
                self._arranged(df),
                old_partitions | _to_partition_values(collect_distinct_dates(df)),
            )
        else:
            write_whole(self._arranged(df), self.folder, [DATE_KEY])

    def append(self, df: DataFrame) -> None:
        self._partitions.restore()
        self._note_change()
        # Use a random attempt ID so that files left by a killed write are not committed too.
        writer = self._arranged(df).write.option(
            _WRITE_ATTEMPT_SETTING, secrets.randbits(31)
        )
        writer.mode("append").partitionBy(DATE_KEY).parquet(self.folder.path)

    def replace_dates(self, df: DataFrame, dates: Collection[date | None]) -> None:
        """Atomically overwrite only the given date partitions with the matching rows of `df`."""
        if dates:
            clustered_df = self._arranged(df.where(on_dates(dates)))
            self._partitions.replace(clustered_df, _to_partition_values(dates))

    @property
    def _partitions(self) -> Partitions:
        return Partitions(self.folder, DATE_KEY)

    def _note_change(self) -> None:
        if self.last_load() is not None and not self.changed_after_last_load():
            self.folder.write_text(f"{_CHANGED_MARKER_PREFIX}{self.last_load()}", "")

    def _arranged(self, df: DataFrame) -> DataFrame:
        # Rebalance so that small date partitions get one file and large ones span multiple tasks.
        clustered_df = df.hint("rebalance", DATE_KEY).sortWithinPartitions(
            DATE_KEY, *self.cluster_by
        )
        if self.generated_key in (None, *df.columns):
            return clustered_df
        # Generate keys after the last shuffle so a retried task cannot reuse another task's keys.
        return clustered_df.select(F.expr("uuid()").alias(self.generated_key), "*")
