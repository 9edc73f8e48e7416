"""Parquet tables that a streaming job updates once per micro-batch.

Each batch writes a folder named after its batch ID. Writes are idempotent because a replayed
batch overwrites its own folder, and readers only see fully written folders.
"""

import math
import time
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.times import DAY
from coursepulse.sources.folders import SUCCESS_MARKER, Folder, ManagedFolders
from coursepulse.sources.tables import read_parts
from coursepulse.streaming import small

# Returns the current time in epoch seconds.
Clock = Callable[[], float]

Transform = Callable[[DataFrame], DataFrame]

SERVING_TTL_S = DAY

# Number of segments in one tier that are compacted into a single segment of the next tier.
PARTS_PER_FOLD = 10

# Highest compaction tier for append-only logs. Without a cap, a trigger would rewrite all history.
MAX_FOLDS_OF_A_LOG = 3

# Number of table versions to retain, so that in-flight readers can still use superseded folders.
KEPT_VERSIONS = 12


class _Segment(NamedTuple):
    """A folder covering batches `first` through `last`, at compaction tier `folds`."""

    last: int
    first: int
    folds: int

    @property
    def name(self) -> str:
        return f"{self.last:012d}-{self.first}-{self.folds}"


class BatchTable:
    """A table that micro-batches append to or overwrite.

    `combine` merges any set of batches into the table's current rows, e.g. by summing or keeping
    the latest record. `tidy` prunes rows that are no longer needed. A table with neither is an
    append-only log, optionally sorted by `sort_by` during compaction. Tiered compaction merges
    small segments into larger ones, so readers open few folders and write amplification stays low.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        combine: Transform | None = None,
        tidy: Transform | None = None,
        sort_by: str | None = None,
    ):
        def compact(df: DataFrame) -> DataFrame:
            return df.orderBy(sort_by) if sort_by else df.hint("rebalance")

        self._folder = folder
        self._schema = schema
        self._combine = combine
        self._fold = combine or tidy or compact
        self._max_folds = math.inf if combine or tidy else MAX_FOLDS_OF_A_LOG
        self._own = ManagedFolders(folder)
        self._versions: deque[list[_Segment]] = deque(maxlen=KEPT_VERSIONS)

    def add(self, df: DataFrame, batch_id: int) -> None:
        part, kept = _Segment(batch_id, batch_id, 0), self._parts(before=batch_id)
        while part.folds < self._max_folds:
            same_tier = [other for other in kept if other.folds == part.folds]
            if len(same_tier) < PARTS_PER_FOLD - 1:
                break
            df = self._rows_of(same_tier).unionByName(df)
            part = _Segment(batch_id, same_tier[0].first, part.folds + 1)
            kept = kept[: -len(same_tier)]
        self._write(self._fold(df) if self._combine or part.folds else df, part, kept)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        self._write(
            self._combine(df) if self._combine else df, _Segment(batch_id, 0, 0), []
        )

    def read(
        self, before: int | None = None, only: Transform | None = None
    ) -> DataFrame:
        """Return the current snapshot, or the snapshot prior to batch `before`.

        `only` filters stored rows before they are combined; it must keep or drop all rows of a key.
        """
        parts = self._parts(before)
        df = only(self._rows_of(parts)) if only and parts else self._rows_of(parts)
        return self._combine(df) if self._combine and len(parts) > 1 else df

    def last_batch(self, before: int | None = None) -> int | None:
        return max((part.last for part in self._parts(before)), default=None)

    def _parts(self, before: int | None) -> list[_Segment]:
        """List the committed segments not superseded by a later or wider one, oldest first."""
        markers = self._folder.find(f"*/{SUCCESS_MARKER}")
        committed = [
            _Segment(*map(int, marker.partition("/")[0].split("-")))
            for marker in markers
        ]
        parts: list[_Segment] = []
        for part in sorted(committed, key=lambda part: (part.last, -part.first)):
            if before is None or part.last < before:
                while parts and parts[-1].last >= part.first:
                    parts.pop()
                parts.append(part)
        return parts

    def _rows_of(self, parts: list[_Segment]) -> DataFrame:
        return small.coalesce_if_small(
            read_parts(self._folder, [part.name for part in parts], self._schema)
        )

    def _write(self, df: DataFrame, part: _Segment, kept: list[_Segment]) -> None:
        df.write.mode("overwrite").parquet(self._own.claim(part.name).path)
        self._versions.append([*kept, part])
        self._own.keep_only(
            {part.name for version in self._versions for part in version}
        )


class ServedTable:
    """A serving table for dashboards. Each batch overwrites it and resets its one-day TTL.

    If the stream is idle or has failed, the dashboard shows no data rather than stale metrics.
    """

    def __init__(self, folder: Folder, schema: str, clock: Clock = time.time):
        self._table = BatchTable(folder, f"{schema}, expires_at timestamp")
        self._clock = clock
        self._expiry_of_batch: dict[int | None, float] = {None: math.inf}

    def publish(self, df: DataFrame, batch_id: int) -> None:
        expiry = int(self._clock()) + SERVING_TTL_S
        snapshot_df = df.withColumn("expires_at", F.timestamp_seconds(F.lit(expiry)))
        self._table.replace(snapshot_df, batch_id)
        self._expiry_of_batch = {None: math.inf, batch_id: expiry}

    def has_expired(self, before: int | None = None, now: float | None = None) -> bool:
        """Return whether the latest snapshot (prior to batch `before`, if given) has expired."""
        expiry = self._expiry_of_batch.get(self._table.last_batch(before))
        if expiry is None:
            expiry = (
                self._table.read(before)
                .select(F.unix_seconds(F.max("expires_at")))
                .first()[0]
            )
        return expiry is not None and expiry <= (self._clock() if now is None else now)

    def last_published(self, before: int | None = None) -> DataFrame:
        """Return the latest snapshot (prior to batch `before`, if given), even if it has expired."""
        return self._table.read(before).drop("expires_at")

    def read(self, now: float | None = None) -> DataFrame:
        """Return the unexpired rows as of `now` (epoch seconds), which defaults to the current time."""
        as_of = F.timestamp_seconds(F.lit(int(self._clock() if now is None else now)))
        return self._table.read().where(F.col("expires_at") > as_of).drop("expires_at")


class ServedView(NamedTuple):
    """A view that is computed on read and is empty once its serving table has expired."""

    rows: Callable[[], DataFrame]
    table: ServedTable

    def read(self, now: float | None = None) -> DataFrame:
        return self.rows().limit(0) if self.table.has_expired(now=now) else self.rows()
