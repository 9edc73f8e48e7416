"""Raw load job: appends completed landing folders to a raw table, then archives them.

Each load atomically adds one partition, `load_run=<n>`, whose rows record their source file. The
table therefore tracks its own load history: if a load is interrupted before archiving, the next
one detects the already loaded files and archives them without reloading.
"""

import json
import logging
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.domain import LEARNING_TOPIC, PAYMENTS_TOPIC
from coursepulse.session import run_in_parallel
from coursepulse.sources.lake import Lake
from coursepulse.sources.landed_files import (
    READ_ERRORS,
    LandedFiles,
    collect_source_files,
)
from coursepulse.sources.partitions import swap_partitions, write_whole
from coursepulse.sources.tables import (
    HISTORY_PARTITION,
    LOAD_RUN,
    Tables,
    create_literal_df,
    create_empty_df,
    read_log,
)

log = logging.getLogger(__name__)

RAW_TABLES = {LEARNING_TOPIC: "learning_events", PAYMENTS_TOPIC: "charge_events"}


class RawLoader:
    """Loads one topic's landing area into its raw table."""

    def __init__(self, lake: Lake, topic: str):
        self._spark = lake.spark
        self._raw = lake.raw
        self._name = RAW_TABLES[topic]
        self._table = lake.raw.location(self._name)
        self._landing = lake.landing / topic
        self._files = LandedFiles(self._landing, schemas.TABLES[self._name])
        self._archive = lake.archive / topic
        self._log = lake.load_log / topic

    def create(self, history: Tables | None = None) -> None:
        """Create the table if it does not exist, optionally starting from historical events."""
        initial_partition = self._table / f"{LOAD_RUN}=0"
        if initial_partition.is_complete():
            return
        if history:
            self._raw.continue_from(history, self._name)
        write_whole(
            create_empty_df(self._spark, f"{self._files.schema}, source_file string"),
            initial_partition,
        )

    def copy_in(self, history: Tables | None = None) -> None:
        """Create the table and copy historical events into the lake so they can be rewritten."""
        self.create(history)
        if self._raw.has_history(self._name):
            staging_dir = f"_draft-{uuid.uuid4().hex}"
            historical_events = self._raw.read_by_load(self._name).where(
                F.col(LOAD_RUN) == 0
            )
            historical_events.drop(LOAD_RUN).write.parquet(
                (self._table / staging_dir).path
            )
            self._table.move(staging_dir, self._table / HISTORY_PARTITION)

    def load(self) -> list[str]:
        """Load all new Parquet files from completed folders and return the unreadable files."""
        self.create()
        files = self._not_yet_loaded(self._files.ready())
        if not files:
            return []
        unreadable = self._files.unopenable(files)
        try:
            self._append(files - unreadable)
        except READ_ERRORS:
            corrupt = self._files.damaged_inside(files - unreadable)
            if not corrupt:
                raise
            unreadable |= corrupt
            self._append(files - unreadable)
        self._report(sorted(unreadable))
        self._move_to_archive(files - unreadable)
        return sorted(unreadable)

    def read(self) -> DataFrame:
        """Read the loaded rows with lineage columns `load_run`, `source_file` and `landing_date`."""
        loaded = self._raw.read_by_load(self._name).where(F.col(LOAD_RUN) > 0)
        return loaded.withColumn("landing_date", _landing_date())

    def status(self) -> DataFrame:
        """Return the load status, loaded row count and failed file count per landing date.

        The status is 'waiting', 'partial' or 'loaded'.
        """
        folders = self._files.folders()
        folder_rows = [
            {"source_file": name, "waiting": not folders[name]} for name in folders
        ]
        # Escape "+" first: it is literal in a URI, but form decoding would turn it into a space.
        decoded_path = F.url_decode(F.replace("source_file", F.lit("+"), F.lit("%2B")))
        loaded_counts = (
            self.read()
            .groupBy("source_file")
            .count()
            .withColumn("source_file", decoded_path)
        )
        logged_failures = read_log(self._log, "source_file string").distinct()
        file_status = loaded_counts.join(
            logged_failures, "source_file", "full"
        ).withColumn("failed", F.isnull("count"))
        folder_status = create_literal_df(
            self._spark, folder_rows, "source_file string, waiting boolean"
        )
        combined = folder_status.unionByName(file_status, allowMissingColumns=True)
        status = F.when(F.bool_or("waiting"), "waiting").when(
            F.bool_or("failed"), "partial"
        )
        return combined.groupBy(_landing_date().alias("landing_date")).agg(
            status.otherwise("loaded").alias("status"),
            F.coalesce(F.sum("count"), F.lit(0)).alias("raw_rows"),
            F.count_if("failed").alias("failed_files"),
        )

    def _not_yet_loaded(self, files: set[str]) -> set[str]:
        """Exclude already loaded files, archiving any that the last load left unarchived."""
        last_load = self._raw.last_load(self._name)
        if not files or last_load == 0:
            return files
        folders = {name.rpartition("/")[0] for name in files}
        redelivered = files & {
            name for folder in folders for name in self._archive.find(f"{folder}/*")
        }
        for name in redelivered:
            log.warning(
                "%s/%s was loaded before and stays where it is",
                self._landing.path,
                name,
            )
        unarchived = (files - redelivered) & collect_source_files(
            self.read().where(F.col(LOAD_RUN) == last_load)
        )
        self._move_to_archive(unarchived)
        return files - redelivered - unarchived

    def _append(self, files: set[str]) -> None:
        if files:
            load_number = self._raw.last_load(self._name) + 1
            df = self._files.read(files).withColumn(LOAD_RUN, F.lit(load_number))
            swap_partitions(df, self._table, LOAD_RUN)

    def _move_to_archive(self, files: set[str]) -> None:
        moves = [
            partial(self._landing.move, name, self._archive / name) for name in files
        ]
        run_in_parallel(self._spark, moves)

    def _report(self, unreadable: Sequence[str]) -> None:
        for name in unreadable:
            log.error(
                "%s/%s is unreadable and stays where it is", self._landing.path, name
            )
        if unreadable:
            lines = "\n".join(json.dumps({"source_file": name}) for name in unreadable)
            self._log.write_text(f"{uuid.uuid4().hex}.json", lines)


def _landing_date() -> Column:
    return F.regexp_extract("source_file", "^date=([^/]+)", 1).try_cast("date")
