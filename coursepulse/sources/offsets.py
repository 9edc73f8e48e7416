"""Per-topic offset tracking for batch ingestion."""

import json
from collections import defaultdict
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from coursepulse import schemas
from coursepulse.sources.folders import Folder
from coursepulse.sources.tables import create_literal_df
from coursepulse.sources.topics import Offsets

_PLANNED = "planned"
_COMMITTED = "stored"


def collect_offsets_by_topic(offsets_df: DataFrame) -> defaultdict[str, dict[int, int]]:
    """Collect an offsets table (one row per topic and partition) into a nested dict."""
    by_topic = defaultdict(dict)
    for row in offsets_df.collect():
        by_topic[row.topic][row.partition_id] = row.next_offset
    return by_topic


@dataclass(frozen=True)
class Run:
    """A numbered batch read of a topic, with its offset range and landing folder."""

    topic: str
    number: int
    folder: str
    start: Offsets
    end: Offsets

    @property
    def offsets_after(self) -> Offsets:
        """The offsets to resume from. Partitions with no records read keep their start offset."""
        return {**self.start, **self.end}


class OffsetStore:
    """Write-ahead offset log with one small file per topic and run, renamed on commit.

    An interrupted run leaves its plan file behind, so the next run can retry the same offset
    range with the same landing folder. Topics never share a file.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def adopt(self, offsets_df: DataFrame) -> None:
        """Import a previous consumer's offsets for topics that have no committed run."""
        for topic, partition_offsets in collect_offsets_by_topic(offsets_df).items():
            if self.last_run(topic) is None:
                self._write(Run(topic, 0, "", partition_offsets, {}), _COMMITTED)

    def last_run(self, topic: str) -> Run | None:
        return self._newest(topic, _COMMITTED)

    def unfinished_run(self, topic: str) -> Run | None:
        return self._newest(topic, _PLANNED)

    def offsets(self, topic: str) -> Offsets:
        run = self.last_run(topic)
        return run.offsets_after if run else {}

    def plan(self, run: Run) -> None:
        self._write(run, _PLANNED)

    def commit(self, run: Run) -> None:
        self._folder.move(
            _file_name(run, _PLANNED), self._folder / _file_name(run, _COMMITTED)
        )

    def table(self) -> DataFrame:
        """Return the latest committed offset for every topic and partition."""
        topics = {
            name.partition("/")[0] for name in self._folder.find(f"*/*.{_COMMITTED}")
        }
        rows = [
            {"topic": topic, "partition_id": partition, "next_offset": offset}
            for topic in topics
            for partition, offset in self.offsets(topic).items()
        ]
        return create_literal_df(
            self._folder.spark, rows, schemas.TABLES["stored_offsets"]
        )

    def _write(self, run: Run, state: str) -> None:
        self._folder.write_text(_file_name(run, state), json.dumps(asdict(run)))

    def _newest(self, topic: str, state: str) -> Run | None:
        run_files = self._folder.find(f"{topic}/*.{state}")
        if not run_files:
            return None
        fields = json.loads(self._folder.read_text(run_files[-1]))
        for bound in ("start", "end"):
            fields[bound] = {
                int(partition): offset for partition, offset in fields[bound].items()
            }
        return Run(**fields)


def _file_name(run: Run, state: str) -> str:
    return f"{run.topic}/{run.number:010d}.{state}"
