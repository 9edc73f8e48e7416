"""Builders for small raw test tables. All people, cards and tokens are synthetic."""

import json
import re
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coursepulse.schemas import PLATFORM_TABLES, TABLES
from coursepulse.sources.folders import Folder
from coursepulse.sources.tables import Tables
from coursepulse.sources.topics import ParquetTopics

# The Friday before daylight saving time starts in the test session's time zone.
START = datetime(2025, 3, 7)

# The next load (the `later_*` tables) uses boolean flag columns, as a real database would.
FIXTURE_TABLES = TABLES | {
    f"later_{name}": re.sub(
        "(deleted|emailstop|visible) bigint", r"\1 boolean", TABLES[name]
    )
    for name in ("topic_records", *PLATFORM_TABLES)
}


def at(seconds: float | None) -> datetime | None:
    """Return `START` plus `seconds` as a naive UTC datetime."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def epoch(seconds: float) -> int:
    return int(at(seconds).replace(tzinfo=UTC).timestamp())


def make_event(name, user, time, course=None, *, arrived=None, **more) -> dict:
    arrived_at = at(arrived if arrived is not None else time or 0)
    row = {
        "eventname": name,
        "userid": user,
        "courseid": course,
        "timecreated": at(time),
    }
    return {**row, "arrived_at": arrived_at, **more}


def charge(
    event_id, time, amount=1000, *, user="1", item="1", arrived=None, **more
) -> dict:
    fields = {
        "amount": amount,
        "paid": True,
        "metadata": {"userid": user, "itemid": item},
        **more,
    }
    arrived_at = at(arrived if arrived is not None else time or 0)
    row = {"id": event_id, "created": at(time), "data": {"object": fields}}
    return {**row, "arrived_at": arrived_at}


def make_event_json(name, user, time, course=None, **more) -> str:
    fields = {
        "eventname": name,
        "userid": user,
        "courseid": course,
        "timecreated": epoch(time),
    }
    return json.dumps(fields | more)


def make_charge_json(event_id, time, amount=1000, *, user="1", item="1", **more) -> str:
    fields = {
        "amount": amount,
        "paid": True,
        "metadata": {"userid": user, "itemid": item},
        **more,
    }
    return json.dumps(
        {"id": event_id, "created": epoch(time), "data": {"object": fields}}
    )


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(FIXTURE_TABLES[table]))


def write_rows(path: Path, table: str, rows: list[dict], **options) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write atomically so that a running stream never reads a partial file.
    temp_path = path.with_name("_draft")
    pq.write_table(
        pa.Table.from_pylist(rows, _arrow_schema(table)), temp_path, **options
    )
    temp_path.replace(path)


def local(folder: Folder) -> Path:
    return Path(folder.path.removeprefix("file:"))


def list_data_files(folder: Folder) -> set[str]:
    """List a folder's Parquet files recursively. Files that Spark rewrites get new names."""
    root = local(folder)
    return {
        str(path.relative_to(root))
        for path in root.rglob("*.parquet")
        if path.is_file()
    }


class SiteFixture:
    """A folder of raw tables. Each append writes a new file, which streams pick up as new data."""

    def __init__(self, spark: SparkSession, root: Path):
        self.path = str(root)
        self.tables = Tables(spark, self.path)
        self.topics = ParquetTopics(self.tables.location("topic_records"))
        self._counts = Counter()
        for table in FIXTURE_TABLES:
            self.add(table)

    def add(self, table: str, *rows: dict) -> None:
        self._counts[table] += 1
        self.change_last(table, *rows)

    def change_last(self, table: str, *rows: dict) -> None:
        """Overwrite the table's most recent file with `rows`."""
        path = Path(
            self.path, f"{table}.parquet", f"part-{self._counts[table]}.parquet"
        )
        write_rows(path, table, list(rows))

    def send(
        self, topic: str, *payloads: str | None, partition=0, time=0, prefix=""
    ) -> None:
        """Append payloads to a topic partition, starting at its next offset."""
        records = self._records((topic, partition), payloads, time)
        self.add(
            f"{prefix}topic_records",
            *[{**record, "topic": topic} for record in records],
        )

    def post(self, sender: str, *payloads: str | None) -> None:
        records = self._records(("inbound", 0), payloads, 0)
        self.add(
            "inbound_messages", *[{**record, "sender": sender} for record in records]
        )

    def _records(
        self, topic_partition: tuple[str, int], payloads, time: float
    ) -> list[dict]:
        start_offset = self._counts[topic_partition]
        self._counts[topic_partition] += len(payloads)
        common_fields = {"partition_id": topic_partition[1], "received_at": at(time)}
        return [
            {**common_fields, "record_offset": offset, "payload": payload}
            for offset, payload in enumerate(payloads, start_offset)
        ]


def delete_last_commit(job_folder: Folder) -> None:
    """Simulate a query crashing after writing its last batch but before committing it."""
    commits_dir = local(job_folder) / "checkpoint/commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
