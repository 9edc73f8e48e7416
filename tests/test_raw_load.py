from datetime import date
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from coursepulse.domain import LOGIN
from coursepulse.plans.ingest.raw_load import RawLoader
from coursepulse.schemas import TABLES
from coursepulse.sources.folders import Folder
from coursepulse.sources.lake import Lake
from tests.building import list_data_files, make_event, local, write_rows
from tests.comparing import collect_sorted_rows

FIRST, SECOND, THIRD = (f"date=2025-03-0{day}/hour=07" for day in (1, 2, 3))


@pytest.fixture
def lake(folder):
    return Lake(folder)


@pytest.fixture
def loader(lake):
    return RawLoader(lake, "learning")


@pytest.fixture
def land(lake):
    def write_landing_file(relative_path, *user_ids, complete=True, **options):
        path = local(lake.landing / "learning") / relative_path
        write_rows(
            path,
            "learning_events",
            [make_event(LOGIN, user_id, 0) for user_id in user_ids],
            **options,
        )
        if complete:
            path.with_name("_SUCCESS").touch()
        return path

    return write_landing_file


def read_loaded_user_ids(lake):
    return [
        user_id
        for (user_id,) in collect_sorted_rows(
            lake.raw.read("learning_events").select("userid")
        )
    ]


def test_new_table_is_empty_with_declared_schema(spark, lake):
    RawLoader(lake, "payments").load()
    stored_df = spark.read.parquet(lake.raw.location("charge_events").path)
    assert stored_df.isEmpty()
    assert stored_df.drop("source_file", "load_run").schema == StructType.fromDDL(
        TABLES["charge_events"]
    )


def test_folders_are_loaded_once_and_only_when_complete(lake, loader, land):
    names = [
        f"{FIRST}/a b+[1]%20.parquet",
        f"{FIRST}/empty.parquet",
        f"{SECOND}/run=4/b.parquet",
    ]
    land(names[0], 1, 1, None)
    land(names[1])
    land(names[2], 2)
    pending_path = land(f"{THIRD}/c.parquet", 3, complete=False)
    assert loader.load() == loader.load() == []
    assert read_loaded_user_ids(lake) == [None, 1, 1, 2]
    assert list_data_files(lake.archive) == {f"learning/{name}" for name in names}
    assert collect_sorted_rows(loader.status()) == [
        (date(2025, 3, 1), "loaded", 3, 0),
        (date(2025, 3, 2), "loaded", 1, 0),
        (date(2025, 3, 3), "waiting", 0, 0),
    ]

    pending_path.with_name("_SUCCESS").touch()
    loader.load()
    assert read_loaded_user_ids(lake) == [None, 1, 1, 2, 3]
    assert list_data_files(lake.landing) == set()


def test_unreadable_files_remain_in_landing_and_add_no_rows(lake, loader, land):
    valid_path = land(f"{FIRST}/good.parquet", 1)
    # Intentionally invalid files: plain text, zero bytes, a type mismatch, and a corrupt second row group.
    valid_path.with_name("notes.txt").write_text("plain text")
    valid_path.with_name("text.parquet").write_text("plain text")
    valid_path.with_name("void.parquet").touch()
    pq.write_table(pa.table({"userid": ["one"]}), valid_path.with_name("typed.parquet"))
    corrupt_path = land(f"{FIRST}/torn.parquet", 7, 8, row_group_size=1)
    with corrupt_path.open("r+b") as file:
        file.seek(
            pq.read_metadata(corrupt_path).row_group(1).column(0).data_page_offset
        )
        file.write(b"\xff" * 16)

    unreadable_files = [
        f"{FIRST}/{name}.parquet" for name in ("text", "torn", "typed", "void")
    ]
    assert loader.load() == loader.load() == unreadable_files
    assert read_loaded_user_ids(lake) == [1]
    assert list_data_files(lake.landing / "learning") == set(unreadable_files)
    assert valid_path.with_name("notes.txt").exists()
    assert collect_sorted_rows(loader.status()) == [(date(2025, 3, 1), "partial", 1, 4)]


def test_repaired_file_is_loaded_and_no_longer_reported(lake, loader, land):
    land(f"{FIRST}/a.parquet").write_text("plain text")
    loader.load()
    land(f"{FIRST}/a.parquet", 1)
    loader.load()
    assert collect_sorted_rows(loader.status()) == [(date(2025, 3, 1), "loaded", 1, 0)]


def test_retry_after_archive_failure_does_not_duplicate_rows(lake, loader, land):
    land(f"{FIRST}/a b+.parquet", 1)
    with patch.object(Folder, "move", side_effect=OSError), pytest.raises(OSError):
        loader.load()
    land(f"{SECOND}/b.parquet", 2)
    loader.load()
    assert read_loaded_user_ids(lake) == [1, 2]
    assert list_data_files(lake.landing) == set()


def test_redelivered_file_is_not_reloaded(lake, loader, land):
    for partition_dir, user_id in ((FIRST, 1), (SECOND, 2), (FIRST, 1)):
        land(f"{partition_dir}/a.parquet", user_id)
        loader.load()
    assert read_loaded_user_ids(lake) == [1, 2]
