import contextlib
import itertools
import shutil
from datetime import date
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from coursepulse.definitions import load_sql
from coursepulse.domain import COURSE_VIEW, LOGIN
from coursepulse.functions.times import DAY
from coursepulse.plans.ingest.compaction import compact
from coursepulse.plans.ingest.landing import Landing
from coursepulse.plans.warehouse.daily import run_daily_load, update_marts
from coursepulse.plans.warehouse.dimensions import build_calendar
from coursepulse.plans.warehouse.learning_fact import LearningFact
from coursepulse.plans.warehouse.payment_fact import PaymentFact
from coursepulse.plans.warehouse.staging import STAGED_TABLES, staged
from coursepulse.sources import partitions
from coursepulse.sources.database import ParquetDatabase
from coursepulse.sources.dated import DatePartitionedTable
from coursepulse.sources.folders import Folder
from coursepulse.sources.lake import Lake
from coursepulse.sources.partitions import swap_partitions
from tests.building import (
    charge,
    make_charge_json,
    list_data_files,
    make_event,
    make_event_json,
    local,
)
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql

FRIDAY, SATURDAY, SUNDAY = (date(2025, 3, day) for day in (7, 8, 9))
WRITE_METHODS = ("swap_partitions", "write_whole")


@pytest.fixture
def learning(site, folder):
    site.add("courses", {"id": 5, "category": 9})
    site.add("course_categories", {"id": 9})
    return LearningFact(
        folder, site.tables.read("courses"), site.tables.read("course_categories")
    )


@pytest.fixture
def payments(site, folder):
    return PaymentFact(
        folder, site.tables.read("enrol_methods"), site.tables.read("courses")
    )


def stage_learning_events(site, *rows):
    site.add("learning_events", *rows)
    return staged(site.tables, "learning_events")


def stage_charge_events(site, *rows):
    site.add("charge_events", *rows)
    return staged(site.tables, "charge_events")


def stored(fact, *columns):
    return collect_sorted_rows(fact.table.read().select(*columns))


def test_calendar(spark):
    days = collect_sorted_rows(build_calendar(spark))
    assert len(days) == 366 and days[-1][0] == date(2026, 1, 1)
    assert days[3] == (
        *(date(2025, 1, 4), "2025-01-04", "Saturday", "Sat"),
        *("2025-01", "January", "2025", 2025, "Weekend"),
    )
    assert [day[-1] for day in days].count("Weekday") == 262


def test_learning_fact_is_partitioned_by_date_and_clustered(site, learning, folder):
    rows = [
        make_event(name, user_id, 0, 5)
        for user_id in (3, 1, 2)
        for name in (LOGIN, COURSE_VIEW)
    ]
    learning.rebuild(
        stage_learning_events(
            site, *rows, make_event(LOGIN, 1, DAY), make_event(LOGIN, 1, None)
        )
    )
    assert learning.table.dates() == [FRIDAY, SATURDAY]
    friday_partition = folder / f"date_key={FRIDAY}"
    (name,) = list_data_files(friday_partition)
    assert pq.read_table(local(friday_partition) / name)["user_id"].to_pylist() == [
        1,
        2,
        3,
        1,
        2,
        3,
    ]


def test_append_loads_only_newer_events_and_preserves_other_partitions(
    site, learning, folder
):
    learning.append_newer(
        stage_learning_events(site, make_event(LOGIN, 1, 0), make_event(LOGIN, 2, 60)),
        1,
    )
    ids_before = stored(learning, "user_id", "event_id")
    files_before = list_data_files(folder)

    late_event = make_event(LOGIN, 3, 30)
    same_time_event = make_event(LOGIN, 4, 60)
    null_time_event = make_event(LOGIN, 5, None)
    events_df = stage_learning_events(
        site,
        late_event,
        same_time_event,
        null_time_event,
        *[make_event(LOGIN, 6, DAY)] * 2,
    )
    for run_id in (2, 2, 3):
        learning.append_newer(events_df, run_id)
    assert stored(learning, "user_id", "load_run") == [(1, 1), (2, 1), (6, 2), (6, 2)]
    assert stored(learning, "user_id", "event_id")[:2] == ids_before
    assert len(set(stored(learning, "event_id"))) == 4
    assert {
        name for name in list_data_files(folder) if str(FRIDAY) in name
    } == files_before


def test_orphaned_task_files_are_not_committed_by_next_write(site, learning, folder):
    learning.rebuild(stage_learning_events(site, make_event(LOGIN, 1, 0)))
    orphaned_task_dir = local(folder) / "_temporary/0/task_1"
    shutil.copytree(
        local(folder) / f"date_key={FRIDAY}", orphaned_task_dir / f"date_key={SUNDAY}"
    )
    learning.append_newer(stage_learning_events(site, make_event(LOGIN, 2, DAY)), 2)
    assert stored(learning, "user_id", "date_key") == [(1, FRIDAY), (2, SATURDAY)]


def test_fact_with_only_null_timestamps_is_rebuilt(site, learning):
    learning.append_newer(stage_learning_events(site, make_event(LOGIN, 1, None)), 1)
    learning.append_newer(stage_learning_events(site, make_event(LOGIN, 2, 0)), 2)
    assert stored(learning, "user_id", "load_run") == [(1, 2), (2, 2)]


def test_backfill_adds_only_missing_rows_including_duplicates(site, learning, folder):
    view_event = make_event(COURSE_VIEW, 1, 0, 5)
    learning.rebuild(stage_learning_events(site, view_event, make_event(LOGIN, 2, DAY)))
    ids_before = set(stored(learning, "event_id"))
    saturday_files = list_data_files(folder / f"date_key={SATURDAY}")

    events_df = stage_learning_events(
        site, view_event, view_event, make_event(None, None, None)
    )
    learning.add_missing(events_df, 2)
    assert stored(learning, "user_id", "category_id", "load_run") == [
        (None, None, 2),
        (1, 9, 1),
        (1, 9, 2),
        (1, 9, 2),
        (2, None, 1),
    ]
    assert (
        ids_before < set(stored(learning, "event_id"))
        and len(set(stored(learning, "event_id"))) == 5
    )
    assert list_data_files(folder / f"date_key={SATURDAY}") == saturday_files

    files_before = list_data_files(folder)
    learning.add_missing(events_df, 3)
    assert list_data_files(folder) == files_before


def test_upsert_moves_updated_payments_and_preserves_other_partitions(
    site, payments, folder
):
    payments.upsert(
        stage_charge_events(site, charge("a", 0), charge("b", DAY), charge("c", None)),
        1,
    )
    saturday_files = list_data_files(folder / f"date_key={SATURDAY}")
    updated_charges = [charge(charge_id, 2 * DAY, 700) for charge_id in "ac"]
    charges_df = stage_charge_events(
        site, *updated_charges, charge("b", DAY, 5, arrived=3 * DAY, paid=False)
    )
    payments.upsert(charges_df, 2)
    assert stored(
        payments, "payment_id", "date_key", "amount", "first_run", "last_run"
    ) == [
        ("a", SUNDAY, 700, 1, 2),
        ("b", SATURDAY, 1000, 1, 1),
        ("c", SUNDAY, 700, 1, 2),
    ]
    assert list_data_files(folder / f"date_key={SATURDAY}") == saturday_files

    files_before = list_data_files(folder)
    payments.upsert(charges_df, 2)
    assert list_data_files(folder) == files_before


def test_merge_newer_skips_late_charges_and_is_idempotent(site, payments, folder):
    payments.merge_newer(stage_charge_events(site, charge("a", 0), charge("b", 60)), 1)
    charges_df = stage_charge_events(
        site, charge("a", DAY, 700), charge("late", 30, arrived=DAY)
    )
    payments.merge_newer(charges_df, 2)
    expected = [("a", SATURDAY, 700, 2), ("b", FRIDAY, 1000, 1)]
    assert stored(payments, "payment_id", "date_key", "amount", "last_run") == expected

    files_before = list_data_files(folder)
    payments.merge_newer(charges_df, 2)
    assert list_data_files(folder) == files_before


def test_upsert_write_failure_leaves_table_unchanged(site, payments):
    def swap_with_failing_task(df, *args):
        swap_partitions(
            df.withColumn("amount", F.raise_error("lost").cast("bigint")), *args
        )

    payments.upsert(stage_charge_events(site, charge("a", 0)), 1)
    charges_df = stage_charge_events(site, charge("a", 0, 700, arrived=DAY))
    with patch.object(partitions, "swap_partitions", swap_with_failing_task):
        with pytest.raises(PySparkException, match="lost"):
            payments.upsert(charges_df, 2)
    assert stored(payments, "amount") == [(1000,)]


@pytest.mark.parametrize("merge", [PaymentFact.upsert, PaymentFact.merge_newer])
def test_merge_interrupted_after_any_write_leaves_table_unchanged(
    site, payments, merge
):
    def inject_failure_after(write_fn):
        def wrapper(*args):
            write_fn(*args)
            next(remaining_writes)

        return wrapper

    merge(payments, stage_charge_events(site, charge("a", 0), charge("b", None)), 1)
    rows_before = collect_sorted_rows(payments.table.read())
    charges_df = stage_charge_events(site, charge("a", DAY))
    patched_writers = {
        name: inject_failure_after(getattr(partitions, name)) for name in WRITE_METHODS
    }
    # Each attempt allows one more write and must first roll back the previous partial merge.
    for allowed_writes in itertools.count():
        remaining_writes = iter(range(allowed_writes))
        with patch.multiple(partitions, **patched_writers), contextlib.suppress(
            StopIteration
        ):
            merge(payments, charges_df, 2)
            break
        assert collect_sorted_rows(payments.table.read()) == rows_before
    assert allowed_writes >= 3
    expected = [("a", SATURDAY, 1), ("b", None, 1)]
    assert stored(payments, "payment_id", "date_key", "first_run") == expected


def test_compaction_keeps_all_columns_in_one_file_per_date(site, folder):
    for arrival_time in range(5):
        site.add(
            "learning_events",
            make_event(LOGIN, 1, 0, arrived=arrival_time),
            make_event(LOGIN, arrival_time, DAY),
        )
    events_df = site.tables.read("learning_events")
    compacted_df = compact(events_df, "timecreated", folder)
    assert compacted_df.columns == [*events_df.columns, "copies", "date_key"]
    assert (compacted_df.count(), len(list_data_files(folder))) == (6, 2)


def test_daily_load_stops_on_failure_and_reruns_without_loss_or_duplicates(
    site, folder
):
    lake = Lake(folder)

    def run_load():
        return run_daily_load(
            Landing(site.topics, lake), ParquetDatabase(site.tables), site.tables
        )

    def fail_on_archive_move(source, name, target, original_move=Folder.move):
        if target.path.startswith(lake.archive.path):
            raise OSError
        original_move(source, name, target)

    site.add("learning_events", make_event(LOGIN, 1, 0))
    site.add("charge_events", charge("a", 0))
    site.send("learning", *[make_event_json(LOGIN, 2, DAY)] * 2, "bad")
    site.send("payments", make_charge_json("b", DAY), time=DAY)
    with patch.object(Folder, "move", fail_on_archive_move), pytest.raises(OSError):
        run_load()
    assert not lake.staging.exists() and not lake.marts.exists()
    assert_tables_equal(run_load(), run_sql(load_sql("daily_batch_run"), site.path))
    assert lake.staging.find("*") == sorted(STAGED_TABLES)
    assert len(lake.marts.find("dim_*")) == 5

    site.send("learning", make_event_json(LOGIN, 3, -DAY), time=2 * DAY)
    site.send("payments", make_charge_json("a", DAY, 700), time=2 * DAY)
    assert_tables_equal(run_load(), run_sql(load_sql("daily_batch_run"), site.path))

    fact_files = {
        name for name in list_data_files(lake.marts) if name.startswith("fact_")
    }
    assert_tables_equal(run_load(), run_sql(load_sql("daily_batch_run"), site.path))
    assert fact_files == {
        name for name in list_data_files(lake.marts) if name.startswith("fact_")
    }


@pytest.fixture
def daily(site, folder):
    """Provide a daily load runner that returns actual totals and expected full-load totals."""
    site.add("learning_events", make_event(LOGIN, 1, 0, 5))
    site.add("charge_events", charge("a", 0))

    def run_load(full_refresh=False):
        lander = Landing(site.topics, Lake(folder))
        totals_df = run_daily_load(
            lander, ParquetDatabase(site.tables), site.tables, full_refresh
        )
        return collect_sorted_rows(totals_df), collect_sorted_rows(
            run_sql(load_sql("daily_batch_run"), site.path)
        )

    return run_load


def test_subsequent_loads_are_incremental_until_full_refresh(site, folder, daily):
    def list_event_files():
        return {name for name in list_data_files(folder) if "learning_events/" in name}

    daily()
    assert not any(
        pq.read_metadata(path).num_rows for path in local(folder).glob("raw/*/*/part*")
    )
    files_before = list_event_files()
    site.add("courses", {"id": 5, "category": 9})
    site.add("course_categories", {"id": 9})
    site.send(
        "learning",
        make_event_json(LOGIN, 2, 0, 5),
        make_event_json(LOGIN, 2, 700 * DAY),
    )
    totals, _ = daily()
    assert files_before < list_event_files() and totals[0] == (
        "learning",
        FRIDAY,
        2,
        2,
        1,
        0,
    )
    assert Lake(folder).raw.read("learning_events").count() == 3
    assert pq.read_table(local(folder) / "marts/dim_date").num_rows == 366 + 365

    totals, expected = daily(full_refresh=True)
    assert totals == expected and not files_before & list_event_files()


@pytest.mark.parametrize("layer", ["staging", "marts"])
def test_failure_between_writing_and_recording_load_creates_no_duplicates(
    site, daily, layer
):
    def fail_note_load_in_layer(
        table, load_id, original_note_load=DatePartitionedTable.note_load
    ):
        if f"/{layer}/" in table.folder.path:
            raise OSError
        original_note_load(table, load_id)

    daily()
    site.send("learning", *[make_event_json(LOGIN, 1, 0, 5)] * 2)
    site.send("payments", make_charge_json("a", DAY, 700), time=DAY)
    with patch.object(
        DatePartitionedTable, "note_load", fail_note_load_in_layer
    ), pytest.raises(OSError):
        daily()
    site.send("learning", make_event_json(LOGIN, 2, DAY))
    totals, expected = daily()
    assert totals == expected


def test_partition_lost_during_swap_is_restored(site, daily):
    def delete_partition_and_fail(df, table_folder, partition_column):
        if partition_column != "date_key":
            return swap_partitions(df, table_folder, partition_column)
        shutil.rmtree(local(table_folder) / f"{partition_column}={FRIDAY}")
        raise OSError

    daily()
    site.send("payments", make_charge_json("b", 60), time=60)
    with patch.object(
        partitions, "swap_partitions", delete_partition_and_fail
    ), pytest.raises(OSError):
        daily()
    totals, expected = daily()
    assert totals == expected


def test_marts_are_not_built_from_incomplete_staging(folder):
    with pytest.raises(ValueError, match="not complete"):
        update_marts(Lake(folder))
