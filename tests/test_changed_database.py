"""Tests for change logging, restatement and erasure after the platform database changes."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from coursepulse.domain import LOGIN
from coursepulse.functions.times import DAY
from coursepulse.plans.ingest import erasure
from coursepulse.plans.ingest.changes import log_changes, snapshot_change_log
from coursepulse.plans.ingest.landing import Landing
from coursepulse.plans.ingest.raw_load import RAW_TABLES, RawLoader
from coursepulse.plans.warehouse.anonymising import erase_from_warehouse
from coursepulse.plans.warehouse.daily import run_daily_load
from coursepulse.plans.warehouse.marts import Marts
from coursepulse.plans.warehouse.reloads import reload_database, restate
from coursepulse.plans.warehouse.staging import EVENT_TABLES, Staging
from coursepulse.schemas import PLATFORM_TABLES
from coursepulse.sources import partitions
from coursepulse.sources.database import ParquetDatabase
from coursepulse.sources.lake import Lake
from tests.building import charge, make_charge_json, list_data_files, make_event, local
from tests.comparing import collect_sorted_rows


def test_change_log_matches_row_by_row_diff(spark, sample_dir):
    def read_rows_by_id(table_name):
        rows = pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()
        return {row["id"]: row | {"password": None, "secret": None} for row in rows}

    expected = []
    for table_name in PLATFORM_TABLES:
        old, new = read_rows_by_id(table_name), read_rows_by_id(f"later_{table_name}")
        expected += [
            (table_name, key, "deleted", None) for key in old.keys() - new.keys()
        ]
        expected += [
            (table_name, key, "inserted", None) for key in new.keys() - old.keys()
        ]
        for key in old.keys() & new.keys():
            if changed_columns := sorted(
                c for c in old[key] if old[key][c] != new[key][c]
            ):
                expected.append((table_name, key, "updated", ",".join(changed_columns)))
    assert collect_sorted_rows(snapshot_change_log(spark, sample_dir)) == sorted(
        expected
    )


def test_snapshot_diff_is_logged_once_with_old_and_new_values(site, folder):
    site.add(
        "courses", {"id": 1, "fullname": "", "visible": 1}, {"id": 2, "visible": 1}
    )
    site.add("later_courses", {"id": 1, "visible": False}, {"id": 2, "visible": True})
    old_db = ParquetDatabase(site.tables)
    new_db = ParquetDatabase(site.tables.later())
    (entry,) = log_changes(old_db, new_db, folder).collect()
    assert list(map(tuple, entry.cells)) == [
        ("fullname", "", None),
        ("visible", "1", "0"),
    ]
    files = list_data_files(folder)
    log_changes(old_db, new_db, folder)
    assert (
        log_changes(new_db, new_db, folder).isEmpty()
        and list_data_files(folder) == files
    )


@pytest.mark.parametrize("layer", ["raw", "staging", "marts"])
def test_reload_failure_after_partition_swap_preserves_previous_table(
    site, folder, layer
):
    def swap_then_fail(df, table, column, original_swap=partitions.swap_partitions):
        original_swap(df, table, column)
        if f"/{layer}/" in table.path:
            raise OSError

    lake = Lake(folder)
    read_users = {
        "raw": lambda: lake.raw.read("platform_users"),
        "staging": lambda: Staging(lake.raw, lake.staging).read("platform_users"),
        "marts": lambda: Marts(lake.marts).dimension("dim_user"),
    }[layer]
    site.add("platform_users", {"id": 1, "deleted": 0, "username": "old"})
    site.add("later_platform_users", {"id": 1, "deleted": False, "username": "new"})
    reload_database(ParquetDatabase(site.tables), lake)
    with patch.object(partitions, "swap_partitions", swap_then_fail), pytest.raises(
        OSError
    ):
        with patch("time.sleep"):
            reload_database(ParquetDatabase(site.tables.later()), lake)
    assert read_users().first().username == "old"
    reload_database(ParquetDatabase(site.tables.later()), lake)
    assert collect_sorted_rows(read_users().select("username")) == [("new",)]


def test_restate_is_idempotent_and_preserves_ids_and_unaffected_partitions(
    site, folder
):
    marts = Marts(folder)
    site.add("course_categories", {"id": 8}, {"id": 9})
    site.add("enrol_methods", {"id": 1, "courseid": 5})
    site.add("courses", {"id": 5, "category": 8}, {"id": 6, "category": 8})
    site.add(
        "learning_events",
        *[make_event(LOGIN, 1, *args) for args in ((0, 5), (0, 6), (DAY, 6))],
    )
    site.add("charge_events", charge("a", None))
    marts.rebuild_facts(site.tables)
    before = [
        collect_sorted_rows(fact.read().drop("category_id"))
        for fact in (marts.learning, marts.payments)
    ]
    unaffected_files = {
        name for name in list_data_files(folder) if "2025-03-08" in name
    }

    site.change_last("courses", {"id": 5, "category": 9}, {"id": 6, "category": 8})
    restate(marts, site.tables)
    fact_dfs = [marts.learning.read(), marts.payments.read()]
    assert [collect_sorted_rows(df.drop("category_id")) for df in fact_dfs] == before
    assert [collect_sorted_rows(df.select("category_id")) for df in fact_dfs] == [
        [(8,), (8,), (9,)],
        [(9,)],
    ]
    files = list_data_files(folder)
    restate(marts, site.tables)
    assert unaffected_files < files == list_data_files(folder)


def test_erasure_removes_pii_from_raw_files_and_recovers_from_failure(site, folder):
    # All personal data in this test is synthetic.
    lake = Lake(folder)
    database = ParquetDatabase(site.tables)
    site.add("platform_users", {"id": 1, "deleted": 1}, {"id": 2, "deleted": 0})
    deleted_user_event = make_event(
        LOGIN, 1, 0, other={"username": "Quinlan"}, extra="Quinlan"
    )
    site.add(
        "learning_events",
        deleted_user_event,
        make_event(LOGIN, 2, 0, relateduserid=1, objectid=1, extra="kept"),
    )
    site.add(
        "charge_events", charge("a", 0, user="2", billing_details={"name": "Other"})
    )
    billing = {"billing_details": {"name": "Quinlan"}}
    site.send("payments", make_charge_json("b", 0, 700, user=" +01", **billing))
    loaded_df = run_daily_load(Landing(site.topics, lake), database, site.tables)
    totals = collect_sorted_rows(loaded_df.drop("users"))
    deleted_accounts = erasure.find_deleted_accounts(database, database)
    with pytest.raises(ValueError, match="outside this lake"):
        erasure.erase_accounts(lake.raw, deleted_accounts)
    for topic in RAW_TABLES:
        RawLoader(lake, topic).copy_in()

    def fail_on_charge_events(df, table, column):
        if "charge_events" in table.path:
            raise OSError
        partitions.swap_partitions(df, table, column)

    with patch.object(erasure, "swap_partitions", fail_on_charge_events), pytest.raises(
        OSError
    ):
        erasure.erase_accounts(lake.raw, deleted_accounts)
    changes_df = erasure.erase_accounts(lake.raw, deleted_accounts)
    assert collect_sorted_rows(changes_df.drop("date_key")) == [("payments", 1)]

    files = list_data_files(lake.raw.folder)
    file_contents = str(
        [pq.read_table(local(lake.raw.folder) / name).to_pylist() for name in files]
    )
    assert "Other" in file_contents and "Quinlan" not in file_contents
    events_df = lake.raw.read("learning_events").select(
        "userid", "relateduserid", "objectid", "extra"
    )
    assert collect_sorted_rows(events_df) == [
        (None, None, None, None),
        (2, None, 1, "kept"),
    ]
    assert erasure.erase_accounts(lake.raw, deleted_accounts).isEmpty()
    assert list_data_files(lake.raw.folder) == files
    rebuilt_df = run_daily_load(Landing(site.topics, lake), database, in_full=True)
    assert collect_sorted_rows(rebuilt_df.drop("users")) == totals


def test_warehouse_erasure_matches_rebuild_and_preserves_ids_and_unaffected_partitions(
    site, folder
):
    def collect_warehouse_rows():
        fact_dfs = [marts.learning.read().drop("event_id"), marts.payments.read()]
        return [
            collect_sorted_rows(df)
            for df in (*map(staging.read, EVENT_TABLES), *fact_dfs)
        ]

    # All personal data in this test is synthetic.
    lake = Lake(folder)
    database = ParquetDatabase(site.tables)
    staging = Staging(lake.raw, lake.staging)
    marts = Marts(lake.marts)
    site.add("platform_users", {"id": 1, "deleted": 1}, {"id": 2, "deleted": 0})
    referencing_event = make_event(LOGIN, 2, 0, objecttable="user", objectid=1)
    site.add(
        "learning_events",
        make_event(LOGIN, 1, 0),
        referencing_event,
        make_event(LOGIN, 2, DAY),
    )
    pii_fields = {
        "billing_details": {"name": "Quinlan"},
        "customer": "Quinlan",
        "receipt_url": "Quinlan",
    }
    other_user_charge = charge("b", DAY, user="2", billing_details={"name": "Other"})
    site.add(
        "charge_events", charge("a", None, user=" +01", **pii_fields), other_user_charge
    )
    run_daily_load(Landing(site.topics, lake), database, site.tables)
    event_ids = collect_sorted_rows(marts.learning.read().select("event_id"))
    unaffected_files = {
        name for name in list_data_files(folder) if "2025-03-08" in name
    }

    deleted_accounts = erasure.find_deleted_accounts(database, database)
    assert dict(
        collect_sorted_rows(
            erase_from_warehouse(staging, marts, deleted_accounts).drop("date_key")
        )
    ) == {
        "stg_learning_events": 2,
        "stg_charge_events": 1,
        "fact_learning_events": 1,
        "fact_payments": 1,
    }
    files = list_data_files(folder)
    rows_after_erasure = collect_warehouse_rows()
    file_contents = str(
        [pq.ParquetFile(local(folder) / name).read().to_pylist() for name in files]
    )
    assert "Other" in file_contents and "Quinlan" not in file_contents
    assert collect_sorted_rows(marts.learning.read().select("event_id")) == event_ids
    assert erase_from_warehouse(staging, marts, deleted_accounts).isEmpty()
    assert len(unaffected_files) == 4 and unaffected_files < files == list_data_files(
        folder
    )

    for topic in RAW_TABLES:
        RawLoader(lake, topic).copy_in()
    erasure.erase_accounts(lake.raw, deleted_accounts)
    run_daily_load(Landing(site.topics, lake), database, in_full=True)
    assert collect_warehouse_rows() == rows_after_erasure
