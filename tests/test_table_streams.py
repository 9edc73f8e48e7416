"""Tests for streaming jobs on the raw tables, covering multiple batches, restarts and a crash."""

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from coursepulse.definitions import load_sql
from coursepulse.domain import COURSE_VIEW, LOGIN, LOGOUT
from coursepulse.functions.times import DAY, HOUR
from coursepulse.plans.ingest.snapshots import take_snapshot
from coursepulse.schemas import PLATFORM_TABLES
from coursepulse.sources.partitions import replace_table
from coursepulse.sources.tables import Tables
from coursepulse.streaming import tables
from coursepulse.streaming.counters import ActiveUsers, RenewedViewCounters, ViewTrend
from coursepulse.streaming.deduplication import UniqueCharges
from coursepulse.streaming.enrichment import NamedEvents, NamedPurchases
from coursepulse.streaming.matching import PurchaseMatches
from coursepulse.streaming.presence import OnlineUsers
from coursepulse.streaming.running import CATCH_UP, start_foreach_batch, await_queries
from coursepulse.streaming.visits import Visits
from tests.building import (
    at,
    charge,
    list_data_files,
    make_event,
    delete_last_commit,
    local,
)
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql


@pytest.mark.parametrize(
    ("kind", "definition"),
    [
        (NamedEvents, "enrich_learning_stream"),
        (NamedPurchases, "enrich_charges_stream"),
        (OnlineUsers, "online_users_stream"),
        (ViewTrend, "course_view_trend_hourly"),
        (RenewedViewCounters, "course_views_refreshed_expiry"),
        (UniqueCharges, "charges_dedup_stream"),
        (Visits, "visit_sessions_stream"),
        (PurchaseMatches, "view_purchase_match_stream"),
    ],
)
def test_batches_in_arrival_order_match_reference_sql(
    odd_dir, site, folder, monkeypatch, kind, definition
):
    monkeypatch.setattr(tables, "PARTS_PER_FOLD", 2)

    def read_rows(table):
        return pq.read_table(f"{odd_dir}/{table}.parquet").to_pylist()

    def get_batch_index(row):
        arrived_at = row["arrived_at"].replace(tzinfo=None)
        return sum(arrived_at >= at(cutoff) for cutoff in (600, 14 * DAY + 121))

    for table in PLATFORM_TABLES:
        site.add(table, *read_rows(table))
    for batch_index in range(3):
        for table in ("learning_events", "charge_events"):
            site.add(
                table,
                *[
                    row
                    for row in read_rows(table)
                    if get_batch_index(row) == batch_index
                ],
            )
        result_df = kind(site.tables, folder).catch_up()
        if batch_index == 1:
            delete_last_commit(folder)
    assert_tables_equal(result_df, run_sql(load_sql(definition), odd_dir))


def test_course_name_change_applies_from_next_batch(site, folder):
    job = NamedEvents(site.tables, folder)
    (query,) = job.start("0 seconds")
    try:
        query.processAllAvailable()
        for time, name in enumerate(["Old", "New"]):
            site.change_last("courses", {"id": 5, "format": "topics", "fullname": name})
            site.add("learning_events", make_event(COURSE_VIEW, 1, time, 5))
            query.processAllAvailable()
    finally:
        query.stop()
    course_names = collect_sorted_rows(job.read().select("timecreated", "course_name"))
    assert course_names == [(at(0), "Old"), (at(1), "New")]


def test_batch_succeeds_when_snapshot_is_replaced_mid_batch(spark, site, folder):
    raw = Tables(spark, (folder / "raw").path)
    course_names = []

    def write_course_snapshot(name):
        courses_df = spark.range(1).withColumn("fullname", F.lit(name))
        take_snapshot(Mock(read=lambda _: courses_df), "courses", raw)

    def enrich_batch(batch_df, batch_id):
        courses_df = raw.read("courses")
        while pending_names:
            write_course_snapshot(pending_names.pop())
        enriched_df = batch_df.join(
            courses_df, F.col("courseid") == F.col("id")
        ).select("fullname")
        course_names.extend(
            collect_sorted_rows(replace_table(enriched_df, folder / "output"))
        )

    site.add("learning_events", make_event(COURSE_VIEW, 1, 0, 0))
    write_course_snapshot("Old")
    pending_names = ["New"]
    await_queries(
        start_foreach_batch(
            site.tables.stream("learning_events"), enrich_batch, folder, CATCH_UP
        )
    )
    assert course_names == [("New",)]


def test_late_login_does_not_override_logout(site, folder):
    site.add(
        "platform_users",
        *[{"id": n, "firstname": "Ann", "lastname": str(n)} for n in (1, 2)],
    )
    job = OnlineUsers(site.tables, folder)
    site.add("learning_events", make_event(LOGOUT, 1, 60), make_event(LOGIN, 2, 60))
    job.catch_up()
    site.add(
        "learning_events",
        make_event(LOGIN, 1, 0),
        make_event(LOGIN, 1, 60),
        make_event(LOGOUT, 2, 0),
    )
    assert collect_sorted_rows(job.catch_up().select("user_id", "online")) == [
        (1, False),
        (2, True),
    ]
    assert collect_sorted_rows(job.presence.served["online_names"].read()) == [
        ("Ann 2",)
    ]
    assert collect_sorted_rows(job.presence.served["online_count"].read()) == [(1,)]


def test_late_view_merges_expired_and_current_counters(site, folder):
    site.add("courses", {"id": 5, "format": "topics", "fullname": "Algebra"})
    job = RenewedViewCounters(site.tables, folder)
    site.add(
        "learning_events",
        make_event(COURSE_VIEW, 1, 0, 5),
        make_event(COURSE_VIEW, 1, DAY, 5),
    )
    assert collect_sorted_rows(job.catch_up()) == [(5, at(DAY), at(DAY), 1)]
    site.add(
        "learning_events",
        make_event(COURSE_VIEW, 1, HOUR, 5),
        make_event(COURSE_VIEW, 1, 0, 5),
    )
    assert collect_sorted_rows(job.catch_up()) == [(5, at(0), at(DAY), 3)]
    site.add("learning_events", make_event(LOGIN, 1, 2 * DAY))
    assert job.catch_up().isEmpty()


def test_redeliveries_are_dropped_and_charges_without_id_quarantined(site, folder):
    job = UniqueCharges(site.tables, folder)
    site.add(
        "charge_events", charge("a", 0, None), charge("a", 0, 5), charge(None, 0, 7)
    )
    job.catch_up()
    site.add(
        "charge_events", charge("a", 0, 9, arrived=40 * DAY), charge("A", 40 * DAY, 1)
    )
    assert collect_sorted_rows(job.catch_up().select("id", "amount")) == [
        ("A", 1),
        ("a", 5),
    ]
    assert collect_sorted_rows(job.quarantine.read().select("data.object.amount")) == [
        (7,)
    ]


def test_visits_persist_across_restarts_and_merge_on_late_event(site, folder):
    def ingest_and_collect_visits(*times):
        site.add(
            "learning_events", *[make_event(COURSE_VIEW, 1, time) for time in times]
        )
        return collect_sorted_rows(Visits(site.tables, folder).catch_up())

    assert Visits(site.tables, folder).read().isEmpty()
    assert [
        len(ingest_and_collect_visits(time)) for time in (0, 1800, 5400, 90 * DAY)
    ] == [1, 1, 2, 3]
    assert ingest_and_collect_visits(3600)[:-1] == [(1, at(0), at(5400), 4, 4)]


@pytest.mark.parametrize(
    "kind", [OnlineUsers, PurchaseMatches, RenewedViewCounters, Visits]
)
def test_trigger_writes_only_rows_affected_by_new_events(site, folder, kind):
    def ingest_and_list_files(user_ids, time):
        site.add(
            "charge_events", *[charge(str(n), time, user=str(n)) for n in user_ids]
        )
        rows = [
            make_event(name, n, time, n)
            for n in user_ids
            for name in (LOGIN, COURSE_VIEW)
        ]
        site.add("learning_events", *rows)
        kind(site.tables, folder).catch_up()
        return list_data_files(folder)

    site.add("enrol_methods", {"id": 1, "courseid": 5})
    existing_files = ingest_and_list_files(range(2000), 0)
    new_files = ingest_and_list_files([5], 60) - existing_files
    assert (
        0
        < sum(pq.read_metadata(local(folder) / name).num_rows for name in new_files)
        < 10
    )


def test_purchase_is_emitted_immediately_and_updated_by_late_views(site, folder):
    site.add("enrol_methods", {"id": 1, "courseid": 5})
    job = PurchaseMatches(site.tables, folder)
    site.add("charge_events", charge("a", 2000))
    site.add("learning_events", make_event(COURSE_VIEW, 1, 90 * DAY, 5))
    assert collect_sorted_rows(job.catch_up().select("views", "last_view_at")) == [
        (0, None)
    ]
    view_times = (199, 200, 200, 1900, 2000, 2001)
    site.add(
        "learning_events", *[make_event(COURSE_VIEW, 1, time, 5) for time in view_times]
    )
    assert collect_sorted_rows(job.catch_up().select("views", "last_view_at")) == [
        (3, at(2000))
    ]


def test_active_users_are_merged_across_batches_regardless_of_lateness(site, folder):
    job = ActiveUsers(site.tables, folder)
    site.add("learning_events", make_event(LOGIN, 1, 90 * DAY))
    job.catch_up()
    for user_ids in ((1, 2), (2, 3)):
        site.add(
            "learning_events", *[make_event(LOGIN, user_id, 0) for user_id in user_ids]
        )
        windows_df = job.catch_up()
    assert (
        collect_sorted_rows(windows_df.select("events", "users"))
        == [(1, 1)] * 24 + [(4, 3)] * 24
    )


def test_first_batch_keeps_pre_epoch_events(site, folder):
    time_in_1925 = -36_525 * DAY
    site.add(
        "learning_events", make_event(LOGIN, 1, time_in_1925), make_event(LOGIN, 1, 0)
    )
    visits_df = Visits(site.tables, folder / "visits").catch_up()
    assert collect_sorted_rows(visits_df.select("first_event")) == [
        (at(time_in_1925),),
        (at(0),),
    ]
    windows = collect_sorted_rows(ActiveUsers(site.tables, folder / "users").catch_up())
    assert len(windows) == 48 and windows[23] == (
        at(time_in_1925),
        at(time_in_1925 + DAY),
        1,
        1,
    )
