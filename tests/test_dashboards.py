import random

import pyarrow.parquet as pq
import pytest

from coursepulse.definitions import load_sql
from coursepulse.domain import COURSE_VIEW, LOGIN, LOGOUT
from coursepulse.functions.times import DAY
from coursepulse.session import PARSING_TASKS_SETTING, overridden
from coursepulse.sources.database import ParquetDatabase
from coursepulse.sources.tables import Tables
from coursepulse.streaming import small, tables
from coursepulse.streaming.consumer import Consumer
from coursepulse.streaming.dashboards import LearningDashboard, PaymentDashboard
from coursepulse.streaming.live import start_live
from coursepulse.streaming.running import CATCH_UP, await_queries
from tests.building import (
    make_charge_json,
    list_data_files,
    make_event_json,
    delete_last_commit,
)
from tests.comparing import collect_sorted_rows, run_sql


def consume(site, folder, dashboard, start=None):
    consumer = Consumer(dashboard.topic, folder, dashboard.update)
    await_queries(consumer.start(site.topics, start or {}, CATCH_UP))
    return consumer


def scores(dashboard):
    return {
        metric: score
        for metric, _, score, _ in collect_sorted_rows(dashboard.metrics())
    }


@pytest.mark.parametrize(
    ("kind", "definition"),
    [
        (LearningDashboard, "learning_metrics_stream"),
        (PaymentDashboard, "payment_metrics_stream"),
    ],
)
def test_metrics_are_independent_of_record_order_and_batch_boundaries(
    spark, odd_dir, site, folder, monkeypatch, kind, definition
):
    monkeypatch.setattr(tables, "PARTS_PER_FOLD", 2)
    records = pq.read_table(f"{odd_dir}/topic_records.parquet").to_pylist()
    random.Random(2).shuffle(records)
    for batch_index in range(3):
        site.add("topic_records", *records[batch_index::3])
        dashboard = kind(Tables(spark, odd_dir), folder)
        consume(site, folder, dashboard)
    assert collect_sorted_rows(dashboard.metrics()) == collect_sorted_rows(
        run_sql(load_sql(definition), odd_dir)
    )


def test_running_stream_expires_views_and_refreshes_lookups(site, folder):
    site.add("courses", {"id": 5, "format": "topics", "fullname": "Old"})
    same_name_users = [
        {"id": user, "firstname": "Ann", "lastname": "Le"} for user in (1, 2, 3)
    ]
    site.add("platform_users", *same_name_users)
    logins = [make_event_json(LOGIN, user, 0) for user in (1, 2, 3)]
    site.send(
        "learning",
        *logins,
        *[make_event_json(COURSE_VIEW, 1, time, 5) for time in (0, 1, 1)],
    )
    queries = start_live(
        "learning", site.topics, site.tables, folder, interval="0 seconds"
    )
    dashboard = LearningDashboard(site.tables, folder / "learning/dashboard")
    try:
        queries[0].processAllAvailable()
        assert collect_sorted_rows(
            dashboard.served["rankings"].read().select("label")
        ) == [("Old (2 views)",)]

        site.change_last("courses", {"id": 5, "format": "topics", "fullname": "New"})
        site.send("learning", make_event_json(LOGOUT, 3, DAY))
        queries[0].processAllAvailable()
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()
    assert collect_sorted_rows(dashboard.served["rankings"].read().select("label")) == [
        ("New (1 views)",)
    ]
    assert collect_sorted_rows(dashboard.served["online_names"].read()) == [("Ann Le",)]
    assert scores(dashboard) == {
        "course_views": 1,
        "course_views_total": 1,
        "events_total": 2,
        "online_users": 2,
    }
    assert len(folder.find("learning/*/checkpoint")) == 2


@pytest.mark.parametrize("is_small", [True, False])
def test_only_large_micro_batches_shuffle_and_metrics_are_identical(
    spark, site, folder, monkeypatch, is_small
):
    if not is_small:
        monkeypatch.setattr(small, "MAX_BYTES", 0)
    site.add("courses", {"id": 5, "format": "topics", "fullname": "Algebra"})
    dashboard = LearningDashboard(site.tables, folder)
    sc = spark.sparkContext

    def process_batch(batch, batch_id):
        sc.setJobGroup(folder.path, "dashboard")
        dashboard.update_and_record(batch, batch_id)

    for time, event_name in ((1, LOGIN), (DAY, LOGOUT)):
        views = [
            make_event_json(COURSE_VIEW, 1, view_time, 5) for view_time in (0, 1, time)
        ]
        site.send(
            "learning",
            *views,
            make_event_json(event_name, 1, time),
            make_event_json(LOGIN, 2, time),
        )
        with overridden(spark, {PARSING_TASKS_SETTING: 0}):
            await_queries(
                Consumer("learning", folder, process_batch).start(
                    site.topics, {}, CATCH_UP
                )
            )
    assert scores(dashboard) == {
        "course_views": 2,
        "course_views_total": 2,
        "events_total": 6,
        "online_users": 1,
    }
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup(folder.path)
    ]
    assert ({len(job.stageIds) for job in jobs} == {1}) == is_small


def test_batch_replay_is_idempotent_and_idle_restart_writes_nothing(site, folder):
    dashboard = PaymentDashboard(site.tables, folder)
    site.send(
        "payments", make_charge_json("read before", 0, 1), make_charge_json("a", 0, 20)
    )
    consume(site, folder, dashboard, start={0: 1})
    site.send(
        "payments", *[make_charge_json("b", 0, 300)] * 2, "bad", '{"created": "soon"}'
    )
    consume(site, folder, dashboard)
    delete_last_commit(folder)
    consumer = consume(site, folder, dashboard)

    assert scores(dashboard) == {"revenue": 620}
    assert collect_sorted_rows(consumer.progress()) == [("payments", 0, 5, 3, 620, 6)]
    assert collect_sorted_rows(consumer.quarantine.read()) == [
        (0, 4, "bad"),
        (0, 5, '{"created": "soon"}'),
    ]

    files = list_data_files(folder)
    consume(site, folder, dashboard)
    site.send("learning", "{}")
    consume(site, folder, dashboard)
    assert list_data_files(folder) == files


def test_overflow_nulls_revenue_for_one_day_without_stopping_stream(site, folder):
    dashboard = PaymentDashboard(site.tables, folder)
    site.send(
        "payments",
        *[make_charge_json("a", 0, -(2**63))] * 2,
        make_charge_json("b", 1, 30),
    )
    consume(site, folder, dashboard)
    assert scores(dashboard) == {"revenue": None}
    site.send("payments", make_charge_json("c", DAY, 12))
    consume(site, folder, dashboard)
    assert scores(dashboard) == {"revenue": 42}


def test_metrics_expire_one_day_after_last_write(site, folder):
    clock = [0]
    dashboard = PaymentDashboard(site.tables, folder, clock=lambda: clock[0])
    for clock[0] in (1000, 5000):
        site.send("payments", make_charge_json("a", 0, 10))
        consume(site, folder, dashboard)
    clock[0] = 5000 + DAY - 1
    assert scores(dashboard) == {"revenue": 20}
    clock[0] += 1
    assert scores(dashboard) == {}


def test_expired_state_is_not_restored_and_only_logins_refresh_flag_ttl(site, folder):
    def consume_at(now_s, *payloads):
        site.send("learning", *payloads)
        dashboard = LearningDashboard(site.tables, folder, clock=lambda: now_s)
        consume(site, folder, dashboard)
        flags = collect_sorted_rows(
            dashboard.served["online_flags"].read().select("user_id")
        )
        return (
            scores(dashboard)["events_total"],
            scores(dashboard)["online_users"],
            flags,
        )

    assert consume_at(0, make_event_json(LOGIN, 1, 0)) == (1, 1, [(1,)])
    assert consume_at(DAY - 1, make_event_json(COURSE_VIEW, 3, 1)) == (2, 1, [(1,)])
    assert consume_at(DAY, make_event_json(COURSE_VIEW, 3, 2)) == (3, 0, [])
    assert consume_at(4 * DAY, make_event_json(LOGIN, 2, 3)) == (1, 1, [(2,)])


def test_database_changes_apply_retroactively_to_totals_and_rankings(site, folder):
    def refresh_scores(course_ids, enrol_methods):
        courses = [
            {"id": n, "format": "topics", "fullname": "A", "visible": True}
            for n in course_ids
        ]
        site.change_last("later_courses", *courses)
        site.change_last(
            "later_enrol_methods", *[{"id": n, "courseid": c} for n, c in enrol_methods]
        )
        for dashboard_cls in (LearningDashboard, PaymentDashboard):
            site.send(dashboard_cls.topic, "no event")
            dashboard = dashboard_cls(
                ParquetDatabase(site.tables.later()), folder / dashboard_cls.topic
            )
            consume(site, folder / dashboard_cls.topic, dashboard)
            course_metrics_df = dashboard.metrics().where("metric like 'course%'")
            yield dict(
                collect_sorted_rows(course_metrics_df.select("item_id", "score"))
            )

    views = [(1, 5), (1, 6), (2, 6), (3, 6)]
    site.send(
        "learning",
        *[make_event_json(COURSE_VIEW, user, 0, course) for user, course in views],
    )
    site.send(
        "payments",
        make_charge_json("a", 0, item="1"),
        make_charge_json("b", 0, item="2"),
    )
    assert list(refresh_scores([5], [(1, 5)])) == [{0: 1, 5: 1}, {5: 1}]
    assert list(refresh_scores([5, 6], [(1, 6), (2, 6)])) == [
        {0: 3, 5: 1, 6: 3},
        {6: 1},
    ]
    assert list(refresh_scores([], [])) == [{0: 0}, {}]
