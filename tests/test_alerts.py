from dataclasses import replace
from unittest.mock import Mock

from coursepulse.domain import LOGIN
from coursepulse.functions.times import DAY, HOUR
from coursepulse.plans.alert_rule import AlertRule
from coursepulse.session import overridden
from coursepulse.streaming.alerts import SlidingWindowAlert
from coursepulse.streaming.running import CATCH_UP, await_queries
from tests.building import at, make_event_json, delete_last_commit
from tests.comparing import collect_sorted_rows

SINGLE_WINDOW_RULE = AlertRule(length_s=60)


def trigger(site, alert, *event_times, arrival_time=0):
    if event_times:
        site.send(
            "learning",
            *[make_event_json(LOGIN, 1, time) for time in event_times],
            time=arrival_time,
        )
    query = alert.start(site.topics, {}, CATCH_UP)
    await_queries(query)
    return query


def counts(alert):
    return collect_sorted_rows(
        alert.alerts.read().select("window_start", "event_count")
    )


def test_alerts_on_each_window_count_increase_across_restarts(site, folder):
    notifications = []
    for time in (0, 10, 20):
        alert = SlidingWindowAlert(
            "learning", folder, SINGLE_WINDOW_RULE, notifications.append
        )
        trigger(site, alert, time)
    delete_last_commit(folder)
    trigger(site, alert)

    window = "from 2025-03-07 07:00:00+07:00 to 2025-03-07 07:01:00+07:00"
    assert notifications == [
        f"[Sliding Learning Alert]\n• {count} events {window}" for count in (2, 3)
    ]
    assert counts(alert) == [(at(0), 3)]


def test_notifier_failure_does_not_stop_stream(site, folder):
    alert = SlidingWindowAlert(
        "learning", folder, SINGLE_WINDOW_RULE, Mock(side_effect=[OSError(), None])
    )
    trigger(site, alert, 0, 0)
    trigger(site, alert, 0)
    assert collect_sorted_rows(alert.messages().select("delivered")) == [
        (False,),
        (True,),
    ]
    assert counts(alert) == [(at(0), 3)]


def test_evicts_windows_behind_watermark_and_counts_on_time_events(site, folder):
    alert = SlidingWindowAlert("learning", folder, SINGLE_WINDOW_RULE)
    trigger(site, alert, 0, 0, HOUR - 120, HOUR)
    query = trigger(site, alert, 0, 0, 0, HOUR - 120)
    assert counts(alert) == [(at(0), 2), (at(HOUR - 120), 2)]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_uses_few_state_partitions_regardless_of_session_config(spark, site, folder):
    with overridden(spark, {"spark.sql.shuffle.partitions": 5000}):
        query = trigger(site, SlidingWindowAlert("learning", folder), 0)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert query.lastProgress.stateOperators[0].numShufflePartitions < 50


def test_rate_limit_splits_backlog_across_micro_batches(site, folder):
    for event_times in [(0, 0), (0, 60, 60), (60,)]:
        site.send(
            "learning", *[make_event_json(LOGIN, 1, time) for time in event_times]
        )
    alert = SlidingWindowAlert("learning", folder, SINGLE_WINDOW_RULE)
    await_queries(
        alert.start(
            replace(site.topics, options={"maxBytesPerTrigger": "1"}), {}, CATCH_UP
        )
    )
    messages = collect_sorted_rows(alert.messages().select("batch_id", "alerts"))
    assert [alert_count for _, alert_count in messages] == [1, 2, 1]
    assert counts(alert) == [(at(0), 3), (at(60), 3)]


def test_counts_pre_epoch_events_in_first_micro_batch(site, folder):
    alert = SlidingWindowAlert("learning", folder, SINGLE_WINDOW_RULE)
    time_in_1925 = -36_525 * DAY
    trigger(site, alert, time_in_1925, time_in_1925 + 59)
    assert counts(alert) == [(at(time_in_1925), 2)]
