"""Check that sketch estimates stay within their documented error bounds."""

import pytest

from coursepulse.domain import COURSE_VIEW, DISCUSSION_VIEW
from coursepulse.plans.reports.logins import approx_session_length_quantiles
from coursepulse.plans.reports.sketches import (
    approx_course_viewers,
    approx_hot_discussions,
)
from coursepulse.streaming.counters import approx_active_users_stream
from tests.building import SiteFixture, make_event
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Build a dataset whose user and discussion cardinality forces every sketch to approximate."""
    site = SiteFixture(spark, tmp_path_factory.mktemp("crowded"))
    course_views = [
        make_event(COURSE_VIEW, n % 50_000, n * 3, n % 2) for n in range(70_000)
    ]
    hot_keys = {0: -1, 1: -1, 2: -2}
    discussion_views = [
        make_event(DISCUSSION_VIEW, 1, 0, objectid=hot_keys.get(n % 1000, n))
        for n in range(80_000)
    ]
    site.add("learning_events", *course_views, *discussion_views)
    return site.path


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated_rows, exact_rows, min_share_within_5_percent):
    """Assert that the last column (a distinct count) is within tolerance and the rest are equal."""
    assert [row[:-1] for row in estimated_rows] == [row[:-1] for row in exact_rows]
    errors = [
        (abs(estimated[-1] - exact[-1]), exact[-1])
        for estimated, exact in zip(estimated_rows, exact_rows)
    ]
    assert all(error <= max(3, 0.15 * exact) for error, exact in errors)
    num_within_tolerance = sum(error <= max(2, 0.05 * exact) for error, exact in errors)
    assert num_within_tolerance >= min_share_within_5_percent * len(errors)


def test_monthly_course_viewers(spark, data_dir):
    exact_sql = """
        SELECT course_id, strftime(viewed_at, '%Y-%m'), count(DISTINCT viewed_at::DATE),
               count(DISTINCT user_id)
        FROM (${course_views}) GROUP BY ALL
    """
    estimated_rows = collect_sorted_rows(approx_course_viewers(spark, data_dir))
    assert_close_counts(
        estimated_rows, collect_sorted_rows(run_sql(exact_sql, data_dir)), 0.99
    )


def test_active_users_per_24h_sliding_window(spark, data_dir):
    exact_sql = """
        SELECT start, start + INTERVAL 24 HOUR, count(*), count(DISTINCT userid)
        FROM (
            SELECT userid, date_trunc('hour', timecreated) - to_hours(unnest(range(24))) AS start
            FROM learning_events WHERE userid IS NOT NULL AND timecreated IS NOT NULL
        ) GROUP BY start
    """
    estimated_rows = collect_sorted_rows(approx_active_users_stream(spark, data_dir))
    assert_close_counts(
        estimated_rows, collect_sorted_rows(run_sql(exact_sql, data_dir)), 0.95
    )


def test_session_length_quantiles(spark, data_dir):
    exact_sql = """
        SELECT strftime(changed_at, '%Y-%m'), list(session_s ORDER BY session_s)
        FROM (${presence_changes}) WHERE session_s IS NOT NULL GROUP BY 1
    """
    lengths_by_month = dict(collect_sorted_rows(run_sql(exact_sql, data_dir)))
    estimated_rows = collect_sorted_rows(
        approx_session_length_quantiles(spark, data_dir)
    )
    assert [row[:2] for row in estimated_rows] == [
        (month, len(lengths)) for month, lengths in lengths_by_month.items()
    ]
    for month, count, *estimates in estimated_rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank
                for rank, length in enumerate(lengths_by_month[month], 1)
                if length == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def test_hot_discussions(spark, data_dir):
    exact_sql = f"""
        SELECT objectid, count(*) FROM learning_events
        WHERE eventname = '{DISCUSSION_VIEW}' AND objectid IS NOT NULL GROUP BY 1
    """
    view_counts = dict(collect_sorted_rows(run_sql(exact_sql, data_dir)))
    total = sum(view_counts.values())
    estimated_rows = collect_sorted_rows(approx_hot_discussions(spark, data_dir))
    assert {key for key, n in view_counts.items() if n >= total / 1000} <= {
        row[0] for row in estimated_rows
    }
    for discussion_id, estimate, reported_total in estimated_rows:
        assert reported_total == total
        assert (
            abs(estimate - view_counts[discussion_id])
            <= total / 2000
            <= view_counts[discussion_id]
        )
