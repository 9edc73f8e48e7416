"""Evaluate the ML models against held-out data and simple baselines."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from coursepulse.domain import COURSE_VIEW, DISCUSSION_VIEW, LOGIN
from coursepulse.functions.times import DAY, HOUR
from coursepulse.plans.activity import course_views
from coursepulse.plans.models.dropout import dropout_risk, build_learner_periods
from coursepulse.plans.models.recommendations import course_recommendations, recommend
from coursepulse.plans.models.segments import learner_segments
from coursepulse.plans.models.traffic import traffic_forecast_hourly
from coursepulse.plans.reports.navigation import course_navigation_rank
from coursepulse.sources.tables import Tables
from tests.building import make_event
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_navigation_rank_matches_dense_power_iteration(spark, data_dir):
    known_views_sql = """
        SELECT DISTINCT user_id, viewed_at, course_id FROM (${course_views})
        WHERE course_id IN (SELECT id FROM courses)
    """
    views = collect_sorted_rows(run_sql(known_views_sql, data_dir))
    courses = [
        course
        for (course,) in collect_sorted_rows(
            run_sql("SELECT id FROM courses", data_dir)
        )
    ]
    weights = np.zeros((len(courses), len(courses)))
    for (user, time, course), (next_user, next_time, next_course) in zip(
        views, views[1:]
    ):
        same_session = user == next_user and next_time - time <= timedelta(minutes=30)
        if same_session and course != next_course:
            weights[courses.index(course), courses.index(next_course)] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.full(len(courses), 1 / len(courses))
    for _ in range(20):
        scores = 0.15 / len(courses) + 0.85 * scores @ transition_matrix

    actual = dict(collect_sorted_rows(course_navigation_rank(spark, data_dir)))
    assert actual == pytest.approx(dict(zip(courses, scores)), rel=1e-10)


def test_recommendations_are_eligible_complete_and_beat_popularity_baseline(
    spark, data_dir, sample_dir
):
    split_views_sql = """
        SELECT DISTINCT user_id, course_id, viewed_at < max(viewed_at) OVER () - INTERVAL 28 DAY
        FROM (${course_views}) JOIN courses ON id = course_id AND format = 'topics'
    """
    train = defaultdict(set)
    holdout = defaultdict(set)
    for user, course, is_train in collect_sorted_rows(
        run_sql(split_views_sql, data_dir)
    ):
        (train if is_train else holdout)[user].add(course)
    viewer_counts = Counter(course for courses in train.values() for course in courses)
    popularity_ranking = sorted(
        viewer_counts, key=lambda course: (-viewer_counts[course], course)
    )
    recs_by_user = defaultdict(list)
    for user, *entry in collect_sorted_rows(course_recommendations(spark, data_dir)):
        recs_by_user[user].append(entry)

    assert recs_by_user.keys() <= train.keys()
    hits = baseline_hits = 0
    for user, seen in train.items():
        eligible = [course for course in popularity_ranking if course not in seen]
        recommended = {course for _, course, _ in recs_by_user[user]}
        assert recommended <= set(eligible) and len(recommended) == min(
            5, len(eligible)
        )
        assert [rank for rank, _, _ in recs_by_user[user]] == list(
            range(1, len(recommended) + 1)
        )
        assert all(
            a[2] >= b[2] > 0 for a, b in zip(recs_by_user[user], recs_by_user[user][1:])
        )
        hits += bool(recommended & holdout[user])
        baseline_hits += bool(set(eligible[:5]) & holdout[user])
    if data_dir == sample_dir:
        assert hits > 1.5 * baseline_hits > 0


def area_under_curve(scores, labels):
    differences = scores[labels][:, None] - scores[~labels]
    return (np.sign(differences).mean() + 1) / 2


def test_dropout_risk_meets_auc_and_calibration_thresholds(spark, data_dir, sample_dir):
    expected_sql = """
        SELECT userid, count(*) FILTER (recent) AS events,
               floor(epoch(cut) - epoch(max(timecreated) FILTER (recent)))::BIGINT,
               max(timecreated) < cut
        FROM (
            SELECT *, max(timecreated) OVER () - INTERVAL 28 DAY AS cut,
                   timecreated >= cut - INTERVAL 28 DAY AND timecreated < cut AS recent
            FROM learning_events WHERE userid IS NOT NULL
        ) GROUP BY userid, cut HAVING events > 0
    """
    predictions = collect_sorted_rows(dropout_risk(spark, data_dir))
    assert [row[:-1] for row in predictions] == collect_sorted_rows(
        run_sql(expected_sql, data_dir)
    )
    assert predictions and all(0 <= row[-1] <= 1 for row in predictions)
    if data_dir == sample_dir:
        _, _, idle_seconds, dropped, risk = map(np.array, zip(*predictions))
        assert (
            area_under_curve(risk, dropped)
            >= area_under_curve(idle_seconds, dropped) - 0.06
        )
        assert risk.mean() == pytest.approx(dropped.mean(), abs=0.15)


def test_events_after_cutoff_do_not_leak_into_dropout_model(spark, site):
    history = [
        make_event(LOGIN, n, day * DAY)
        for n in range(1, 40)
        for day in range(0, 2 * n + 9, n)
    ]
    site.add("learning_events", *history, make_event(LOGIN, 1, 116 * DAY))
    before = collect_sorted_rows(dropout_risk(spark, site.path))
    site.add(
        "learning_events", *[make_event(LOGIN, n, 100 * DAY) for n in range(1, 40)]
    )
    after = collect_sorted_rows(dropout_risk(spark, site.path))
    assert {row[3] for row in before} == {True} and {row[3] for row in after} == {False}
    assert [row[4] for row in after] == pytest.approx(
        [row[4] for row in before], abs=1e-4
    )


def spread(points, labels):
    return sum(
        points[labels == n].var(axis=0).sum() * (labels == n).sum() for n in set(labels)
    )


def test_segment_inertia_does_not_exceed_active_day_quartile_baseline(
    spark, data_dir, sample_dir
):
    expected_sql = f"""
        SELECT userid, count(*) FILTER (eventname = '{LOGIN}'),
               count(*) FILTER (eventname = '{COURSE_VIEW}'),
               count(*) FILTER (eventname = '{DISCUSSION_VIEW}'), count(DISTINCT timecreated::DATE)
        FROM learning_events WHERE userid IS NOT NULL AND timecreated IS NOT NULL GROUP BY 1
    """
    users = collect_sorted_rows(learner_segments(spark, data_dir))
    assert [row[:-1] for row in users] == collect_sorted_rows(
        run_sql(expected_sql, data_dir)
    )
    if data_dir == sample_dir:
        sorted_users = np.array(sorted(users, key=lambda row: (row[4], row[0])))
        features = np.log1p(sorted_users[:, 1:5])
        segments = sorted_users[:, 5]
        centroids = np.array([features[segments == n].mean(axis=0) for n in range(4)])
        nearest_centroid = (
            ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        )
        assert (nearest_centroid == segments).mean() >= 0.95
        assert (np.diff(centroids.sum(axis=1)) > 0).all()
        assert spread(features, segments) <= spread(
            features, np.arange(len(users)) * 4 // len(users)
        )


def test_identical_learners_share_a_segment(spark, site):
    site.add("learning_events", *[make_event(LOGIN, user, 0) for user in range(3)])
    assert (
        collect_sorted_rows(learner_segments(spark, site.path).select("segment"))
        == [(0,)] * 3
    )


def test_traffic_forecast_beats_mean_baseline(spark, data_dir, sample_dir):
    hourly_counts_sql = """
        SELECT date_trunc('hour', timecreated), count(*) FROM learning_events
        WHERE timecreated IS NOT NULL GROUP BY 1
    """
    counts = Counter(dict(collect_sorted_rows(run_sql(hourly_counts_sql, data_dir))))
    holdout_start = max(counts).replace(hour=0) - timedelta(days=7)
    holdout_hours = [holdout_start + timedelta(hours=n) for n in range(168)]
    hours, actual, forecast = map(
        np.array, zip(*collect_sorted_rows(traffic_forecast_hourly(spark, data_dir)))
    )
    assert list(zip(hours, actual)) == [(hour, counts[hour]) for hour in holdout_hours]
    assert np.isfinite(forecast).all() and (forecast >= 0).all()
    if data_dir == sample_dir:
        baseline = np.mean(
            [counts[holdout_start - timedelta(hours=n + 1)] for n in range(28 * 24)]
        )
        assert ((forecast - actual) ** 2).mean() < ((baseline - actual) ** 2).mean()


def test_forecast_follows_seasonality_and_ignores_holdout_week(spark, site):
    daily_events = [
        make_event(LOGIN, 1, day * DAY + 9 * HOUR)
        for day in range(21)
        for _ in range(3)
    ]
    holdout_spike = [make_event(LOGIN, 1, 25 * DAY)] * 50
    site.add(
        "learning_events", *daily_events, *holdout_spike, make_event(LOGIN, 1, 28 * DAY)
    )
    for hour, _, forecast in collect_sorted_rows(
        traffic_forecast_hourly(spark, site.path)
    ):
        assert forecast == pytest.approx(3 if hour.hour == 9 else 0)


def test_pruned_recommendations_match_exhaustive_search(spark, sample_dir):
    views_df = course_views(Tables(spark, sample_dir).read("learning_events"))
    exhaustive = recommend(views_df, 5, first_strength=0).toArrow()
    assert_tables_equal(recommend(views_df, 5, first_strength=0.2), exhaustive)


def test_models_include_oldest_events(spark, site):
    recent_events = [
        make_event(LOGIN, 1, day * DAY + 9 * HOUR) for day in range(300, 329)
    ]
    site.add("learning_events", *recent_events, make_event(LOGIN, 2, 3 * HOUR))
    forecast = collect_sorted_rows(traffic_forecast_hourly(spark, site.path))
    assert {hour.hour for hour, _, predicted in forecast if predicted > 0} == {3, 9}
    periods_df = build_learner_periods(site.tables.read("learning_events"))
    assert collect_sorted_rows(
        periods_df.where("user_id = 2").select("period", "dropped")
    ) == [(11, True)]
