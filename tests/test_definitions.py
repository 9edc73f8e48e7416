"""Check exact query results against their reference SQL on sample, edge-case and empty tables."""

import pytest

from coursepulse.catalog import all_queries
from coursepulse.definitions import load_sql
from coursepulse.plans.reports.logins import online_user_bitmaps
from coursepulse.plans.warehouse.learning_fact import fact_learning_events
from coursepulse.session import run_in_parallel
from coursepulse.streaming.router import route_messages_stream
from tests.comparing import assert_tables_equal, collect_sorted_rows, run_sql

# Tested separately: these return surrogate keys, free-form output, bitmaps, estimates or ML output.
WITHOUT_EXACT_RESULT = {
    "approx_active_users_stream",
    "approx_course_viewers",
    "approx_hot_discussions",
    "approx_session_length_quantiles",
    "course_navigation_rank",
    "course_recommendations",
    "dropout_risk",
    "fact_learning_events",
    "learner_segments",
    "online_user_bitmaps",
    "route_messages_stream",
    "traffic_forecast_hourly",
}


@pytest.fixture
def results_of(spark, sample_dir, odd_dir, empty_dir):
    def run_query(query):
        data_dirs = (sample_dir, odd_dir, empty_dir)
        jobs = [
            lambda data_dir=data_dir: query(spark, data_dir).toArrow()
            for data_dir in data_dirs
        ]
        return zip(data_dirs, run_in_parallel(spark, jobs))

    return run_query


def test_learning_fact_matches_reference_sql_and_has_unique_ids(results_of):
    for data_dir, fact in results_of(fact_learning_events):
        assert len(set(fact["event_id"].drop_null().to_pylist())) == len(fact)
        expected = run_sql(load_sql("keyed_learning_events"), data_dir)
        assert_tables_equal(
            fact.drop_columns("event_id"), expected.drop_columns("arrived_at")
        )


def test_routing_matches_reference_sql(results_of):
    for data_dir, routed in results_of(route_messages_stream):
        assert_tables_equal(
            routed.drop_columns("message"),
            run_sql(load_sql("routed_messages"), data_dir),
        )


def test_bitmaps_decode_to_online_users(results_of):
    for data_dir, bitmaps in results_of(online_user_bitmaps):
        users = []
        for base_user_id, count, bitmap in collect_sorted_rows(bitmaps):
            bits = int.from_bytes(bytes.fromhex(bitmap), "little")
            users += [
                (base_user_id + bit,)
                for bit in range(bits.bit_length())
                if bits >> bit & 1
            ]
            assert count == bits.bit_count()
        expected = run_sql(
            "SELECT user_id FROM (${online_users_stream}) WHERE online", data_dir
        )
        assert users == collect_sorted_rows(expected)


@pytest.mark.parametrize("name", sorted(WITHOUT_EXACT_RESULT))
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert all_queries()[name](spark, empty_dir).collect() == []
