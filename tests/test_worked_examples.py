"""Boundary tests for reports and audits, with hand-calculated expected results."""

from datetime import date

from coursepulse.domain import COURSE_VIEW, LOGIN, LOGOUT
from coursepulse.functions.times import DAY, HOUR
from coursepulse.plans.audits.charges import revenue_reconciliation
from coursepulse.plans.audits.deliveries import late_event_audit
from coursepulse.plans.reports.logins import peak_online_users_daily
from coursepulse.plans.reports.purchases import (
    paid_but_inactive,
    view_to_purchase_funnel,
)
from coursepulse.plans.reports.revenue import payment_mix
from tests.building import at, charge, make_event
from tests.comparing import collect_sorted_rows

FRIDAY = date(2025, 3, 7)
SATURDAY = date(2025, 3, 8)


def test_funnel_seven_day_window_includes_both_bounds(spark, site):
    site.add("enrol_methods", {"id": 1, "courseid": 5})
    first_views = [make_event(COURSE_VIEW, user_id, 0, 5) for user_id in (1, 2, 3, 4)]
    # User 1 returns one second after purchase; user 2's only repeat view is at purchase time.
    repeat_views = [
        make_event(COURSE_VIEW, 1, 1, 5),
        make_event(COURSE_VIEW, 2, 7 * DAY, 5),
    ]
    site.add("learning_events", *first_views, *repeat_views)
    payment_times = {"1": 0, "2": 7 * DAY, "3": 7 * DAY + 1, "4": -1}
    site.add(
        "charge_events",
        *[
            charge(user_id, time, user=user_id)
            for user_id, time in payment_times.items()
        ],
    )
    assert collect_sorted_rows(view_to_purchase_funnel(spark, site.path)) == [
        (5, 4, 2, 1, 0.5, 3.5 * DAY)
    ]


def test_fourteen_day_activity_window_excludes_start_and_includes_end(spark, site):
    site.add("enrol_methods", {"id": 1, "courseid": 5})
    login_times = {1: 0, 2: 14 * DAY, 3: 14 * DAY + 1}
    site.add(
        "learning_events",
        *[make_event(LOGIN, user_id, time, 5) for user_id, time in login_times.items()],
    )
    # User 5's payment is not yet fourteen days old.
    payment_times = {"1": 0, "2": 0, "3": 0, "4": 1, "5": 2}
    site.add(
        "charge_events",
        *[
            charge(user_id, time, user=user_id)
            for user_id, time in payment_times.items()
        ],
    )
    assert collect_sorted_rows(paid_but_inactive(spark, site.path)) == [
        ("1", 1, 5, at(0), None),
        ("3", 3, 5, at(0), at(14 * DAY + 1)),
        ("4", 4, 5, at(1), None),
    ]


def test_online_peak_nets_simultaneous_login_and_logout_and_spans_midnight(spark, site):
    logins = [(1, HOUR), (2, 2 * HOUR), (3, 3 * HOUR), (4, 4 * HOUR), (1, 5 * HOUR)]
    logouts = [(2, 3 * HOUR), (4, 4 * HOUR)]
    site.add("learning_events", *[make_event(LOGIN, *login) for login in logins])
    site.add("learning_events", *[make_event(LOGOUT, *logout) for logout in logouts])
    peaks = collect_sorted_rows(peak_online_users_daily(spark, site.path))
    assert peaks == [(FRIDAY, 2, at(2 * HOUR)), (SATURDAY, 2, at(DAY))]


def test_median_ignores_nulls_and_averages_two_middle_values(spark, site):
    amounts_by_currency = {
        "eur": [100, 100, 900],
        "gbp": [None],
        "usd": [100, 200, 301, 5000, None],
    }
    for currency, amounts in amounts_by_currency.items():
        rows = [
            charge(f"{currency}{i}", 0, amount, currency=currency)
            for i, amount in enumerate(amounts)
        ]
        site.add("charge_events", *rows)
    mix_df = payment_mix(spark, site.path).select(
        "currency", "payments", "gross", "median_amount"
    )
    assert collect_sorted_rows(mix_df) == [
        ("eur", 3, 1100, 100),
        ("gbp", 1, 0, None),
        ("usd", 5, 5601, 250.5),
    ]


def test_lateness_is_measured_only_against_earlier_arrivals(spark, site):
    event_times_by_arrival = {
        1000: [1000, 100],
        1001: [1000, 999, 880, 879],
        DAY: [500],
    }
    for arrival_time, event_times in event_times_by_arrival.items():
        site.add(
            "learning_events",
            *[make_event(LOGIN, 1, time, arrived=arrival_time) for time in event_times],
        )
    audit_rows = collect_sorted_rows(late_event_audit(spark, site.path))
    assert audit_rows == [(FRIDAY, 6, 3, 1, 121), (SATURDAY, 1, 1, 1, 500)]


def test_live_revenue_equals_booked_plus_unpaid_null_id_and_superseded_charges(
    spark, site
):
    charge_versions = [charge("a", 0, 1), charge("a", DAY, 20)]
    site.add(
        "charge_events",
        *charge_versions,
        charge(None, 0, 300),
        charge("b", 0, 4000, paid=False),
    )
    assert collect_sorted_rows(revenue_reconciliation(spark, site.path)) == [
        (FRIDAY, "unknown", 4301, 4000, 300, 0, 1),
        (SATURDAY, "unknown", 20, 0, 0, 20, 0),
    ]
