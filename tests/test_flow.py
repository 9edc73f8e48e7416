import time
from concurrent.futures import ThreadPoolExecutor

from coursepulse.domain import LOGIN
from coursepulse.sources.database import ParquetDatabase
from coursepulse.sources.topics import ParquetTopics, stream_posts
from coursepulse.streaming.flow import run_live_flow
from coursepulse.streaming.live import create_dashboard
from tests.building import make_event_json
from tests.comparing import collect_sorted_rows

FAST_TRIGGER_INTERVALS = {
    "interval": "200 milliseconds",
    "alert_interval": "200 milliseconds",
}
TIMEOUT_S = 120


def test_flow_runs_until_stopped_and_user_names_reflect_database_updates(
    spark, site, folder
):
    # All tokens and personal data in this test are synthetic.
    topics = ParquetTopics(folder / "topics")
    database = ParquetDatabase(site.tables)
    notifications = []
    online_names = create_dashboard("learning", database, folder).served["online_names"]
    flow_args = (stream_posts(site.tables), "sesame", topics, database, folder)

    def set_last_names(last_name):
        users = [
            {"id": n, "firstname": str(n), "lastname": last_name} for n in (1, 2, 3)
        ]
        site.change_last("platform_users", *users)

    set_last_names("Old")
    site.post(
        "learning",
        make_event_json(LOGIN, "1", 0, token="sesame"),
        make_event_json(LOGIN, 3, 0),
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            run_live_flow,
            *flow_args,
            notify=notifications.append,
            **FAST_TRIGGER_INTERVALS
        )
        try:
            for expected_online in (1, 2):
                deadline = time.time() + TIMEOUT_S
                while (
                    online_names.read().count() < expected_online
                    or len(notifications) < expected_online - 1
                ):
                    assert not future.done() and time.time() < deadline
                    time.sleep(0.5)
                login = make_event_json(LOGIN, "2", 0, token="sesame")
                site.post("learning", login.replace("eventname", "type"))
            assert len(spark.streams.active) == 6
        finally:
            for query in spark.streams.active:
                query.stop()
    set_last_names("New")
    assert collect_sorted_rows(online_names.read()) == [("1 New",), ("2 New",)]
    assert (
        topics.read_all()
        .where("payload like '%sesame%' or topic != 'learning'")
        .isEmpty()
    )
