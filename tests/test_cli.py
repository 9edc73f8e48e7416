import pytest

from coursepulse.catalog import all_queries
from coursepulse.cli import main
from coursepulse.domain import CHARGE_SUCCEEDED, COURSE_VIEW
from tests.building import make_charge_json, make_event_json
from tests.comparing import collect_sorted_rows

NOTIFICATIONS = []


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(": ")[0] for line in lines] == list(all_queries())


def test_snapshot_requires_table_name(capsys):
    with pytest.raises(SystemExit):
        main(["snapshot", "--lake", "lake", "--database", "exports"])
    assert "table" in capsys.readouterr().err


def test_end_to_end_from_webhooks_to_marts_dashboard_and_report(
    spark, site, tmp_path, capsys
):
    def run(command):
        main(command.format(site=site.path, work=tmp_path).split())
        return capsys.readouterr().out

    # Dummy token for testing.
    (tmp_path / "token").write_text("open-sesame\n")
    views = [
        make_event_json(COURSE_VIEW, user, 0, "5", token="open-sesame")
        for user in ("1", "2")
    ]
    site.post(
        "learning", *views, make_event_json(COURSE_VIEW, "3", 0, "5", token="guess")
    )
    site.post(
        "payments",
        make_charge_json("a", 0).replace("{", f'{{"type": "{CHARGE_SUCCEEDED}",', 1),
    )
    site.add("courses", {"id": 5, "format": "topics", "fullname": "Algebra"})

    run(
        "gate --data {site} --to {work}/posts --token-file {work}/token --state {work}/gate --once"
    )
    run("route --topics {work}/posts --to {work}/topics --state {work}/router --once")
    assert "timecreated" in run(
        "preview learning --lake {work}/lake --topics {work}/topics"
    )
    run("daily --lake {work}/lake --topics {work}/topics --database {site}")
    learning_df = spark.read.parquet(f"{tmp_path}/lake/marts/fact_learning_events")
    payments_df = spark.read.parquet(f"{tmp_path}/lake/marts/fact_payments")
    assert collect_sorted_rows(learning_df.select("user_id", "course_id")) == [
        (1, 5),
        (2, 5),
    ]
    assert collect_sorted_rows(payments_df.select("payment_id", "amount")) == [
        ("a", 1000)
    ]
    assert "loaded" in run("load learning --lake {work}/lake")

    compact_command = "compact charge_events {work}/compacted --data {work}/lake/raw"
    run(compact_command)
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/compacted").select("id", "copies")
    ) == [("a", 1)]
    with pytest.raises(FileExistsError):
        run(compact_command)

    live_args = "--database {site} --state {work}/live"
    notifier_args = f"--notifier {__name__}:NOTIFICATIONS.append"
    run(f"live learning --topics {{work}}/topics {live_args} {notifier_args} --once")
    assert len(NOTIFICATIONS) == 1
    assert "Algebra (2 views)" in run(f"dashboard learning {live_args}")
    trend_output = run(
        "stream view_trend --data {work}/lake/raw --state {work}/trend --once"
    )
    assert "2025-03-07-00" in trend_output
    assert "Algebra (2 views)" in run("query top_courses_24h --data {work}/lake/raw")

    flow_args = "--database {site} --state {work}/flow"
    for _ in range(2):
        run(
            f"flow --data {{site}} --to {{work}}/routed --token-file {{work}}/token {flow_args} --once"
        )
    assert "Algebra (2 views)" in run(f"dashboard learning {flow_args}")
    assert "1000" in run(f"dashboard payments {flow_args}")

    active_user = {"id": 2, "deleted": 0, "institution": "Hue"}
    site.add("platform_users", {"id": 1, "deleted": 1}, active_user)
    assert "inserted" in run("changes --lake {work}/lake --database {site}")
    assert "fact_payments" in run("erase --lake {work}/lake --database {site}")
    run("reload --lake {work}/lake --database {site}")
    run("restate --lake {work}/lake")
    assert "Hue" in run("institutions --lake {work}/lake")
