import json

from coursepulse.domain import CHARGE_SUCCEEDED, LOGIN
from coursepulse.plans.ingest.landing import Landing
from coursepulse.plans.ingest.routing import ROUTES, reroute_error_records, route
from coursepulse.sources.lake import Lake
from coursepulse.sources.topics import ParquetTopics
from coursepulse.streaming.router import start_replay, start_router
from coursepulse.streaming.running import CATCH_UP, await_queries
from tests.building import make_event_json, delete_last_commit
from tests.comparing import collect_sorted_rows


def route_payloads(site, *payloads):
    site.post("learning", *payloads)
    routed_df = route(site.tables.read("inbound_messages")).select(
        "record_offset", "topic", "payload"
    )
    return [
        (topic, json.loads(payload))
        for _, topic, payload in collect_sorted_rows(routed_df)
    ]


def test_learning_events_have_token_removed_and_ids_cast_to_integers(site):
    passthrough_fields = {
        "eventname": LOGIN,
        "other": {"userid": "7", "token": 1},
        "a.b": [1.5, None, "é"],
    }
    # Dummy token.
    message = {
        **passthrough_fields,
        "token": "sesame",
        "userid": " +05",
        "courseid": "x",
        "edulevel": 2,
    }
    expected = {**passthrough_fields, "userid": 5, "courseid": None, "edulevel": 2}
    assert route_payloads(site, json.dumps(message)) == [("learning", expected)]


def test_charges_only_have_type_field_renamed(site):
    passthrough_fields = {
        "userid": "5",
        "token": "t",
        "data": {"object": {"type": "card", "order": None}},
    }
    assert route_payloads(
        site, json.dumps({**passthrough_fields, "type": CHARGE_SUCCEEDED})
    ) == [("payments", {**passthrough_fields, "eventname": CHARGE_SUCCEEDED})]


def test_unknown_and_malformed_messages_are_routed_to_error_topic(site):
    ambiguous_message = {"eventname": None, "type": CHARGE_SUCCEEDED}
    # The second payload is intentionally truncated.
    assert route_payloads(
        site, json.dumps(ambiguous_message), '{"eventname": "x', None
    ) == [
        ("errors", ambiguous_message),
        (
            "errors",
            {"error": "not a JSON object", "original_message": '{"eventname": "x'},
        ),
        ("errors", {"error": "no payload", "original_message": ""}),
    ]


def test_reroute_normalizes_event_names_and_applies_new_routes(site):
    event_names = [f" {LOGIN.upper()}", "charge.refunded", "charge.failed", 5]
    site.send(
        "errors",
        *[json.dumps({"eventname": name, "userid": 7}) for name in event_names],
        None,
    )
    recovered_df = reroute_error_records(
        site.topics.read("errors", {}), ROUTES | {"charge.refunded": "refunds"}
    )
    actual = collect_sorted_rows(recovered_df.select("topic", "payload"))
    assert [(topic, json.loads(payload)) for topic, payload in actual] == [
        ("learning", {"eventname": LOGIN, "userid": 7}),
        ("refunds", {"eventname": "charge.refunded", "userid": 7}),
    ]


def test_messages_are_routed_exactly_once_after_crash_and_restart(site, folder):
    topics = ParquetTopics(folder / "topics")
    for user_id in (1, 2):
        site.post("learning", "bad", make_event_json(LOGIN, user_id, 0))
        for _ in range(2):
            await_queries(
                start_router(
                    site.tables.stream("inbound_messages"), topics, folder, CATCH_UP
                )
            )
        delete_last_commit(folder)
    assert collect_sorted_rows(topics.read("learning", {}).select("record_offset")) == [
        (1,),
        (3,),
    ]
    assert collect_sorted_rows(topics.read("errors", {}).select("record_offset")) == [
        (0,),
        (2,),
    ]


def test_passthrough_fields_are_preserved_verbatim(site):
    raw_fields = (
        r'"big": '
        + "1234567" * 6
        + r', "far": 1e400, "half": "\ud800", "o": {"token": [1.10]}'
    )
    site.post(
        "learning",
        f'{{ "token" : "a,\\"}}", {raw_fields}}} ',
        f'{{{raw_fields},"type":"x"}}',
        "{ }",
    )
    routed_df = route(site.tables.read("inbound_messages")).select(
        "record_offset", "payload"
    )
    actual = [payload for _, payload in collect_sorted_rows(routed_df)]
    assert actual == [f"{{ {raw_fields}}}", f'{{{raw_fields},"eventname":"x"}}', "{ }"]


def test_token_is_removed_despite_escapes_duplicate_keys_or_deep_nesting(site):
    nested_json = "[" * 40 + "]" * 40
    long_json = json.dumps(['"{\\'] * 50_000)
    cases = {
        r'{"tok\u0065n": 1, "userid": "5"}': {"userid": 5},
        '{"token": 1, "userid": null, "token": null, "userid": "5"}': {"userid": 5},
        '{"userid": "5", "userid": null, "courseid": {}}': {
            "userid": None,
            "courseid": None,
        },
        f'{{"a": {nested_json}, "token": 1, "userid": null}}': {
            "a": json.loads(nested_json),
            "userid": None,
        },
        f'{{"token": {nested_json}}}': {},
        f'{{"long": {long_json}, "token": 1}}': {"long": json.loads(long_json)},
    }
    assert [message for _, message in route_payloads(site, *cases)] == list(
        cases.values()
    )


def test_replay_is_idempotent_and_events_land_once(site, folder):
    topics = ParquetTopics(folder / "topics")
    lake = Lake(folder / "lake")
    site.post(
        "learning", make_event_json(LOGIN.upper(), 1, 0), make_event_json(LOGIN, 2, 0)
    )
    await_queries(
        start_router(site.tables.stream("inbound_messages"), topics, folder, CATCH_UP)
    )
    lander = Landing(topics, lake)
    lander.land("learning")
    for _ in range(2):
        await_queries(start_replay(topics, topics, folder / "replay"))
        lander.land("learning")
    landed_df = lander.landed("learning").select("userid", "eventname", "landing_run")
    assert collect_sorted_rows(landed_df) == [(1, LOGIN, 2), (2, LOGIN, 1)]
