"""Random raw tables with many ties, boundary values, nulls and malformed values.

All data is synthetic, including the invalid payloads and the tokens.
"""

import json
import random

from coursepulse import domain
from coursepulse.functions.times import DAY, HOUR
from coursepulse.plans.ingest.gate import DEMO_TOKEN
from tests.building import SiteFixture, at, epoch

_EVENT_NAMES = [
    domain.LOGIN,
    domain.LOGOUT,
    domain.DISCUSSION_VIEW,
    *[domain.COURSE_VIEW] * 3,
]
_INVALID_EVENT_NAMES = [None, "other", domain.LOGIN.upper(), domain.COURSE_VIEW + " "]
_TEXTS = ["Ann", "Ann", "bo ", "Ünal", "𝒵", "100%s", " ", "", None]
_EPOCHS = [0, -1, None, 10**13, -(10**13), 253402300799, -62135596800]

# Covers dates exactly 1, 7, 14 and 30 days apart, and both sides of a year boundary.
_DAY_OFFSETS = [-67, -66, -65, -16, 0, 0, 1, 2, 2, 3, 7, 13, 13, 14, 14]
_SECOND_OFFSETS = [
    0,
    0,
    0.5,
    1,
    120,
    121,
    600,
    600.5,
    1800,
    1800.5,
    3600,
    17 * HOUR,
    DAY - 1,
]

_EDGE_CASE_IDS = [
    " 2 ",
    "+03",
    "-1",
    "",
    "null",
    "2.0",
    "2x",
    "2\n",
    "٢",
    str(2**63),
    None,
]
_EDGE_CASE_VALUES = [*_EDGE_CASE_IDS, 2.5, 2.0, 2**63, -(2**63), True, [], {"a": 1}]
_INVALID_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    '"text"',
    "[1]",
    "[{}]",
    '{"a": 1',
    "{'a': 1}",
    "<p>",
]
_INVALID_PAYLOADS += [
    '{"a": 1} x',
    '{"a": 1}{"b": 2}',
    '{"a": 1},{"b": 2}',
    '{"a": 1}]',
]


class _Fuzzer(random.Random):
    def mostly(self, typical_values, edge_cases, rate=0.12):
        return self.choice(list(edge_cases if self.random() < rate else typical_values))

    def ident(self, max_id):
        return self.mostly([1, *range(1, max_id + 1)], [None, 0, -1, 99])

    def time(self):
        return self.choice(_DAY_OFFSETS) * DAY + self.choice(_SECOND_OFFSETS)

    def with_repeats(self, rows):
        return rows + self.choices(rows, k=len(rows) // 6)

    def without_some_keys(self, fields):
        return {key: value for key, value in fields.items() if self.random() > 0.04}


def populate_edge_case_rows(site: SiteFixture, seed: int) -> None:
    dice = _Fuzzer(seed)
    _populate_platform_tables(site, dice)
    events = [_generate_event(dice) for _ in range(500)] + [{"arrived_at": at(0)}] * 2
    site.add("learning_events", *dice.with_repeats(events))
    site.add(
        "charge_events",
        *dice.with_repeats([_generate_charge(dice, n) for n in range(220)]),
    )
    for topic, factory in (
        ("learning", _generate_event_json),
        ("payments", _generate_charge_json),
        ("errors", _generate_error_json),
    ):
        for batch in range(12):
            payloads = dice.with_repeats(
                [_generate_payload(dice, factory) for _ in range(18)]
            )
            site.send(topic, *payloads, partition=batch % 3, time=batch * 7)
    site.send("Learning", _generate_event_json(dice))
    offsets = [
        ("learning", 0, 9),
        ("learning", 1, 999),
        ("payments", 2, 4),
        ("retired", 0, 5),
    ]
    columns = ("topic", "partition_id", "next_offset")
    site.add("stored_offsets", *[dict(zip(columns, entry)) for entry in offsets])
    site.post(
        "learning",
        *[_generate_payload(dice, _generate_event_json) for _ in range(150)],
        *_INVALID_PAYLOADS,
        "{}",
    )
    site.post(
        "payments", *[_generate_payload(dice, _generate_charge_json) for _ in range(60)]
    )
    site.post(
        "other",
        _generate_event_json(dice).replace("eventname", "type"),
        _generate_charge_json(dice),
    )

    _populate_platform_tables(site, dice, "later_")
    for topic, factory in (
        ("learning", _generate_event_json),
        ("payments", _generate_charge_json),
    ):
        for partition in range(4):
            payloads = [_generate_payload(dice, factory) for _ in range(30)]
            time = 9 * DAY + partition
            site.send(topic, *payloads, partition=partition, time=time, prefix="later_")


def _populate_platform_tables(
    site: SiteFixture, dice: _Fuzzer, prefix: str = ""
) -> None:
    flag_type = bool if prefix else int

    def random_epochs(*columns):
        return {
            column: dice.mostly([epoch(dice.time())], _EPOCHS, 0.3)
            for column in columns
        }

    users = [
        {
            "id": user_id,
            "deleted": dice.mostly([flag_type(0)], [flag_type(1), None], 0.2),
            "institution": _TEXTS[user_id % len(_TEXTS)],
            "firstname": dice.choice(_TEXTS),
            "lastname": dice.choice(_TEXTS),
            "country": dice.choice(["VN", " vn ", "NA", " ", "", None]),
            **random_epochs("firstaccess", "lastlogin", "timecreated", "timemodified"),
        }
        for user_id in range(1, 11)
    ]
    courses = [
        {
            "id": course_id,
            "category": dice.ident(7),
            "fullname": dice.mostly(_TEXTS[:6], _TEXTS[6:]),
            "format": dice.mostly(["topics"], ["Topics", "site", None], 0.2),
            **random_epochs("startdate", "enddate", "timecreated", "timemodified"),
        }
        for course_id in range(8)
    ]
    # Covers a chain, a cycle with a descendant, a self-referencing category and missing parents.
    parents = {
        1: 0,
        2: 1,
        3: 2,
        4: 5,
        5: 6,
        6: 4,
        7: 4,
        8: 8,
        9: None,
        10: 77,
        11: 3,
        12: 11,
    }
    categories = [
        {
            "id": category_id,
            "parent": parent,
            "name": dice.choice(_TEXTS),
            **random_epochs("timemodified"),
        }
        for category_id, parent in parents.items()
    ]
    edge_case_costs = ["10,00", "ten", "10.005", "1" * 16, "10.", "", None]
    enrol_methods = [
        {
            "id": method_id,
            "courseid": dice.ident(6),
            "cost": dice.mostly(["10", " 10.5 ", "19.99"], edge_case_costs, 0.3),
            "currency": dice.mostly(["USD"], ["EUR", None]),
            **random_epochs("timecreated", "timemodified"),
        }
        for method_id in range(1, 10)
    ]
    discussions = [
        {
            "id": discussion_id,
            "course": dice.ident(3),
            "name": dice.choice(_TEXTS),
            "userid": dice.ident(4),
            **random_epochs("timemodified"),
        }
        for discussion_id in range(9)
    ]
    site.add(f"{prefix}platform_users", *users)
    site.add(f"{prefix}courses", *courses)
    site.add(f"{prefix}course_categories", *categories)
    site.add(f"{prefix}enrol_methods", *enrol_methods)
    site.add(f"{prefix}forum_discussions", *discussions)


def _generate_event(dice: _Fuzzer) -> dict:
    time = dice.time()
    return {
        "eventname": dice.mostly(_EVENT_NAMES, _INVALID_EVENT_NAMES),
        "objecttable": dice.choice(
            [domain.DISCUSSION_TABLE, "Forum_discussions", "user", None]
        ),
        "objectid": dice.ident(6),
        "userid": dice.ident(8),
        "courseid": dice.ident(6),
        "other": dice.choice([None, {}, {"username": "ann"}]),
        "timecreated": dice.mostly([at(time)], [None], 0.04),
        "arrived_at": at(
            time + dice.mostly([0, 1], [121, DAY, 60 * DAY, 120 * DAY], 0.3)
        ),
    }


def _generate_charge_fields(dice: _Fuzzer) -> dict:
    card = {
        "brand": dice.mostly(["visa"], ["VISA", "", None]),
        "funding": "credit",
        "country": dice.choice(["VN", "vn", "US", "", None]),
        "fingerprint": dice.mostly([None, ""], [f"card{n}" for n in range(30)], 0.08),
    }
    metadata = {
        "userid": dice.mostly(map(str, range(1, 9)), _EDGE_CASE_IDS),
        "itemid": dice.mostly(map(str, range(1, 11)), _EDGE_CASE_IDS),
    }
    billing = {
        "address": {"country": dice.mostly(["VN"], ["vn", "", None])},
        "name": "Đào",
    }
    return dice.without_some_keys(
        {
            "amount": dice.mostly([1000, 1050, 1999], [None, 0, -5, 10**14]),
            "amount_captured": dice.choice([1000, 1000, 0, None]),
            "amount_refunded": dice.choice([0, 0, 1000, None]),
            "paid": dice.mostly([True], [False, None]),
            "currency": dice.mostly(["usd"], ["USD", "eur", "", None], 0.3),
            "metadata": metadata,
            "billing_details": billing,
            "payment_method_details": {"card": card},
        }
    )


def _generate_charge(dice: _Fuzzer, index: int) -> dict:
    time = dice.time()
    return {
        "id": dice.mostly([f"evt_{n}" for n in range(260)], [None, "", "EVT_1"], 0.05),
        "created": dice.mostly([at(time)], [None], 0.04),
        "data": dice.mostly(
            [{"object": _generate_charge_fields(dice)}], [None, {}], 0.03
        ),
        "arrived_at": at(
            time + index / 1000 + dice.choice([0, 0, 60 * DAY, 120 * DAY])
        ),
    }


def _generate_payload(dice: _Fuzzer, factory) -> str | None:
    return dice.mostly([factory(dice)], _INVALID_PAYLOADS, 0.08)


def _generate_json_timestamp(dice: _Fuzzer):
    recent_epoch = epoch(dice.choice([13, 14]) * DAY + dice.choice(_SECOND_OFFSETS))
    return dice.mostly(
        [recent_epoch], [None, str(recent_epoch), recent_epoch + 0.5, 10**15, "soon"]
    )


def _generate_event_json(dice: _Fuzzer) -> str:
    fields = {
        "eventname": dice.mostly(_EVENT_NAMES, [*_INVALID_EVENT_NAMES, 5]),
        **{
            key: dice.mostly(range(7), _EDGE_CASE_VALUES)
            for key in ("userid", "courseid", "objectid")
        },
        "anonymous": dice.choice([0, 1, True, False, 2, "1", None]),
        "other": dice.choice([None, [], "text", {"username": "ann", "more": []}]),
        "timecreated": _generate_json_timestamp(dice),
        "extra": dice.choice(["", "a\nb", "é", None]),
        "token": dice.mostly(
            [DEMO_TOKEN], [DEMO_TOKEN + " ", DEMO_TOKEN.upper(), None, 1], 0.3
        ),
        dice.mostly(["new"], ["type", "Userid", "a.b"]): domain.CHARGE_SUCCEEDED,
    }
    return json.dumps(
        dice.without_some_keys(fields), indent=dice.choice([None, None, 1])
    )


def _generate_charge_json(dice: _Fuzzer) -> str:
    fields = _generate_charge_fields(dice) | {
        "order": "o1",
        "outcome": dice.choice([{"risk_score": 7}, []]),
    }
    fields["amount"] = dice.mostly([1000 + dice.randrange(10**6)], _EDGE_CASE_VALUES)
    envelope = {
        "id": dice.mostly([f"evt_{dice.randrange(1000)}"], [None]),
        dice.choice(["type", "eventname"]): dice.mostly(
            [domain.CHARGE_SUCCEEDED], [None, "other"]
        ),
        "created": _generate_json_timestamp(dice),
        "userid": "3",
        "data": dice.mostly([{"object": fields}], [None, [], {"object": 1}], 0.05),
    }
    return json.dumps(dice.without_some_keys(envelope))


def _generate_error_json(dice: _Fuzzer) -> str:
    dead_letter = {
        "error": dice.choice(["bad", 1, None]),
        "original_message": dice.choice(["", "{", 1]),
    }
    return dice.choice([json.dumps(dead_letter), _generate_event_json(dice)])
