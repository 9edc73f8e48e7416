import json
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from coursepulse.functions import labels, payloads, times
from coursepulse.functions.numbers import price_in_cents, whole_number
from tests.comparing import collect_sorted_rows


@pytest.fixture
def check(spark):
    """Assert that an expression over `payload` maps each input in `cases` to its expected value."""

    def assert_cases(expression, cases, data_type="string", prepare=lambda df: df):
        df = spark.createDataFrame(
            [(payload,) for payload in cases], f"payload {data_type}"
        )
        assert (
            dict(collect_sorted_rows(prepare(df).select("payload", expression)))
            == cases
        )

    return assert_cases


def test_whole_number_parses_only_valid_integers(check):
    valid = {"42": 42, " 42 ": 42, "+042": 42, "-7": -7, str(2**63 - 1): 2**63 - 1}
    invalid = [
        "",
        "null",
        "42.7",
        "42.0",
        "42x",
        "4 2",
        "42\n",
        "\t42",
        "٤٢",
        str(2**63),
        None,
    ]
    check(whole_number("payload"), valid | dict.fromkeys(invalid))


def test_prices_parse_to_exact_cents(check):
    valid = {"19.99": 1999, " 5 ": 500, "0.1": 10, "999999999999999.99": 10**17 - 1}
    invalid = ["19,99", "1.999", ".5", "5.", "-5", "free", "1" * 16, "", None]
    check(price_in_cents("payload"), valid | dict.fromkeys(invalid))


def test_out_of_range_epochs_are_null(check):
    cases = {
        0: datetime(1970, 1, 1),
        -62135596800: datetime(1, 1, 1),
        253402300799: datetime(9999, 12, 31, 23, 59, 59),
    }
    out_of_range = dict.fromkeys([-62135596801, 253402300800, 2**63 - 1, None])
    check(times.from_epoch(F.col("payload")), cases | out_of_range, "bigint")


def test_dates_and_labels_ignore_session_time_zone(check):
    timestamp = F.timestamp_seconds("payload")
    check(
        times.utc_date(timestamp),
        {-1: date(1969, 12, 31), 0: date(1970, 1, 1)},
        "bigint",
    )
    # 02:30 on this date falls in the session time zone's DST gap.
    check(
        labels.local_time_label(timestamp),
        {1741462200: "2025-03-09 02:30:00+07:00"},
        "bigint",
    )
    check(labels.hour_label(timestamp), {1741487400: "2025-03-09-02"}, "bigint")
    check(
        times.add_seconds(timestamp, times.DAY),
        {1741462200: datetime(2025, 3, 9, 19, 30)},
        "bigint",
    )


def test_is_object_accepts_only_a_single_json_object(check):
    valid = [
        "{}",
        ' \n{"a":\n1} ',
        '{"a": 1, "a": 2}',
        '{"a": "' + "x" * 100_000 + '"}',
    ]
    valid += ['{"_sum": 1}', '{"_sum": "x"}', '{"_corrupt_record": 1}']
    # Intentionally malformed or non-object payloads.
    invalid = [
        "",
        "null",
        "[{}]",
        '{"a": 1',
        "{'a': 1}",
        '{"a": NaN}',
        "{} x",
        "{},{}",
        "{}]",
        None,
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(payloads.is_object(), cases, prepare=payloads.with_document)


@pytest.mark.parametrize(
    "schema", ["variant", "a bigint, s struct<t string, n bigint>"]
)
def test_is_object_matches_stdlib_parser_on_mutated_json(check, schema):
    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    # Intentionally corrupt a valid JSON document at every position.
    valid_json = (
        r'{"a": -1.5e3, "s": {"t": "x\n", "n": [true]}, "u": ["\u00e9", {"v": null}]}'
    )
    replacements = ["", *"{}[],:\"'\\\t0-x"]
    splits = [
        (valid_json[:i], valid_json[i + gap :])
        for i in range(len(valid_json) + 1)
        for gap in (0, 1, 99)
    ]
    mutations = {
        prefix + replacement + suffix
        for prefix, suffix in splits
        for replacement in replacements
    }
    parse = partial(payloads.with_document, schema=schema)
    check(
        payloads.is_object(),
        {text: is_object(text) for text in mutations},
        prepare=parse,
    )


@pytest.mark.parametrize(
    ("reader", "values"),
    [
        (
            payloads.as_string,
            {'"5"': "5", '""': "", "5": None, "null": None, '["a"]': None},
        ),
        (payloads.as_whole_number, {"5.0": None, "5e0": None, str(2**63): None}),
        (
            payloads.as_whole_number,
            {"5": 5, '" +05"': 5, '"5.0"': None, "true": None, "[]": None},
        ),
        (
            payloads.as_flag,
            {"1": True, "true": True, "0": False, "2": None, '"1"': None},
        ),
        (
            payloads.json_type,
            {'"1"': "string", "1.5": "number", "null": "null", "{}": "object"},
        ),
    ],
)
def test_field_readers_respect_json_types(check, reader, values):
    cases = {f'{{"a": {value}}}': expected for value, expected in values.items()}
    parse = partial(payloads.with_document, schema="a variant")
    check(reader(payloads.field("a")), cases, prepare=parse)
    check(reader(payloads.entries()["a"]), cases, prepare=payloads.with_document)


def test_integer_fields_accept_only_json_integers(check):
    values = {
        "5": 5,
        '"5"': None,
        '""': None,
        "5.0": None,
        "5e0": None,
        str(2**63): None,
    }
    cases = {
        f'{{"a": {value}, "b": 1}}': {"a": expected, "b": 1}
        for value, expected in values.items()
    }
    parse = partial(payloads.with_document, schema="a bigint, b bigint")
    check(F.col(payloads.DOCUMENT_COL), cases, prepare=parse)


def test_invalid_value_nulls_only_its_own_field(spark):
    payload = '{"n": "x", "new": 1, "s": {"order": {"k": 1}, "n": "7", "deep": []}}'
    records_df = spark.createDataFrame([(payload,)], "payload string")
    schema = "n bigint, gone string, s struct<_order string, n bigint, deep struct<b boolean>>"
    row = (
        payloads.with_payload_fields(records_df, schema)
        .select("n", "gone", "s")
        .first()
    )
    assert row.asDict(recursive=True) == {
        "n": None,
        "gone": None,
        "s": {"_order": '{"k":1}', "n": 7, "deep": None},
    }
