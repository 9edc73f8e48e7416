"""Parsers that convert each topic's records into typed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse import schemas
from coursepulse.domain import LEARNING_TOPIC, PAYMENTS_TOPIC
from coursepulse.functions.payloads import (
    DOCUMENT_COL,
    as_flag,
    as_string,
    field,
    is_object,
    with_document,
    with_payload_fields,
)
from coursepulse.functions.times import from_epoch

# Flags rows whose payload is a JSON object and can therefore be parsed into event fields.
READABLE_COLUMN = "readable"

_EVENT_TIME_FIELDS = {LEARNING_TOPIC: "timecreated", PAYMENTS_TOPIC: "created"}


def learning_events(records: DataFrame) -> DataFrame:
    """Parse payloads into learning event columns. The platform sends `anonymous` as 0 or 1."""
    payload_schema = schemas.LEARNING_EVENT.replace(
        "anonymous boolean", "anonymous variant"
    )
    return _events(records, payload_schema).withColumn(
        "anonymous", as_flag(F.col("anonymous"))
    )


def charge_events(records: DataFrame) -> DataFrame:
    """Parse payloads into charge event columns. The router usually renames `type` to `eventname`."""
    charges = _events(records, f"{schemas.CHARGE_EVENT}, eventname string")
    return charges.withColumn("type", F.coalesce("type", "eventname")).drop("eventname")


def _events(records: DataFrame, schema: str) -> DataFrame:
    return (
        with_payload_fields(records, schema)
        .withColumn(READABLE_COLUMN, is_object())
        .drop(DOCUMENT_COL)
    )


def error_records(records: DataFrame) -> DataFrame:
    """Classify each error record by failure `kind` and extract its `error` and `eventname`."""
    kind = (
        F.when(~is_object(), "unreadable")
        .when(as_string(field("original_message")).isNotNull(), "dead_letter")
        .otherwise("unrouted")
    )
    error_fields = {key: as_string(field(key)) for key in ("error", "eventname")}
    documents = with_document(
        records, "error variant, eventname variant, original_message variant"
    )
    return documents.withColumns({"kind": kind, **error_fields}).drop(DOCUMENT_COL)


def with_event_time(records: DataFrame, topic: str, *extra_fields: str) -> DataFrame:
    """Add `event_time` (if sent as integer epoch seconds) and a `document` with `extra_fields`."""
    time_field = _EVENT_TIME_FIELDS[topic]
    documents = with_document(
        records, ", ".join([f"{time_field} bigint", *extra_fields])
    )
    return documents.withColumn("event_time", from_epoch(field(time_field)))
