"""Route messages to topics and normalize their payloads."""

import json
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse import domain
from coursepulse.functions.numbers import whole_number
from coursepulse.functions.payloads import (
    as_string,
    field,
    is_object,
    rewrite_payload,
    with_document,
)

ROUTES = {
    domain.LOGIN: domain.LEARNING_TOPIC,
    domain.LOGOUT: domain.LEARNING_TOPIC,
    domain.COURSE_VIEW: domain.LEARNING_TOPIC,
    domain.DISCUSSION_VIEW: domain.LEARNING_TOPIC,
    domain.CHARGE_SUCCEEDED: domain.PAYMENTS_TOPIC,
}

# Fields that the learning platform may send as either numbers or strings.
ID_KEYS = (
    "objectid",
    "edulevel",
    "contextid",
    "contextlevel",
    "contextinstanceid",
    "userid",
    "courseid",
    "relateduserid",
)


def route(
    messages: DataFrame,
    routes: Mapping[str, str] = ROUTES,
    mend_all_learning: bool = False,
) -> DataFrame:
    """Assign each message a `topic` and normalize its `payload`, in batch or streaming mode.

    The payment provider's `type` field is renamed to `eventname`. All other objects are sanitized:
    the token is dropped and ids are cast to integers. With `mend_all_learning`, learning events
    whose name is in `type` are sanitized too. Unknown event names go to the error topic, as do
    payloads that are not JSON objects, which are wrapped in a dead-letter record.
    """
    schema = ", ".join(
        ["eventname variant, type variant", *[f"{key} string" for key in ID_KEYS]]
    )
    parsed_ids = {key: whole_number(field(key)) for key in ID_KEYS}
    id_updates = {
        key: F.when(
            field(key).isNotNull(), F.coalesce(parsed_id.cast("string"), F.lit("null"))
        )
        for key, parsed_id in parsed_ids.items()
    }
    name_update = {"eventname": F.to_json(field("type"))}
    should_rename = field("eventname").isNull() & field("type").isNotNull()
    should_sanitize = (
        ~should_rename | (F.col("topic") == domain.LEARNING_TOPIC) & mend_all_learning
    )
    payload = F.when(~is_object(), _dead_letter()).when(
        ~should_rename, rewrite_payload(["token"], id_updates)
    )
    if mend_all_learning:
        payload = payload.when(
            should_sanitize,
            rewrite_payload(["token", "type"], id_updates | name_update),
        )
    topic = F.coalesce(_map_lookup("eventname", routes), F.lit(domain.ERRORS_TOPIC))
    documents = (
        with_document(messages, schema)
        .withColumn(
            "eventname", as_string(F.coalesce(field("eventname"), field("type")))
        )
        .withColumn("topic", topic)
    )
    return documents.select(
        *[column for column in messages.columns if column not in ("topic", "payload")],
        "topic",
        (~is_object()).alias("dead_letter"),
        "eventname",
        *[
            F.when(should_sanitize, parsed_ids[key]).alias(key)
            for key in ("userid", "courseid", "objectid")
        ],
        payload.otherwise(rewrite_payload(["type"], name_update)).alias("payload"),
    )


def _dead_letter() -> Column:
    error = F.when(F.col("payload").isNull(), "no payload").otherwise(
        "not a JSON object"
    )
    original = F.coalesce("payload", F.lit(""))
    return F.to_json(F.struct(error.alias("error"), original.alias("original_message")))


def _map_lookup(key: Column | str, mapping: Mapping[str, str]) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def reroute_error_records(
    errors: DataFrame, routes: Mapping[str, str] = ROUTES
) -> DataFrame:
    """Reroute error records whose event name matches a route after normalizing case and padding.

    Records keep their offsets but move from partition n to partition -1 - n, so they cannot
    collide with records in the target topic or fall behind its consumers' offsets.
    """
    normalized_name = F.lower(F.trim(as_string(field("eventname"))))
    canonical_name = _map_lookup(
        normalized_name, {name.lower(): json.dumps(name) for name in routes}
    )
    routable = with_document(errors, "eventname variant").where(
        canonical_name.isNotNull()
    )
    partition = -1 - F.col("partition_id")
    updates = {
        "payload": rewrite_payload([], {"eventname": canonical_name}),
        "partition_id": partition,
    }
    return route(routable.withColumns(updates).select(errors.columns), routes)
