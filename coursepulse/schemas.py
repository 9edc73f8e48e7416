"""Fixed schemas of the topics and raw tables, as DDL strings."""

# `topic` comes last so that it can be a partition column as well as a data column.
TOPIC_RECORD = """
    partition_id bigint, record_offset bigint, received_at timestamp, payload string, topic string
"""

# Learning event fields, named as in the platform's webhook payload.
LEARNING_EVENT = """
    eventname string, component string, action string, target string, objecttable string,
    objectid bigint, crud string, edulevel bigint, contextid bigint, contextlevel bigint,
    contextinstanceid bigint, userid bigint, courseid bigint, relateduserid bigint,
    anonymous boolean, other struct<username string, sessionid string>, timecreated timestamp,
    host string, extra string
"""

# Charge event fields, named as in the payment provider's payload; `order` is stored as `_order`.
_BILLING_DETAILS = """
    address struct<
        city string, country string, line1 string, line2 string, postal_code string, state string
    >,
    email string, name string, phone string, tax_id string
"""
_METADATA = """
    itemid string, lastname string, component string, userid string, firstname string,
    paymentarea string, username string
"""
_OUTCOME = """
    advice_code string, network_advice_code string, network_decline_code string,
    network_status string, reason string, risk_level string, risk_score bigint,
    seller_message string, type string
"""
_CARD = """
    amount_authorized bigint, authorization_code string, brand string,
    checks struct<address_line1_check string, address_postal_code_check string, cvc_check string>,
    country string, exp_month bigint, exp_year bigint,
    extended_authorization struct<status string>, fingerprint string, funding string,
    incremental_authorization struct<status string>, installments string, last4 string,
    mandate string, multicapture struct<status string>, network string,
    network_token struct<used boolean>, network_transaction_id string,
    overcapture struct<maximum_amount_capturable bigint, status string>,
    regulated_status string, three_d_secure string, wallet string
"""
_CHARGE = f"""
    id string, object string, amount bigint, amount_captured bigint, amount_refunded bigint,
    application string, application_fee string, application_fee_amount bigint,
    balance_transaction string, billing_details struct<{_BILLING_DETAILS}>,
    calculated_statement_descriptor string, captured boolean, created bigint, currency string,
    customer string, description string, destination string, dispute string, disputed boolean,
    failure_balance_transaction string, failure_code string, failure_message string,
    livemode boolean, metadata struct<{_METADATA}>, on_behalf_of string, _order string,
    outcome struct<{_OUTCOME}>, paid boolean, payment_intent string, payment_method string,
    payment_method_details struct<card struct<{_CARD}>, type string>,
    presentment_details struct<presentment_amount bigint, presentment_currency string>,
    receipt_email string, receipt_number string, receipt_url string, refunded boolean,
    review string, shipping string, source string, source_transfer string,
    statement_descriptor string, statement_descriptor_suffix string, status string,
    transfer_data string, transfer_group string
"""
CHARGE_EVENT = f"""
    id string, object string, api_version string, created timestamp, type string,
    livemode boolean, pending_webhooks bigint, request struct<id string, idempotency_key string>,
    data struct<object struct<{_CHARGE}>>
"""

# Snapshots copy every column from the platform database; jobs read only the ones listed here.
PLATFORM_TABLES = {
    "platform_users": """
        id bigint, auth string, deleted bigint, username string, firstname string,
        lastname string, email string, emailstop bigint, phone1 string, phone2 string,
        institution string, city string, country string, firstaccess bigint, lastlogin bigint,
        timecreated bigint, timemodified bigint
    """,
    "courses": """
        id bigint, category bigint, shortname string, fullname string, format string,
        startdate bigint, enddate bigint, visible bigint, timecreated bigint, timemodified bigint
    """,
    "course_categories": """
        id bigint, name string, parent bigint, coursecount bigint, visible bigint,
        timemodified bigint
    """,
    "enrol_methods": """
        id bigint, enrol string, status bigint, courseid bigint, name string, enrolperiod bigint,
        enrolstartdate bigint, enrolenddate bigint, cost string, currency string,
        timecreated bigint, timemodified bigint
    """,
    "forum_discussions": """
        id bigint, course bigint, name string, userid bigint, timemodified bigint,
        usermodified bigint
    """,
}

EVENT_TIME_COLUMNS = {"learning_events": "timecreated", "charge_events": "created"}

TABLES = {
    "inbound_messages": """
        partition_id bigint, record_offset bigint, received_at timestamp, sender string,
        payload string
    """,
    "topic_records": TOPIC_RECORD,
    "stored_offsets": "topic string, partition_id bigint, next_offset bigint",
    "learning_events": f"{LEARNING_EVENT}, arrived_at timestamp",
    "charge_events": f"{CHARGE_EVENT}, arrived_at timestamp",
    **PLATFORM_TABLES,
}
