"""Flatten charge events and extract deduplicated payments from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.numbers import whole_number
from coursepulse.operators.groups import first_per_group

# Maps each flattened column name to its field path under a charge event's `data.object`.
FLAT_FIELDS = {
    "amount": "amount",
    "amount_captured": "amount_captured",
    "amount_refunded": "amount_refunded",
    "billing_country": "billing_details.address.country",
    "billing_email": "billing_details.email",
    "billing_name": "billing_details.name",
    "billing_phone": "billing_details.phone",
    "currency": "currency",
    "paid": "paid",
    "customer_id": "customer",
    "metadata_itemid": "metadata.itemid",
    "metadata_userid": "metadata.userid",
    "metadata_username": "metadata.username",
    "metadata_firstname": "metadata.firstname",
    "metadata_lastname": "metadata.lastname",
    "metadata_component": "metadata.component",
    "metadata_paymentarea": "metadata.paymentarea",
    "card_brand": "payment_method_details.card.brand",
    "card_last4": "payment_method_details.card.last4",
    "card_country": "payment_method_details.card.country",
    "card_funding": "payment_method_details.card.funding",
    "receipt_url": "receipt_url",
}


def flatten_charges(charge_events: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten each charge event into one row, keeping `arrived_at` to distinguish redeliveries."""
    fields = [f"data.object.{path} as {name}" for name, path in FLAT_FIELDS.items()]
    return charge_events.selectExpr(
        "id", "created", *fields, "arrived_at", *extra_columns
    )


def currency_key() -> Column:
    """Return the `currency` grouping key for reports: lowercased, or "unknown" if null."""
    return F.coalesce(F.lower("currency"), F.lit("unknown")).alias("currency")


def extract_payments(charges: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate paid charges by event id, keeping the latest delivery, then the highest amount.

    Takes flattened charges and returns `payment_id`, `created_at`, `user_id`, `enrol_id`, `amount`,
    `arrived_at` and any `extra_columns`.
    """
    payments = charges.where("paid and id is not null").select(
        F.col("id").alias("payment_id"),
        "arrived_at",
        "amount",
        F.col("created").alias("created_at"),
        whole_number("metadata_userid").alias("user_id"),
        whole_number("metadata_itemid").alias("enrol_id"),
        *extra_columns,
    )
    # Order by every column so the result is deterministic regardless of partitioning.
    return first_per_group(
        payments, ["payment_id"], [F.desc(name) for name in payments.columns[1:]]
    )


def with_course(payments: DataFrame, enrol_methods: DataFrame) -> DataFrame:
    """Add `course_id` by joining on `enrol_id`; it is null for unknown items."""
    items = enrol_methods.selectExpr("id as enrol_id", "courseid as course_id")
    return payments.join(items, "enrol_id", "left")


def course_purchases(charges: DataFrame, enrol_methods: DataFrame) -> DataFrame:
    """Return flattened charges that have a buyer, paid or not, with `course_id` for rankings."""
    with_buyer = charges.where("metadata_userid != ''")
    purchases = with_buyer.withColumn("enrol_id", whole_number("metadata_itemid"))
    return with_course(purchases, enrol_methods)


def with_course_and_category(
    payments: DataFrame, enrol_methods: DataFrame, courses: DataFrame
) -> DataFrame:
    """Add `course_id` and `category_id`, pre-joining the lookups so payments are joined once."""
    items = enrol_methods.selectExpr("id as enrol_id", "courseid as course_id").join(
        courses.selectExpr("id as course_id", "category as category_id"),
        "course_id",
        "left",
    )
    return payments.join(items, "enrol_id", "left")
