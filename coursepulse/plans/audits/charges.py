"""Payment audits: price mismatches, double charges, revenue reconciliation and linked accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.numbers import price_in_cents, whole_number
from coursepulse.functions.times import seconds_between, add_seconds, utc_date
from coursepulse.operators.graphs import connected_components
from coursepulse.operators.groups import with_group_aggregates
from coursepulse.operators.ordered import sliced_by_range, with_previous
from coursepulse.plans.payments import currency_key, flatten_charges, extract_payments
from coursepulse.plans.warehouse.marts import read_payments
from coursepulse.sources.folders import checkpoint_to_shared_storage
from coursepulse.sources.tables import Tables


def price_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments whose amount or currency differs from the list price, with the reason."""
    tables = Tables(spark, data_dir)
    prices = tables.read("enrol_methods").select(
        "id",
        price_in_cents("cost").alias("list_amount"),
        F.col("currency").alias("list_currency"),
    )
    same_currency = F.coalesce(
        F.lower("currency") == F.lower("list_currency"), F.lit(False)
    )
    finding = (
        F.when(F.col("id").isNull(), "unknown_item")
        .when(F.col("list_amount").isNull(), "no_price")
        .when(F.col("amount").isNull(), "no_amount")
        .when(~same_currency, "currency")
        .when(F.col("amount") < F.col("list_amount"), "underpaid")
        .when(F.col("amount") > F.col("list_amount"), "overpaid")
    )
    return (
        read_payments(tables, "currency")
        .join(prices, F.col("enrol_id") == F.col("id"), "left")
        .select(
            "payment_id", "enrol_id", "amount", "list_amount", finding.alias("finding")
        )
        .where("finding is not null")
    )


def double_charge_audit(
    spark: SparkSession, data_dir: str, within_s: int = 600
) -> DataFrame:
    """Return refund candidates: repeat payments for one user and item within `within_s` seconds."""
    purchase_keys = ["user_id", "enrol_id"]
    order_cols = ["created_at", "payment_id"]
    payments = (
        read_payments(Tables(spark, data_dir))
        .dropna(subset=[*purchase_keys, "created_at"])
        .select(*purchase_keys, *order_cols, "amount")
    )
    lagged = with_previous(
        sliced_by_range(payments, [*purchase_keys, *order_cols]),
        purchase_keys,
        order_cols,
    )
    return lagged.where(
        F.col("created_at") <= add_seconds("previous.created_at", within_s)
    ).select(
        "payment_id",
        F.col("previous.payment_id").alias("previous_id"),
        *purchase_keys,
        seconds_between("previous.created_at", "created_at").alias("gap_s"),
        "amount",
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile live revenue with the payment fact table by date and currency.

    The dashboard sums every delivered charge event. Subtracting `unpaid` events, those `without_id`
    and those `superseded` by another delivery of the same id gives the `booked` amount in cents.
    """
    charges = flatten_charges(Tables(spark, data_dir).read("charge_events"))
    deliveries = charges.selectExpr(
        "created as created_at",
        "currency",
        "amount as live",
        "if(paid, 0, amount) as unpaid",
        "if(paid and id is null, amount, 0) as without_id",
    )
    payments = extract_payments(charges, "currency").withColumnRenamed(
        "amount", "booked"
    )
    amount_cols = ("live", "unpaid", "without_id", "booked")
    return (
        deliveries.unionByName(payments, allowMissingColumns=True)
        .where("created_at is not null")
        .groupBy(utc_date("created_at").alias("date_key"), currency_key())
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in amount_cols])
        .withColumn("superseded", F.expr("live - unpaid - without_id - booked"))
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components, linked directly or transitively by shared cards.

    Each user of a card is linked only to the card's lowest user id. This gives the same components
    as linking all pairs, with one edge per user and card even for a widely shared sponsor card.
    """
    charges = Tables(spark, data_dir).read("charge_events")
    fingerprint = F.col("data.object.payment_method_details.card.fingerprint")
    edges = charges.select(
        whole_number("data.object.metadata.userid").alias("user_id"),
        F.nullif(fingerprint, F.lit("")).alias("card"),
    )
    edges = edges.where("user_id is not null").distinct()
    edges = checkpoint_to_shared_storage(
        with_group_aggregates(edges, ["card"], first_user=F.min("user_id")).drop("card")
    )
    components = connected_components(edges.toDF("a", "b")).toDF("user_id", "component")
    members = (
        edges.groupBy("user_id")
        .agg(F.count_if(F.col("user_id") == F.col("first_user")).alias("cards"))
        .join(components, "user_id", "left")
        .withColumn("group_id", F.coalesce("component", "user_id"))
    )
    members_with_totals = with_group_aggregates(
        members, ["group_id"], group_users=F.count("*"), group_cards=F.sum("cards")
    )
    return members_with_totals.select(
        "user_id", "group_id", "group_users", "group_cards"
    )
