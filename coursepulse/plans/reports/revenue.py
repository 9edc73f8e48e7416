"""Revenue reports. Amounts are in cents and are never summed across currencies."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coursepulse.functions.labels import month_label, or_unknown
from coursepulse.functions.times import HOUR, period, utc_date
from coursepulse.operators.ordered import sliced_by_range, with_running_sums
from coursepulse.plans.payments import (
    currency_key,
    flatten_charges,
    with_course_and_category,
)
from coursepulse.plans.warehouse.dimensions import FIRST_DAY, LAST_DAY
from coursepulse.plans.warehouse.marts import read_payments
from coursepulse.sources.tables import Tables

_NET_COLUMNS = ("currency", "amount_captured", "amount_refunded")

# Maps each level of the revenue rollup to the grouping column that it adds.
_GRAINS = {
    "currency": "currency",
    "month": "year_month",
    "category": "category_id",
    "course": "course_id",
}


def _net_revenue() -> Column:
    return F.expr("coalesce(amount_captured, 0) - coalesce(amount_refunded, 0)")


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue per currency, with subtotals by month, then category, then course."""
    tables = Tables(spark, data_dir)
    payments = with_course_and_category(
        read_payments(tables, "currency", "amount_refunded"),
        tables.read("enrol_methods"),
        tables.read("courses"),
    ).withColumns(
        {
            "currency": F.lower("currency"),
            "year_month": month_label(utc_date("created_at")),
        }
    )
    keys = list(_GRAINS.values())
    grouping_sets = [keys[: depth + 1] for depth in range(len(keys))]
    depth = len(keys) - F.bit_count(F.grouping_id())
    totals = payments.groupingSets(grouping_sets, *keys).agg(
        F.element_at(F.lit(list(_GRAINS)), depth).alias("grain"),
        F.count("*").alias("payments"),
        F.count_distinct("user_id").alias("buyers"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("gross"),
        F.coalesce(F.sum("amount_refunded"), F.lit(0)).alias("refunded"),
    )
    return totals.select("grain", *keys, "payments", "buyers", "gross", "refunded")


def daily_revenue_running(
    spark: SparkSession,
    data_dir: str,
    start_date: date = FIRST_DAY,
    end_date: date = LAST_DAY,
) -> DataFrame:
    """Compute daily net revenue per currency, its quarter-to-date total and its 7-day average."""
    sales = (
        read_payments(Tables(spark, data_dir), *_NET_COLUMNS)
        .where("created_at is not null")
        .groupBy(currency_key(), utc_date("created_at").alias("day"))
        .agg(F.count("*").alias("payments"), F.sum(_net_revenue()).alias("net"))
    )
    # Fill date gaps: each sales day also generates zero rows up to the next one. A currency's first
    # sales day is padded backward to cover the quarter-to-date and 7-day windows of `start_date`.
    currency_window = Window.partitionBy("currency").orderBy("day")
    lookback_start = F.least(
        F.trunc(F.lit(start_date), "quarter"), F.lit(start_date - timedelta(days=6))
    )
    day_unless_first = F.when(
        F.lag("day").over(currency_window).isNotNull(), F.col("day")
    )
    fill_start = F.greatest(day_unless_first, lookback_start)
    fill_end = F.least(
        F.date_sub(F.lead("day").over(currency_window), 1), F.lit(end_date)
    )
    metric_exprs = [
        f"if(date_key = day, {name}, 0) as {name}" for name in ("payments", "net")
    ]
    daily_revenue = (
        sales.withColumns({"since": fill_start, "until": fill_end})
        .where("since <= until")
        .withColumn("date_key", F.explode(F.sequence("since", "until")))
        .selectExpr("currency", "date_key", *metric_exprs)
    )
    quarter_window = Window.partitionBy(
        "currency", F.trunc("date_key", "quarter")
    ).orderBy("date_key")
    rolling_7d_window = (
        Window.partitionBy("currency").orderBy("date_key").rowsBetween(-6, 0)
    )
    running_metrics = {
        "quarter_to_date": F.sum("net").over(quarter_window),
        "average_7d": F.sum("net").over(rolling_7d_window) / 7,
    }
    return daily_revenue.withColumns(running_metrics).where(
        F.col("date_key") >= start_date
    )


def revenue_rolling_24h_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 24-hour revenue per currency as of each hour boundary.

    Duplicate and unpaid charges are included to match the live dashboard.
    """
    charges = flatten_charges(Tables(spark, data_dir).read("charge_events"))
    # The window end is inclusive: a charge exactly on the hour counts in the window ending then.
    first_hour = period(F.timestamp_micros(F.unix_micros("created") - 1), HOUR) + 1
    hourly_totals = (
        charges.where("created is not null and amount is not null")
        .groupBy(currency_key(), first_hour.alias("first_hour"))
        .agg(F.count("*").alias("charges"), F.sum("amount").alias("revenue"))
    )
    return (
        hourly_totals.withColumn(
            "hour", F.explode(F.sequence("first_hour", F.col("first_hour") + 23))
        )
        .groupBy("currency", F.timestamp_seconds(F.col("hour") * HOUR).alias("as_of"))
        .agg(F.sum("charges").alias("charges"), F.sum("revenue").alias("revenue"))
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by currency, billing country, card brand and funding type.

    Reports volume, exact median amount, refund rate and foreign card count. The median is derived
    from a cumulative count over each group's distinct amounts, so no task has to hold all of a
    group's amounts.
    """
    keys = ["currency", "billing_country", "card_brand", "card_funding"]
    payments = read_payments(
        Tables(spark, data_dir), *keys, "card_country", "amount_refunded"
    )
    is_foreign = F.expr(
        "card_country != '' and billing_country != ''"
        " and lower(card_country) != lower(billing_country)"
    )
    normalized_keys = [or_unknown(F.lower(key)).alias(key) for key in keys]
    amount_counts = payments.groupBy(*normalized_keys, "amount").agg(
        F.count("*").alias("payments"),
        F.count("amount").alias("priced"),
        F.count_if(F.col("amount_refunded") > 0).alias("refunds"),
        F.count_if(is_foreign).alias("foreign_cards"),
    )
    sliced_counts = sliced_by_range(amount_counts, [*keys, "amount"])
    cumulative_counts = with_running_sums(
        sliced_counts, keys, ["amount"], reached=F.col("priced")
    )

    def amount_at_rank(rank_expr: str) -> Column:
        return F.min(
            F.when(F.col("reached") >= F.expr(rank_expr), F.col("amount"))
        ).cast("double")

    median = (
        amount_at_rank("(reached_total + 1) div 2")
        + amount_at_rank("reached_total div 2 + 1")
    ) / 2
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("payments").alias("payments"),
        F.coalesce(F.sum(F.col("amount") * F.col("payments")), F.lit(0)).alias("gross"),
        median.alias("median_amount"),
        (F.sum("refunds") / F.sum("payments")).alias("refund_rate"),
        F.sum("foreign_cards").alias("foreign_cards"),
    )


def buyer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each currency's buyers by net spend, with the cumulative revenue share at each rank."""
    buyers = (
        read_payments(Tables(spark, data_dir), *_NET_COLUMNS)
        .where("user_id is not null")
        .groupBy(currency_key(), "user_id")
        .agg(F.count("*").alias("payments"), F.sum(_net_revenue()).alias("net"))
    )
    order_by = [F.desc("net"), "user_id"]
    sliced_buyers = sliced_by_range(buyers, ["currency", *order_by])
    ranked_buyers = with_running_sums(
        sliced_buyers, ["currency"], order_by, place=F.lit(1), spent=F.col("net")
    )
    cumulative_share = F.try_divide("spent", "spent_total").alias("cumulative_share")
    return ranked_buyers.select(*buyers.columns, "place", cumulative_share)
