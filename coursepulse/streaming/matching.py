"""Matching of each course purchase to the views that preceded it.

A stream-stream outer join would delay each purchase until the watermark passes it, and compare it
with every view for the same user and course. The two streams are unioned instead: a purchase is
emitted in the batch it arrives in, and updated if one of its views arrives late.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coursepulse.functions.numbers import whole_number
from coursepulse.functions.times import MICROS_PER_SECOND, MINUTE, period
from coursepulse.operators.groups import with_keys_of
from coursepulse.operators.joins import bloom_prefilter
from coursepulse.plans.activity import course_views
from coursepulse.plans.payments import flatten_charges, with_course
from coursepulse.session import cached
from coursepulse.sources.folders import Folder
from coursepulse.sources.tables import Tables
from coursepulse.streaming.running import (
    TRIGGER_INTERVAL,
    TableStream,
    start_foreach_batch,
)
from coursepulse.streaming.spans import spans_of, within_spans
from coursepulse.streaming.tables import BatchTable

LOOKBACK_S = 30 * MINUTE

_USER_COURSE_KEYS = ["user_id", "course_id"]
_PURCHASE_KEYS = ["payment_id", "paid_at", *_USER_COURSE_KEYS]


def count_views_before_purchases(events: DataFrame) -> DataFrame:
    """Compute the distinct `views` and `last_view_at` in the 30 minutes before each purchase.

    `events` has `user_id`, `course_id`, `time` and a `payment_id` that is null for views. Events
    are grouped into 30-minute buckets. A view increments a running count in its own bucket and the
    next, and decrements it on expiry, so each purchase only has to read that count.
    """
    bucket = period("time", LOOKBACK_S)
    event_micros = F.unix_micros("time")
    purchases = events.where("payment_id is not null").distinct()
    purchases = purchases.withColumns(
        {"slot": bucket, "at": event_micros, "change": F.lit(0)}
    )

    def make_delta(target_bucket: Column, at_micros: Column, delta: int) -> Column:
        return F.struct(
            target_bucket.alias("slot"),
            at_micros.alias("at"),
            F.lit(delta).alias("change"),
        )

    expiry_micros = event_micros + LOOKBACK_S * MICROS_PER_SECOND
    deltas = F.array(
        make_delta(bucket, event_micros, +1),
        make_delta(bucket + 1, event_micros, +1),
        make_delta(bucket + 1, expiry_micros, -1),
    )
    lookback_buckets = purchases.withColumn(
        "slot", F.explode(F.array(bucket - 1, bucket))
    )
    view_deltas = (
        events.where("payment_id is null")
        .distinct()
        .withColumn("slot", bucket)
        .transform(with_keys_of, lookback_buckets, [*_USER_COURSE_KEYS, "slot"])
        .select(*events.columns, F.inline(deltas))
    )
    # On equal timestamps, increments sort before purchases and decrements sort after them.
    running_window = Window.partitionBy(*_USER_COURSE_KEYS, "slot").orderBy(
        "at", F.desc("change")
    )
    view_count = F.sum("change").over(running_window)
    last_view_at = F.max(F.when(F.col("change") > 0, F.col("time"))).over(
        running_window
    )
    return (
        purchases.unionByName(view_deltas)
        .withColumns(
            {"views": view_count, "last_view_at": F.when(view_count > 0, last_view_at)}
        )
        .where("payment_id is not null")
        .selectExpr(
            "payment_id", "time as paid_at", *_USER_COURSE_KEYS, "views", "last_view_at"
        )
    )


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Return one row per purchase. View counts only increase, so the maximum is the latest value."""
    return matches.groupBy(*_PURCHASE_KEYS).agg(
        F.max("views").alias("views"), F.max("last_view_at").alias("last_view_at")
    )


class PurchaseMatches(TableStream):
    """Maintains one row per purchase, however late the purchase or its views arrive.

    All views and purchases are stored in a time-sorted log. Each batch reads back only the rows
    within 30 minutes of its own events, prefiltered to its own users and courses.
    """

    def __init__(self, tables: Tables, folder: Folder):
        super().__init__(tables, folder)
        self._matches = BatchTable(
            folder / "matches",
            "payment_id string, paid_at timestamp, user_id bigint, course_id bigint, views bigint,"
            " last_view_at timestamp",
            _deduplicate_matches,
        )
        self._log = BatchTable(
            folder / "acts",
            "user_id bigint, course_id bigint, time timestamp, payment_id string, second bigint",
            sort_by="second",
        )

    def start(self, interval: str = TRIGGER_INTERVAL) -> list[StreamingQuery]:
        views = course_views(self._tables.stream("learning_events")).toDF(
            *_USER_COURSE_KEYS, "time"
        )
        charges = (
            flatten_charges(self._tables.stream("charge_events"))
            .where("paid")
            .select(
                "id",
                "created",
                *map(whole_number, ["metadata_userid", "metadata_itemid"])
            )
            .toDF("payment_id", "time", "user_id", "enrol_id")
            .dropna()
        )
        events = views.unionByName(charges, allowMissingColumns=True)
        return [start_foreach_batch(events, self._process, self._folder, interval)]

    def read(self) -> DataFrame:
        return self._matches.read()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        charges = batch.where("payment_id is not null").drop("course_id")
        purchases = with_course(charges, self._tables.read("enrol_methods")).dropna()
        events = (
            batch.where("payment_id is null").unionByName(purchases).drop("enrol_id")
        )
        with cached(batch), cached(
            events.withColumn("second", F.unix_seconds("time"))
        ) as events:
            logged_events = self._log.read(before=batch_id).where(
                within_spans(spans_of(events), LOOKBACK_S)
            )
            candidates = (
                bloom_prefilter(logged_events, events, _USER_COURSE_KEYS)
                .unionByName(events)
                .drop("second")
            )
            self._log.add(events, batch_id)
            self._matches.add(count_views_before_purchases(candidates), batch_id)


def view_purchase_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream charges and learning events, and count the views that preceded each purchase."""
    return PurchaseMatches.run_once(spark, data_dir)
