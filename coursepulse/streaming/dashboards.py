"""Live dashboards: rankings and totals for the last 24 hours, refreshed after every batch.

Every batch re-reads the platform database. Its current contents alone determine which items are
included and how they are named, even for events from earlier batches.
"""

import time
from abc import ABC, abstractmethod
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.domain import (
    COURSE_VIEW,
    DISCUSSION_VIEW,
    LEARNING_TOPIC,
    PAYMENTS_TOPIC,
)
from coursepulse.functions.labels import ranking_label
from coursepulse.functions.numbers import whole_number
from coursepulse.plans.activity import has_event_name, presence_changes
from coursepulse.plans.lookups import (
    read_course_names,
    read_discussion_titles,
    select_rankable_items,
)
from coursepulse.session import cached, run_in_parallel
from coursepulse.sources.database import Database, TypedDatabase
from coursepulse.sources.folders import Folder
from coursepulse.streaming import small
from coursepulse.streaming.presence import Presence
from coursepulse.streaming.rolling import MetricRollup, RollingScores
from coursepulse.streaming.tables import BatchTable, Clock, ServedTable

_RANKINGS_SCHEMA = (
    "metric string, item_id bigint, score bigint, label string, name string"
)
_TOTALS_SCHEMA = "metric string, score bigint, as_of timestamp"

# Placeholder item_id for totals, which are not tied to an item.
_NO_ITEM = "0L"


class Dashboard(ABC):
    """Maintains a topic's `rankings` and `totals` serving tables. Readers sort rankings by score."""

    topic: str
    _unit: str
    _total_metrics: tuple[str, ...]

    def __init__(self, database: Database, folder: Folder, clock: Clock = time.time):
        self._database = TypedDatabase(database)
        self._scores = RollingScores(folder / "state")
        self.served = {
            "rankings": ServedTable(
                folder / "served/rankings", _RANKINGS_SCHEMA, clock
            ),
            "totals": ServedTable(folder / "served/totals", _TOTALS_SCHEMA, clock),
        }
        self.history = BatchTable(
            folder / "history", f"{_RANKINGS_SCHEMA}, batch_id bigint"
        )

    @abstractmethod
    def _sightings(self, batch: DataFrame) -> DataFrame:
        """Convert the batch's events to observations for the metrics that need no lookup."""

    @abstractmethod
    def _lookups(self) -> tuple[MetricRollup, dict[str, DataFrame]]:
        """Return the lookup-based metric rollup and the eligible items for each ranked metric."""

    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Process a consumer's batch of events and overwrite the serving tables.

        If the serving tables have expired, the scores are reset first.
        """
        rollup, names_by_metric = self._lookups()
        has_expired = self.served["totals"].has_expired(before=batch_id)
        rollup = rollup._replace(groups=small.coalesce_if_small(rollup.groups))
        with cached(rollup.groups):
            self._scores.update(
                self._sightings(batch), batch_id, rollup, forget=has_expired
            )
        scores = self._scores.read()
        jobs = [
            partial(
                self.served["rankings"].publish,
                self._rankings_of(scores, names_by_metric),
                batch_id,
            ),
            partial(self.served["totals"].publish, self._totals_of(scores), batch_id),
        ]
        run_in_parallel(batch.sparkSession, jobs)

    def update_and_record(self, batch: DataFrame, batch_id: int) -> None:
        """Run `update`, then append a snapshot of the served metrics to `history`."""
        self.update(batch, batch_id)
        snapshot = small.coalesce_if_small(self._figures())
        self.history.add(snapshot.selectExpr("*", f"{batch_id}L as batch_id"), batch_id)

    def metrics(self) -> DataFrame:
        """Return all served metrics as `metric`, `item_id`, `score`, `label`; totals use item 0."""
        return self._figures().drop("name")

    def _figures(self) -> DataFrame:
        totals = self._served_totals().selectExpr(
            "metric", _NO_ITEM, "score", "null", "null"
        )
        return self.served["rankings"].read().union(totals)

    def _served_totals(self) -> DataFrame:
        return self.served["totals"].read().drop("as_of")

    def _rankings_of(
        self, scores: DataFrame, names_by_metric: dict[str, DataFrame]
    ) -> DataFrame:
        lookups = [
            df.withColumn("metric", F.lit(metric))
            for metric, df in names_by_metric.items()
        ]
        named_scores = small.join_by_size(
            scores, reduce(DataFrame.union, lookups), ["metric", "item_id"]
        )
        label = ranking_label("name", "score", self._unit).alias("label")
        return named_scores.select("metric", "item_id", "score", label, "name")

    def _totals_of(self, scores: DataFrame) -> DataFrame:
        metric_names = list(self._total_metrics)
        expected_metrics = scores.sparkSession.tvf.explode(F.lit(metric_names)).toDF(
            "metric"
        )
        total_scores = scores.where(F.col("metric").isin(metric_names))
        totals = small.join_by_size(expected_metrics, total_scores, ["metric"], "left")
        score_expr = "if(item_id is null, 0L, score) as score"
        return totals.selectExpr(
            "metric", score_expr, "timestamp_seconds(last_second) as as_of"
        )


def _to_observations(events: DataFrame, **metrics: tuple[str, str, str]) -> DataFrame:
    """Unpivot events into observations using each metric's (item, member, points) SQL expressions.

    Rows with a null item are dropped. A member is counted once per item and second.
    """
    row_exprs = [
        f"'{metric}', {item}, {member}, unix_seconds(event_time), {points}"
        for metric, (item, member, points) in metrics.items()
    ]
    stack_expr = f"stack({len(row_exprs)}, {', '.join(row_exprs)}) as (metric, item_id, member, second, points)"
    return events.selectExpr(stack_expr).where("item_id is not null")


class LearningDashboard(Dashboard):
    """Serves views per course and discussion, view and event totals, and online users."""

    topic = LEARNING_TOPIC
    _unit = "views"
    _total_metrics = ("course_views_total", "events_total")

    def __init__(self, database: Database, folder: Folder, clock: Clock = time.time):
        super().__init__(database, folder, clock)
        self._presence = Presence(self._database, folder, clock)
        self.served |= self._presence.served

    def update(self, batch: DataFrame, batch_id: int) -> None:
        changes = presence_changes(batch.withColumnRenamed("event_time", "timecreated"))
        jobs = [
            partial(super().update, batch, batch_id),
            partial(self._presence.update, changes, batch_id),
        ]
        run_in_parallel(batch.sparkSession, jobs)

    def _sightings(self, batch: DataFrame) -> DataFrame:
        view_flags = {
            "is_course": has_event_name(COURSE_VIEW),
            "is_discussion": has_event_name(DISCUSSION_VIEW),
        }
        return _to_observations(
            batch.withColumns(view_flags),
            course_views=("if(is_course, courseid, null)", "string(userid)", "1L"),
            discussion_views=(
                "if(is_discussion, objectid, null)",
                "string(userid)",
                "1L",
            ),
            events_total=(_NO_ITEM, "concat_ws(':', userid, eventname)", "1L"),
        )

    def _lookups(self) -> tuple[MetricRollup, dict[str, DataFrame]]:
        courses = select_rankable_items(read_course_names(self._database))
        discussions = select_rankable_items(read_discussion_titles(self._database))
        course_to_total = courses.selectExpr("item_id", f"{_NO_ITEM} as group_id")
        rollup = MetricRollup("course_views", "course_views_total", course_to_total)
        return rollup, {"course_views": courses, "discussion_views": discussions}

    def _served_totals(self) -> DataFrame:
        """Add the online user count while totals are served, using 0 once presence has expired."""
        totals = super()._served_totals()
        online_count = F.coalesce(self.served["online_count"].read().scalar(), F.lit(0))
        events_total = totals.where("metric = 'events_total'")
        return totals.union(events_total.select(F.lit("online_users"), online_count))


class PaymentDashboard(Dashboard):
    """Serves total revenue and purchases per course. Revenue includes all messages, paid or not."""

    topic = PAYMENTS_TOPIC
    _unit = "purchases"
    _total_metrics = ("revenue",)

    def _sightings(self, batch: DataFrame) -> DataFrame:
        return _to_observations(
            batch.withColumn("enrol_id", whole_number("metadata_itemid")),
            item_purchases=(
                "if(metadata_userid != '', enrol_id, null)",
                "metadata_userid",
                "1L",
            ),
            revenue=(
                _NO_ITEM,
                "concat_ws(':', partition_id, record_offset)",
                "nvl(amount, 0L)",
            ),
        )

    def _lookups(self) -> tuple[MetricRollup, dict[str, DataFrame]]:
        enrol_methods = self._database.read("enrol_methods")
        item_to_course = enrol_methods.selectExpr(
            "id as item_id", "courseid as group_id"
        )
        rollup = MetricRollup("item_purchases", "course_purchases", item_to_course)
        return rollup, {
            "course_purchases": select_rankable_items(read_course_names(self._database))
        }
