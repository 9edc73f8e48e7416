"""Rolling 24-hour scores, updated incrementally to avoid re-aggregating the window every batch."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.numbers import WIDE_SUM_TYPE
from coursepulse.functions.times import DAY
from coursepulse.session import cached, run_in_parallel
from coursepulse.sources.folders import Folder
from coursepulse.streaming import small
from coursepulse.streaming.spans import spans_of, within_spans
from coursepulse.streaming.tables import BatchTable

_OBSERVATION_COLUMNS = ["metric", "item_id", "member", "second", "points"]


class MetricRollup(NamedTuple):
    """Rolls up `base` observations into the `derived` metric by mapping `item_id` to `group_id`."""

    base: str
    derived: str
    groups: DataFrame


def _retain_last_day(log: DataFrame) -> DataFrame:
    """Keep the last 24 hours, sorted by time so that narrow range scans skip most row groups."""
    max_second = log.select(F.max("second")).scalar()
    return log.where(F.col("second") > max_second - DAY).orderBy("second")


class RollingScores:
    """Sums the points of distinct observations per metric and item.

    The 24-hour window ends at the latest observation, so arrival order and batch boundaries do not
    affect the result. Each batch adds observations that are not yet in the log and subtracts those
    that have just expired, reading only those time ranges of the log. The full window is recomputed
    only when an item observed in it has moved to another group.
    """

    def __init__(self, folder: Folder):
        self._log = BatchTable(
            folder / "sightings",
            "metric string, item_id bigint, member string, second bigint, points bigint",
            tidy=_retain_last_day,
        )
        self._scores = BatchTable(
            folder / "scores",
            f"metric string, item_id bigint, last_second bigint, score {WIDE_SUM_TYPE},"
            " counted_in bigint",
        )

    def read(self) -> DataFrame:
        """Return `score` (null on 64-bit overflow) and `last_second` per `metric` and `item_id`."""
        score_expr = "try_cast(score as bigint) as score"
        return self._scores.read().selectExpr(
            "metric", "item_id", score_expr, "last_second"
        )

    def update(
        self,
        observations: DataFrame,
        batch_id: int,
        grouping: MetricRollup | None = None,
        forget: bool = False,
    ) -> None:
        """Update the scores from (metric, item, member, epoch second, points) rows without nulls.

        If `forget` is true, all earlier observations are dropped first.
        """
        spark = observations.sparkSession
        before_batch_id = 0 if forget else batch_id
        scores = self._scores.read(before_batch_id)
        log = self._log.read(before_batch_id)
        observations = observations.toDF(*_OBSERVATION_COLUMNS).to(log.schema)
        state_summary = _with_group(scores, grouping).selectExpr(
            "max(last_second)", "count_if(not group_id <=> counted_in)"
        )
        fetch_summary = (
            (lambda: (None, 0))
            if self._scores.last_batch(before_batch_id) is None
            else state_summary.first
        )
        spans, (prev_max_second, regrouped_count) = run_in_parallel(
            spark, [partial(spans_of, observations), fetch_summary]
        )
        if not (spans or regrouped_count or forget):
            return

        end_seconds = [
            end for _, end in [*spans, (None, prev_max_second)] if end is not None
        ]
        second = F.col("second")
        cutoff = max(end_seconds, default=0) - DAY
        if regrouped_count:
            observations = observations.union(
                log.where(F.col("metric") != grouping.derived)
            )
            scores, log = scores.limit(0), log.limit(0)
        recent = _with_derived_metrics(observations.where(second > cutoff), grouping)
        expired = log.where(
            (second > F.lit(prev_max_second) - DAY) & (second <= cutoff)
        )
        with cached(
            small.except_distinct(
                recent, log.where(within_spans(spans) & (second > cutoff))
            )
        ) as new_observations:
            scores_with_deltas = (
                scores.drop("counted_in")
                .union(_to_score_deltas(new_observations, "+"))
                .union(_to_score_deltas(expired, "-"))
            )
            updated_scores = (
                (
                    scores_with_deltas.coalesce(1)
                    if small.is_small(scores, recent, log)
                    else scores_with_deltas
                )
                .groupBy("metric", "item_id")
                .agg(
                    F.max("last_second").alias("last_second"),
                    F.sum("score").alias("score"),
                )
                .where(F.col("last_second") > cutoff)
                .transform(_with_group, grouping)
                .withColumnRenamed("group_id", "counted_in")
            )
            write_log = (
                self._log.replace if regrouped_count or forget else self._log.add
            )
            writes = [
                (write_log, new_observations),
                (self._scores.replace, updated_scores),
            ]
            run_in_parallel(
                spark, [partial(write, df, batch_id) for write, df in writes]
            )


def _with_group(rows: DataFrame, grouping: MetricRollup | None) -> DataFrame:
    if grouping is None:
        return rows.withColumn("group_id", F.lit(None).cast("bigint"))
    groups = grouping.groups.withColumn("metric", F.lit(grouping.base))
    return small.join_by_size(rows, groups, ["metric", "item_id"], "left")


def _with_derived_metrics(
    observations: DataFrame, grouping: MetricRollup | None
) -> DataFrame:
    if grouping is None:
        return observations
    stack_expr = f"stack(2, metric, item_id, '{grouping.derived}', group_id) as (metric, item_id)"
    stacked = _with_group(observations, grouping).selectExpr(
        stack_expr, *_OBSERVATION_COLUMNS[2:]
    )
    return stacked.where("item_id is not null")


def _to_score_deltas(observations: DataFrame, sign: str) -> DataFrame:
    return observations.selectExpr(
        "metric", "item_id", "second", f"{sign}cast(points as {WIDE_SUM_TYPE})"
    )
