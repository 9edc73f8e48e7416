"""Predict dropout risk for active learners."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.functions.times import DAY, MICROS_PER_SECOND
from coursepulse.plans.activity import filter_valid_user_events
from coursepulse.sources.folders import checkpoint_to_shared_storage
from coursepulse.sources.tables import Tables

log = logging.getLogger(__name__)

PERIOD_DAYS = 28

# Periods are numbered backwards from the latest event. Period 0 only provides labels for period 1,
# which is the one scored; the model is trained on all earlier periods.
_SCORED_PERIOD = 1


def build_learner_periods(events: DataFrame) -> DataFrame:
    """Aggregate activity per user and four-week `period`; `dropped` means inactive in the next."""
    events = filter_valid_user_events(events)
    latest_event_time = events.select(F.max("timecreated")).scalar()
    period_micros = PERIOD_DAYS * DAY * MICROS_PER_SECOND
    event_ages = events.select(
        F.col("userid").alias("user_id"),
        (F.unix_micros(latest_event_time) - F.unix_micros("timecreated")).alias("age"),
    )
    # Period starts are inclusive, so an event exactly on a boundary belongs to the later period.
    periods = (
        event_ages.withColumn(
            "period", F.expr(f"greatest(age - 1, 0) div {period_micros}")
        )
        .withColumn(
            "idle_s",
            F.expr(f"(age - period * {period_micros}) div {MICROS_PER_SECOND}"),
        )
        .groupBy("user_id", "period")
        .agg(
            F.count("*").alias("recent_events"),
            F.min("idle_s").alias("idle_s"),
            F.expr(f"bit_count(bit_or(shiftleft(1L, int(idle_s div {DAY}))))").alias(
                "active_days"
            ),
        )
    )
    retained = periods.select("user_id", F.col("period") + 1, F.lit(False))
    labelled = periods.join(
        retained.toDF("user_id", "period", "dropped"), ["user_id", "period"], "left"
    )
    return labelled.where(F.col("period") >= _SCORED_PERIOD).fillna({"dropped": True})


def _feature_columns() -> dict[str, Column]:
    idle_days = F.col("idle_s") / DAY
    return {
        "idle_days": idle_days,
        "log_idle_days": F.log1p(idle_days),
        "log_events": F.log("recent_events"),
        "log_active_days": F.log("active_days"),
    }


def fit_dropout_model(examples: DataFrame) -> Column:
    """Fit a logistic regression on learner periods and return its scoring expression.

    Logs a warning and falls back to a smoothed base rate unless both classes are present.
    """
    total, dropped = examples.select(F.count("*"), F.count_if("dropped")).first()
    if dropped in (0, total):
        log.warning(
            "%d of %d earlier learners dropped out: all get one risk", dropped, total
        )
        return F.lit((dropped + 1) / (total + 2))
    features = _feature_columns()
    labelled = examples.withColumns(
        {**features, "label": F.col("dropped").cast("double")}
    )
    training = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled)
    model = LogisticRegression(regParam=0.001, tol=1e-4).fit(training)
    weighted_terms = (
        float(weight) * x for weight, x in zip(model.coefficients, features.values())
    )
    return 1 / (1 + F.exp(-sum(weighted_terms, F.lit(model.intercept))))


def dropout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted risk and actual outcome for learners active four to eight weeks ago.

    The last four weeks are held out from training, so `dropped` can be used to evaluate `risk`.
    """
    periods = checkpoint_to_shared_storage(
        build_learner_periods(Tables(spark, data_dir).read("learning_events"))
    )
    risk = fit_dropout_model(periods.where(F.col("period") > _SCORED_PERIOD))
    holdout = periods.where(F.col("period") == _SCORED_PERIOD)
    return holdout.select(
        "user_id", "recent_events", "idle_s", "dropped", risk.alias("risk")
    )
