"""Segment learners by the volume and type of their platform usage."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.domain import COURSE_VIEW, DISCUSSION_VIEW, LOGIN
from coursepulse.functions.times import DAY, period
from coursepulse.plans.activity import has_event_name, filter_valid_user_events
from coursepulse.sources.folders import checkpoint_to_shared_storage
from coursepulse.sources.tables import Tables

MEASURES = ("logins", "course_views", "discussion_views", "active_days")


def aggregate_usage_per_user(events: DataFrame) -> DataFrame:
    return (
        filter_valid_user_events(events)
        .groupBy(F.col("userid").alias("user_id"))
        .agg(
            F.count_if(has_event_name(LOGIN)),
            F.count_if(has_event_name(COURSE_VIEW)),
            F.count_if(has_event_name(DISCUSSION_VIEW)),
            F.count_distinct(period("timecreated", DAY)),
        )
        .toDF("user_id", *MEASURES)
    )


def learner_segments(
    spark: SparkSession, data_dir: str, num_segments: int = 4
) -> DataFrame:
    """Cluster learners with k-means on log-scaled usage; segment 0 is the least active.

    Many learners have the same four counts, so the model is fitted to weighted distinct points.
    """
    usage = checkpoint_to_shared_storage(
        aggregate_usage_per_user(Tables(spark, data_dir).read("learning_events"))
    )
    features = array_to_vector(F.array(*[F.log1p(measure) for measure in MEASURES]))
    weighted_points = checkpoint_to_shared_storage(
        usage.groupBy(*MEASURES).count().withColumn("features", features)
    )
    if weighted_points.limit(2).count() < 2:
        return usage.withColumn("segment", F.lit(0))
    model = KMeans(
        k=num_segments, weightCol="count", seed=1, maxIter=50, tol=0.005
    ).fit(weighted_points)
    cluster_activity = [
        (centroid.sum(), cluster)
        for cluster, centroid in enumerate(model.clusterCenters())
    ]
    segment_ids = [sorted(cluster_activity).index(entry) for entry in cluster_activity]
    segment = F.get(F.lit(segment_ids), "prediction").alias("segment")
    return model.transform(usage.withColumn("features", features)).select(
        *usage.columns, segment
    )
