"""Reports on learner navigation between courses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursepulse.operators.graphs import page_rank
from coursepulse.operators.groups import with_group_aggregates
from coursepulse.plans.activity import course_moves, course_views
from coursepulse.sources.folders import checkpoint_to_shared_storage
from coursepulse.sources.tables import Tables


def course_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count course-to-course transitions within a visit, with their share per source course."""
    transitions = course_moves(
        course_views(Tables(spark, data_dir).read("learning_events"))
    )
    transition_counts = checkpoint_to_shared_storage(
        transitions.groupBy("from_course", "to_course").agg(
            F.count("*").alias("moves"), F.count_distinct("user_id").alias("users")
        )
    )
    with_outgoing_totals = with_group_aggregates(
        transition_counts, ["from_course"], leaving=F.sum("moves")
    )
    return with_outgoing_totals.selectExpr(
        *transition_counts.columns, "moves / leaving as share"
    )


def course_navigation_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each course's PageRank centrality over the weighted course transition graph."""
    tables = Tables(spark, data_dir)
    courses = tables.read("courses").selectExpr("id as course_id")
    views = course_views(tables.read("learning_events")).join(
        courses, "course_id", "semi"
    )
    edges = course_moves(views).groupBy("from_course", "to_course").count()
    scores = page_rank(
        courses.toDF("node"),
        edges.toDF("source", "target", "weight"),
        iterations,
        damping,
    )
    return scores.toDF("course_id", "score")
